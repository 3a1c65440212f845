"""Statistical models fitted to orders and run history."""
