"""Default parameters for the built-in reports."""

from datetime import date, datetime

# The two shops with outlying average order values, and the bulk buyer who inflates one of them.
BULK_BUYER_SHOP = 42
OVERPRICED_SHOP = 78
BULK_BUYER = 607

SUSPECT_SHOPS = (BULK_BUYER_SHOP, OVERPRICED_SHOP)
KNOWN_OUTLIER_KEYS = {"user_id": (BULK_BUYER,), "shop_id": (OVERPRICED_SHOP,)}

# Anchor date that the 30-day reporting periods are aligned to.
PERIOD_ORIGIN = date(2024, 1, 1)

# Shipper and country filters for the sales reports.
SHIPPER = "Speedy Express"
COUNTRY = "Germany"

# Train/test split for the run models: train on attempts before this time and hold out the rest.
TRAINING_CUTOFF = datetime(2025, 2, 15)
