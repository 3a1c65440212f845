"""Order-value analytics, sales reporting and SQL-script dependency tracking on PySpark.

``functions``   column expressions
``operators``   DataFrame-to-DataFrame transformations
``graph``       iterative algorithms over edge tables
``models``      statistical models fitted to orders and run history
``sources``     readers and restart-safe writers
``plans``       helpers that keep physical plans balanced and recoverable
``jobs``        batch jobs that persist their results
``streaming``   incremental versions of the jobs, built on Structured Streaming
``queries``     predefined reports over a folder of Parquet tables
"""

__version__ = "0.1.0"
