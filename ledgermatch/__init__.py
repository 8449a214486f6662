"""ledgermatch: find out why tracked revenue and settled revenue differ, on Spark.

The library loads a client event feed and a payment ledger, keys and validates
them, links every payment to the purchase intent behind it, classifies the
gaps, and builds user, product, calendar, journey and daily revenue tables.
Data-quality checks, profiling, anomaly reports and an audit-finding
verification job run on top of those tables.  Every step is a DataFrame
transformation; only small metadata (query texts, check summaries) ever
reaches the Spark driver.
"""

__version__ = "0.1.0"
