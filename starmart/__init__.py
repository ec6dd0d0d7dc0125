"""starmart: a star-schema warehouse for marketplace sales, built on Spark DataFrames.

The library stages nightly text extracts, maintains a calendar, Type 1 and Type 2
dimensions, loads an order-line fact that quarantines bad rows, keeps a batch ledger
and error log, checks each load, and answers revenue, ranking, payment, delivery,
repeat-purchase and cohort questions.  Every step is a DataFrame transformation that
Catalyst plans; storage is versioned Parquet snapshots under one warehouse folder.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
