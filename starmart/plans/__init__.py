"""Load plans: warehouse storage, the batch ledger and error log, and the pipelines."""
