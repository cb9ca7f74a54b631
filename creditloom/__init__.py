"""Credit-risk analytics on Spark: from raw payment records to lending decisions."""

__version__ = "0.1.0"
