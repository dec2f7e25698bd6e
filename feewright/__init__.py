"""Fee-for-service payouts on Spark: generate statements, notices and archives from visit ledgers."""

__version__ = "0.1.0"
