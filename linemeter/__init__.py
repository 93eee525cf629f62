"""Telecom usage analytics on Apache Spark: call quotas, charge bands and churn."""

__version__ = "0.3.0"
