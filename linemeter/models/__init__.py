"""Models of customer behaviour, trained and applied with Spark."""
