"""Input sources: Kafka topics, their Parquet archives and the customer tables."""
