"""Data sources: SQL databases, Parquet datasets, Kafka topics and chunked backfills."""
