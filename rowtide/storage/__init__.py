"""Durable state stored as Parquet: the event log, offsets, publish markers and derived tables."""
