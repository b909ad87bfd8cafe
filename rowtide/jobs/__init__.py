"""Batch jobs that apply operators to durable state, in an order that is safe to retry."""
