"""Structured Streaming jobs. Each resumes from its checkpoint and tolerates micro-batch replay."""
