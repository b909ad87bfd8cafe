"""Change data capture on Spark: capture, log, deliver and replay table changes."""

__version__ = "0.1.0"
