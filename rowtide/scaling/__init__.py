"""Grouping, ordering, join and graph operations that stay parallel under heavy key skew."""
