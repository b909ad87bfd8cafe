"""Column expressions for strict JSON parsing, UTC timestamps, row images and content IDs."""
