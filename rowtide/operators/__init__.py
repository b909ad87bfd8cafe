"""DataFrame-to-DataFrame transformations that do not modify persistent state."""
