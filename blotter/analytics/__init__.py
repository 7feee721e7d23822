"""Analytics jobs over the stored tables and the change feed."""
