"""Data quality checks for extracts, deliveries and stored tables."""
