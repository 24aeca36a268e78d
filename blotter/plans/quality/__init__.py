"""Data quality checks for the feed."""
