"""Alert parameter tuning."""
