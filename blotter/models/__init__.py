"""Models trained on incident data."""
