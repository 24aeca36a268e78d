"""The offense code list."""
