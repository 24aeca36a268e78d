"""The published topics."""
