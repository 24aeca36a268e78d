"""Windowing, late data and streaming alerts."""
