"""Streaming monthly statistics."""
