"""Parsing raw lines into incidents."""
