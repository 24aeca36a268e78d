"""Batch jobs that read their entire input and write or publish a result."""
