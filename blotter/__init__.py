"""Statistics and alerts for a police incident feed, built on Apache Spark."""
