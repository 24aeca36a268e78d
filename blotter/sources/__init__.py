"""Sources and sinks for text files, topics and tables."""
