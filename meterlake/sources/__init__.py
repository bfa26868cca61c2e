"""Data sources and sinks: files, SQL databases, topics and lake tables."""
