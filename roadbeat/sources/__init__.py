"""Data sources and sinks: collector files, topics, the archive and stored tables."""
