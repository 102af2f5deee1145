"""Data sources and sinks: datasets, the message log, the data lake and stored tables."""
