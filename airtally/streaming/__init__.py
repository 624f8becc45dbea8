"""Structured Streaming jobs. Each consumes a stream of log records and stores its tables in one directory."""
