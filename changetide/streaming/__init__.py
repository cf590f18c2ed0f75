"""Change feeds on Structured Streaming, batch sinks, batch logs, replication and marker waits."""
