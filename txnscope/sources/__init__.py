"""Readers and writers for landed tables, topics, CSV extracts and stream sinks."""
