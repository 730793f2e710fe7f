"""Readers and writers: the message stream, the landing table, dimensions and sinks."""
