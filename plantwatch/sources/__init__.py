"""Readers and writers: stored tables, topic records, replays and sinks."""
