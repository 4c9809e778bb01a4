"""Readers and writers: feed frames, topics, the page store and log tables."""
