"""Readers and writers: the feed, the topic, the stage, the warehouse, extracts and exports."""
