"""Structured Streaming jobs over the review feed, scored pairs and trial logs."""
