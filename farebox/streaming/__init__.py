"""Structured Streaming over the trip topic: decoding, event-time windows and keyed sinks."""
