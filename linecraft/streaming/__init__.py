"""Structured Streaming jobs over landing folders (``jobs``) and their batch-keyed outputs (``tables``)."""
