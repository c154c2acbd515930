"""Structured Streaming jobs over the story-update topic."""
