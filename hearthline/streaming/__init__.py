"""Structured Streaming jobs: the listing consumer, the user feed and the live tables."""
