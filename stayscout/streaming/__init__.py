"""Structured Streaming jobs over review messages, and the replay that feeds them."""
