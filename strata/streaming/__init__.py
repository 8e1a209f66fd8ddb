"""Structured Streaming jobs over arriving sales feed lines."""
