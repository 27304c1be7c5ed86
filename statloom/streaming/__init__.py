"""Incrementally update results with Structured Streaming as new files arrive."""
