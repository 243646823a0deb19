"""Structured Streaming jobs that keep stored results current as new files arrive."""
