"""Structured Streaming jobs that update tables incrementally as new source files arrive."""
