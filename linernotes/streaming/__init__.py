"""Structured Streaming jobs that update results incrementally as messages and files arrive."""
