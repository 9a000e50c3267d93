"""Structured Streaming jobs that update results as files arrive, reusing the batch plans."""
