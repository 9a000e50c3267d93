"""Persistent tables that are built once and updated incrementally as new files arrive."""
