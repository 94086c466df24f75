"""Structured Streaming jobs that keep the warehouse current as source files arrive."""
