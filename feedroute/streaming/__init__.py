"""Structured Streaming jobs: route, count and name outputs as files land."""
