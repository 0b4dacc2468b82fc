"""Structured Streaming jobs that keep counts and indexes current as input arrives."""
