"""Structured Streaming jobs that incrementally update the worklist, cohort and monitoring tables."""
