"""Structured Streaming jobs that process audit events and listing responses as they arrive."""
