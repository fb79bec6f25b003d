"""Structured Streaming jobs: the stages between topics, the table sink and stream reports."""
