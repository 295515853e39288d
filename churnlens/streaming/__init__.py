"""Structured Streaming jobs over arriving upload files and prediction-log rows."""
