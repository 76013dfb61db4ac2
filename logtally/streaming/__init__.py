"""Structured Streaming jobs that keep the running reports current."""
