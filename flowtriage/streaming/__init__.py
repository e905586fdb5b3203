"""Structured Streaming jobs: continuous detection and live monitoring."""
