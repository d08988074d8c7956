"""Structured Streaming jobs for scoring, monitoring and training on incoming files."""
