"""Structured Streaming jobs: demand deliveries and station readings as streams."""
