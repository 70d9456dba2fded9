"""Structured Streaming jobs: price files and live quotes as they land."""
