"""Structured Streaming versions of the feed and registry jobs."""
