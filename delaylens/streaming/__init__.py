"""Structured Streaming versions of the incremental delay reports."""
