"""Structured Streaming jobs that keep tables current as logs and balance changes arrive."""
