"""Batch jobs that build, store, validate and load the stock history."""
