"""Prepare text corpora for training language models: filter, deduplicate, tokenise and format."""
