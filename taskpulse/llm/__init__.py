"""Preparing web pages and documents as training text: extraction, filtering, deduplication, tokens, shards."""
