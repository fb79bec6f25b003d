"""Preparation of training text: cleaning, quality, deduplication, tokens and archives."""
