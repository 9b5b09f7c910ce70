"""Preparation of training text: filters, deduplication, mixing, tokenizing, sharding and search."""
