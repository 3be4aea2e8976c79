"""Preparation of training text: filters, de-duplication, search, tokens, packing and formatting."""
