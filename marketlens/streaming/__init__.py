"""Structured Streaming jobs over the order, payment and payment-feed streams."""
