"""Structured Streaming versions of the order-line, order-update and change-feed loads."""
