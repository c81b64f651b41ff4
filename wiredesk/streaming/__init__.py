"""Structured Streaming jobs that land topic messages and maintain live tables from them."""
