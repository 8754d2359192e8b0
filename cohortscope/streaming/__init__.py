"""Structured Streaming over the order feed: ingest, current orders and incrementally kept metrics."""
