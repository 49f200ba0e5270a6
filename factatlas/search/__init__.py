"""Ranked search over an index, for a single query or a batch of queries."""
