"""Skew-resistant joins, windows and top-k operations."""
