"""Shared test utilities: data builders, assertion helpers and brute-force reference implementations."""
