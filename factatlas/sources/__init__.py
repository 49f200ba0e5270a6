"""Readers and writers for dumps, record files, persisted tables and scratch space."""
