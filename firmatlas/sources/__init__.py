"""Readers and writers for archives, extracts, snapshot tables, logs and scratch directories."""
