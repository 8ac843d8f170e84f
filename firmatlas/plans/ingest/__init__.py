"""Ingestion of archives from the download site into typed tables."""
