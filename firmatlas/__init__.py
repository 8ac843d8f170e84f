"""Spark jobs that load, validate, query and analyse monthly snapshots of a company registry."""
