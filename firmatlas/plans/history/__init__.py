"""Change detection between consecutive monthly snapshots."""
