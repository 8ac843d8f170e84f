"""Store, replace and compact monthly snapshots."""
