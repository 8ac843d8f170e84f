"""Company lookup and enrichment for single requests, batches and full monthly snapshots."""
