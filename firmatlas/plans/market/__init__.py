"""Business statistics and extracts for a single snapshot."""
