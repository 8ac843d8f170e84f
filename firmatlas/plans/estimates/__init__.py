"""Approximate aggregations using sketches, trading a small, bounded error for much less shuffling."""
