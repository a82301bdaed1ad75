"""Approximate aggregates from mergeable sketches whose size is bounded regardless of the number of flights."""
