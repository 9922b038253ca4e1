"""Approximate aggregations using small mergeable sketches, for when an exact result is not worth the shuffle cost."""
