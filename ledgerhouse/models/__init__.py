"""DataFrame transformations that build the staging views, the star schema and its history tables."""
