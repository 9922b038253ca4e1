"""Prepare text for language model training: filtering, deduplication, mixing, sharding and packing.

All operators follow these rules:

- Ids are not assumed to be unique. Rows with a null or duplicate id, and duplicate rows, each count separately.
- Null text is treated as an empty string, and text is never truncated on read.
- Input columns are passed through, except that an output column replaces an input column of the same name.
- An empty input produces an empty result with the usual schema.
"""
