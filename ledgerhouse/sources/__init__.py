"""Data sources and sinks: raw tables, the landing folder and the warehouse."""
