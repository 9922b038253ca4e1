"""Pipelines that update the warehouse tables: the daily run, full refreshes and incremental refreshes."""
