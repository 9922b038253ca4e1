"""Slowly changing dimension (SCD Type 2) history: a key gets a new version when its tracked columns change.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null while the version is open).
All comparisons are null-safe. Untracked columns keep their values from the run that opened the version.

``snapshots`` have one row per key and ``load_date``, so window partitions are bounded by the number of runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import ColumnOrName, alias_columns
from ledgerhouse.sources.scratch import create_small_dataframe


def find_version_starts(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the rows that start a new version, with ``load_date`` renamed to ``valid_from``."""
    values = F.struct(*tracked_cols)
    is_unchanged = values.eqNullSafe(
        F.lag(values).over(Window.partitionBy(key).orderBy("load_date"))
    )
    version_starts = (
        snapshots.withColumn("_continues", is_unchanged)
        .filter("NOT _continues")
        .drop("_continues")
    )
    return version_starts.withColumnRenamed("load_date", "valid_from")


def close_versions(version_starts: DataFrame, key: str) -> DataFrame:
    """Set ``valid_to`` to the start of the next version. Fails if a run contains duplicate keys."""
    next_start = F.lead("valid_from").over(
        Window.partitionBy(key).orderBy("valid_from")
    )
    checked_valid_to = F.when(
        F.col("valid_to") == F.col("valid_from"), _raise_duplicate_key_error(key)
    ).otherwise(F.col("valid_to"))
    return version_starts.withColumn("valid_to", next_start).withColumn(
        "valid_to", checked_valid_to
    )


def versions(snapshots: DataFrame, key: str, tracked_cols: Sequence[str]) -> DataFrame:
    """Build the history of the tracked columns from all runs. A key missing from a run keeps its current version."""
    return close_versions(
        find_version_starts(
            snapshots.select(key, *tracked_cols, "load_date"), key, tracked_cols
        ),
        key,
    )


def build_history_from_full_extracts(
    snapshots: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    run_dates: Sequence[date],
) -> DataFrame:
    """Build the history from full extracts, treating a key missing from a run as deleted.

    ``end_reason`` is ``changed`` or ``deleted``. A key that reappears opens a new version.
    """
    # One row per run date, so this is small enough to broadcast.
    calendar = create_small_dataframe(
        snapshots.sparkSession,
        zip_longest(run_dates, run_dates[1:]),
        "load_date date, next_run date",
    )
    window = Window.partitionBy(key).orderBy("load_date")
    values = F.struct(*tracked_cols)
    load_date = F.col("load_date")
    next_run = F.col("next_run")
    is_continuation = F.lag(next_run).over(window).eqNullSafe(load_date) & F.lag(
        values
    ).over(window).eqNullSafe(values)
    end_reason = (
        F.when(next_run.isNull(), None)
        .when(~F.lead(load_date).over(window).eqNullSafe(next_run), "deleted")
        .when(~F.lead(values).over(window).eqNullSafe(values), "changed")
    )
    return (
        snapshots.join(F.broadcast(calendar), "load_date")
        .withColumns(
            {"opened": F.when(~is_continuation, load_date), "end_reason": end_reason}
        )
        .withColumn("valid_from", F.max("opened").over(window))
        .filter("end_reason IS NOT NULL OR next_run IS NULL")
        .select(
            key, *tracked_cols, "valid_from", next_run.alias("valid_to"), "end_reason"
        )
    )


def extend_history_from_full_extracts(
    history: DataFrame,
    snapshots: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    run_dates: Sequence[date],
) -> DataFrame:
    """Return the versions that new runs close or open in a history from ``build_history_from_full_extracts``.

    ``run_dates`` must start with the last run in ``history``, whose extract is reconstructed from the open versions.
    """
    last_run = run_dates[0]
    open_versions = history.filter("valid_to IS NULL")
    extracts = open_versions.select(
        key, *tracked_cols, F.lit(last_run).alias("load_date")
    )
    extracts = extracts.union(
        snapshots.filter(F.col("load_date") > last_run).select(extracts.columns)
    )
    is_continuation = F.col("valid_from") == last_run
    return (
        build_history_from_full_extracts(extracts, key, tracked_cols, run_dates)
        .filter(~is_continuation | F.isnotnull("valid_to"))
        .join(
            open_versions.select(key, F.col("valid_from").alias("_opened")), key, "left"
        )
        .withColumn(
            "valid_from",
            F.when(is_continuation, F.col("_opened")).otherwise(F.col("valid_from")),
        )
        .drop("_opened")
    )


def merge_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    run_date: date,
    close_absent: bool = False,
) -> DataFrame:
    """Return the versions to upsert for a new snapshot, with ``change`` set to inserted, closed or opened.

    The upsert matches on the key and ``valid_from``, so a second change on the same day overwrites that day's
    version instead of leaving a zero-length one. Fails if the snapshot contains duplicate keys.
    """
    attributes = F.struct(*(column for column in snapshot.columns if column != key))
    old = F.col("old")
    new = F.col("new")
    effective_date = F.lit(run_date)
    open_versions = history.filter("valid_to IS NULL").select(
        key, attributes.alias("old"), "valid_from"
    )
    unique_row = F.when(F.count("*") > 1, _raise_duplicate_key_error(key)).otherwise(
        F.first(attributes)
    )
    incoming = snapshot.groupBy(key).agg(unique_row.alias("new"))

    has_changed = old.isNull() | new.isNull()
    for column in tracked_cols:
        has_changed |= ~old[column].eqNullSafe(new[column])
    closed_version = _version(old, "valid_from", effective_date, F.lit("closed"))
    new_version = _version(
        new,
        effective_date,
        F.lit(None).cast("date"),
        F.when(old.isNull(), "inserted").otherwise("opened"),
    )
    is_replaced_same_day = new.isNotNull() & F.col("valid_from").eqNullSafe(
        F.col("valid_to")
    )
    return (
        incoming.join(open_versions, key, "full" if close_absent else "left")
        .filter(has_changed)
        .select(key, new, F.inline(F.array(closed_version, new_version)))
        .filter(F.col("row").isNotNull() & ~is_replaced_same_day)
        .select(key, "row.*", "valid_from", "valid_to", "change")
    )


def version_id(key: str) -> Column:
    """Return a deterministic surrogate key for a version, stable across reruns."""
    return F.md5(F.concat_ws("|", key, "valid_from"))


def get_versions_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the versions that were valid on ``as_of_date``."""
    return history.filter(
        (F.col("valid_from") <= as_of_date)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of_date))
    )


def _version(
    row: Column, valid_from: ColumnOrName, valid_to: Column, change: Column
) -> Column:
    return F.struct(
        *alias_columns(
            {
                "row": row,
                "valid_from": valid_from,
                "valid_to": valid_to,
                "change": change,
            }
        )
    )


def _raise_duplicate_key_error(key: str) -> Column:
    return F.raise_error(
        F.format_string(f"A run offers several rows for {key} %s", key)
    )
