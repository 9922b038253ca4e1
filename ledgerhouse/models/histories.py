"""SCD Type 2 histories of client districts and loan statuses, and point-in-time lookups against them.

Each history maintained by the daily run has two definitions: a snapshot that is merged on each run, and a replay
that rebuilds it from the raw loads in one pass. The replay is equivalent to merging every snapshot in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.dates import MIN_DATE
from ledgerhouse.models import staging
from ledgerhouse.models.ledger import postings, primary_owners
from ledgerhouse.models.marts import filter_owner_dispositions
from ledgerhouse.operators.history import close_versions, find_version_starts, versions
from ledgerhouse.operators.joins import join_as_of, lookup
from ledgerhouse.sources.scratch import materialize
from ledgerhouse.sources.warehouse import RawTables


def client_snapshot(dim_client: DataFrame) -> DataFrame:
    """Select the client columns recorded in the district history."""
    return dim_client.select("client_id", "district_id", "district_name")


def replay_client_districts(raw: RawTables) -> DataFrame:
    """Rebuild the client district history, using the district name as of each version's ``valid_from``."""
    district_names = versions(
        raw.snapshots("src_demographic_district"), "district_id", ["district_name"]
    )
    history = join_as_of(
        _build_client_district_history(raw), district_names, "district_id", "valid_from"
    )
    return history.select(
        "client_id", "district_id", "district_name", "valid_from", "valid_to"
    )


def loan_snapshot(
    loans: DataFrame, dispositions: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return one row per loan with its primary owner and district, even if the account has multiple owners."""
    owners = primary_owners(dispositions, clients)
    return loans.join(owners, "account_id", "left").select(
        *loans.columns, "primary_client_id", "district_id"
    )


def replay_loan_events(raw: RawTables) -> DataFrame:
    """Rebuild the loan status history, using the owner and district as of each version's ``valid_from``.

    Status changes are detected first, so the joins process only changed rows rather than every loan in every load.
    """
    loans = staging.decode(raw.snapshots("src_loans"), "stg_loans", "load_date")
    events = close_versions(
        find_version_starts(loans, "loan_id", ["loan_status_update"]), "loan_id"
    )
    dispositions = versions(
        raw.snapshots("src_disposition"), "disp_id", ["account_id", "client_id", "type"]
    )
    join_keys = ["account_id", "valid_from"]
    owners = (
        join_as_of(
            events.select(join_keys).distinct(),
            filter_owner_dispositions(dispositions),
            *join_keys,
            how="inner",
        )
        .groupBy(join_keys)
        .agg(F.min_by("client_id", "disp_id").alias("client_id"))
    )
    owner_districts = join_as_of(
        owners, _build_client_district_history(raw), "client_id", "valid_from"
    )
    return events.join(owner_districts, join_keys, "left").selectExpr(
        *loans.drop("load_date").columns,
        "client_id AS primary_client_id",
        "district_id",
        "valid_from",
        "valid_to",
    )


def build_residence_history(
    client_snapshots: DataFrame, owners: DataFrame
) -> DataFrame:
    """Build each account owner's home district history as contiguous validity intervals covering all dates.

    The period before the owner's first load is a separate version, backfilled with the first known district
    and with ``recorded`` set to false. ``recorded`` is null if the owner was never loaded.
    """
    window = Window.partitionBy("client_id").orderBy("valid_from")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    intervals = (
        versions(client_snapshots, "client_id", ["district_id"])
        .withColumns(
            {
                "number": F.row_number().over(window),
                "district_now": F.last("district_id").over(full_window),
            }
        )
        .selectExpr(
            "*", "explode(if(number = 1, array(false, true), array(true))) AS recorded"
        )
        .selectExpr(
            "client_id AS primary_client_id",
            "district_id",
            "district_now",
            "recorded",
            "if(recorded, valid_from, NULL) AS valid_from",
            "if(recorded, valid_to, valid_from) AS valid_to",
        )
    )
    return lookup(owners, intervals, "primary_client_id")


def loan_district_at_grant(loans: DataFrame, residences: DataFrame) -> DataFrame:
    """Return each loan owner's district as of the grant date. ``residences`` comes from ``build_residence_history``."""
    # Use a placeholder for missing grant dates so that the join still resolves the loan's owner.
    dated_loans = loans.withColumn("day", F.coalesce("date_granted", F.lit(MIN_DATE)))
    is_known = F.isnotnull("date_granted") & F.isnotnull("recorded")
    return join_as_of(dated_loans, residences, "account_id", "day").select(
        "loan_id",
        "date_granted",
        "primary_client_id",
        F.when(is_known, F.col("district_id")).alias("district_at_grant"),
        F.when(~is_known, "unknown")
        .when(F.col("recorded"), "as_of")
        .otherwise("first_known")
        .alias("basis"),
    )


def transaction_district_as_of(
    transactions: DataFrame, residences: DataFrame
) -> DataFrame:
    """Look up each transaction's point-in-time and current owner district in ``build_residence_history`` output."""
    return join_as_of(
        postings(transactions),
        materialize(residences),
        "account_id",
        "transaction_date",
    ).selectExpr(
        "trans_id",
        "transaction_date",
        "primary_client_id",
        "if(recorded, district_id, NULL) AS district_then",
        "district_now",
    )


def _build_client_district_history(raw: RawTables) -> DataFrame:
    return versions(raw.snapshots("src_clients"), "client_id", ["district_id"])
