"""Financial reports by district.

``district_id`` has two meanings: in ``accounts`` it is the branch district, while in ``owners`` it is the
home district of the account's owner. The data can be heavily skewed towards one district, so these reports
avoid shuffling all of a district's rows to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import ColumnOrName, sums
from ledgerhouse.functions.money import from_cents, to_cents, convert_cents_to_amounts
from ledgerhouse.models.ledger import (
    accounts_with_district,
    closing_balances,
    flow_totals,
    postings,
)
from ledgerhouse.models.marts import STATISTIC_YEARS
from ledgerhouse.operators.ordered import exact_percentiles
from ledgerhouse.operators.reshape import union_all, wide_to_long
from ledgerhouse.sources.scratch import materialize, create_small_dataframe

_DISTRICT_YEAR_KEY = ["district_id", "year"]


def daily_deposits(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute total deposits per branch district and day, carrying forward the balances of inactive accounts.

    Each closing balance contributes only its delta from the account's previous one. Running sums of those
    deltas give the district totals without a cross join of accounts and days.
    """
    by_account = Window.partitionBy("account_id").orderBy("balance_date")
    by_district = Window.partitionBy("district_id").orderBy("balance_date")
    measures = {
        "accounts": F.lit(1),
        "total_balance": to_cents("balance"),
        "overdrawn_accounts": (F.col("balance") < 0).cast("int"),
    }
    deposits = (
        closing_balances(transactions)
        .withColumns(measures)
        .withColumns(
            {
                name: F.col(name) - F.lag(name, default=0).over(by_account)
                for name in measures
            }
        )
        .join(accounts_with_district(accounts), "account_id")
        .groupBy("district_id", "balance_date")
        .agg(*sums(*measures))
        .withColumns({name: F.sum(name).over(by_district) for name in measures})
    )
    return convert_cents_to_amounts(deposits, "total_balance")


def cash_flow_rollup(
    transactions: DataFrame, owners: DataFrame, districts: DataFrame
) -> DataFrame:
    """Roll up yearly inflows and outflows by the owner's district, with region and bank subtotals.

    Each account has one owner and therefore one district, so account counts are additive like the other measures.
    """
    group_cols = ["year", "region", "district_id"]
    measures = ["transactions", "accounts", "credits", "withdrawals"]
    level = F.when(F.grouping("region") == 1, "bank").when(
        F.grouping("district_id") == 1, "region"
    )
    flows = (
        postings(transactions)
        .groupBy("account_id", "year")
        .agg(*flow_totals(), F.lit(1).alias("accounts"))
        .join(owners, "account_id", "left")
        .groupBy(_DISTRICT_YEAR_KEY)
        .agg(*sums(*measures))
        .join(districts, "district_id", "left")
        .groupingSets([group_cols, ["year", "region"], ["year"]], *group_cols)
        .agg(level.otherwise("district").alias("level"), *sums(*measures))
        .select("year", "level", "region", "district_id", *measures)
    )
    return convert_cents_to_amounts(flows, "credits", "withdrawals")


def top_accounts(
    transactions: DataFrame, accounts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` accounts by turnover per branch district and year, with their share of the district total.

    Totals are aggregated separately from the ranking so Spark can apply the window group limit before the shuffle.
    """
    turnovers = materialize(
        postings(transactions, "amount")
        .groupBy("account_id", "year")
        .agg(F.sum(F.abs("cents")).alias("cents"))
        .filter("cents > 0")
        .join(accounts_with_district(accounts), "account_id")
    )
    rank_window = Window.partitionBy(_DISTRICT_YEAR_KEY).orderBy(
        F.desc("cents"), "account_id"
    )
    return (
        turnovers.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(
            turnovers.groupBy(_DISTRICT_YEAR_KEY).agg(F.sum("cents").alias("total")),
            _DISTRICT_YEAR_KEY,
        )
        .select(
            *_DISTRICT_YEAR_KEY,
            "place",
            "account_id",
            from_cents("cents").alias("turnover"),
            (F.col("cents").cast("double") / F.col("total")).alias("district_share"),
        )
    )


def balance_percentiles(
    transactions: DataFrame,
    accounts: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Compute exact percentiles of the daily closing balances per branch district and year."""
    balances = closing_balances(transactions).join(
        accounts_with_district(accounts), "account_id"
    )
    materialized = materialize(
        balances.select("district_id", F.year("balance_date").alias("year"), "balance")
    )
    return exact_percentiles(
        materialized, "balance", _DISTRICT_YEAR_KEY, percentiles
    ).withColumnRenamed("count", "account_days")


def indicator_correlation(
    transactions: DataFrame, owners: DataFrame, districts: DataFrame
) -> DataFrame:
    """Correlate the districts' shares of overdrawn accounts with their unemployment, crime and average salary."""
    yearly = wide_to_long(
        districts,
        "district_id",
        "year",
        {year: _indicator_columns(year) for year in STATISTIC_YEARS},
    )
    indicators = [
        column for column in yearly.columns if column not in _DISTRICT_YEAR_KEY
    ]
    observations = (
        postings(transactions, "balance")
        .filter(F.col("year").isin(*STATISTIC_YEARS))
        .groupBy("account_id", "year")
        .agg((F.min("balance") < 0).alias("overdrawn"))
        .join(owners, "account_id")
        .groupBy(_DISTRICT_YEAR_KEY)
        .agg((F.count_if("overdrawn") / F.count("*")).alias("share"))
        .join(
            yearly.unpivot(
                _DISTRICT_YEAR_KEY, indicators, "indicator", "value"
            ).dropna(),
            _DISTRICT_YEAR_KEY,
        )
    )
    all_groups = create_small_dataframe(
        districts.sparkSession,
        product(STATISTIC_YEARS, indicators),
        "year int, indicator string",
    )
    # ``corr`` fails on a constant column, and floating-point error can give such a column a non-zero variance.
    has_variance = (F.min("share") < F.max("share")) & (F.min("value") < F.max("value"))
    pearson = F.try_divide(
        F.covar_pop("share", "value"), F.stddev_pop("share") * F.stddev_pop("value")
    )
    return (
        union_all([all_groups, observations])
        .groupBy("year", "indicator")
        .agg(
            F.count("value").alias("districts"),
            F.when(has_variance, pearson).alias("correlation"),
        )
    )


def _indicator_columns(year: int) -> dict[str, ColumnOrName]:
    return {
        "unemployment_rate": f"unemployment_rate_{year % 100}",
        "crimes_per_1000": F.try_divide(
            F.col(f"num_crimes_{year % 100}") * 1000.0, "num_inhabitants"
        ),
        "average_salary": "average_salary",
    }
