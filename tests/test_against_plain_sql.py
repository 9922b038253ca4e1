"""Jobs expressible in SQL match their reference queries on typical, edge-case and empty data."""

from ledgerhouse.plain_sql import has_statement
from ledgerhouse.registry import get_all_jobs
from tests.comparing import parametrize_jobs


@parametrize_jobs("monetary_unit_audit_sample", on=["huge"])
def test_huge_amount_gets_proportional_sampling_hits(result):
    """The reference query enumerates every sampling point, which is infeasible for this dataset."""
    assert {row["hits"] for row in result.to_pylist() if row["amount"] == 1e17} == {
        10**11
    }
