"""Cross-check queries: report totals agree with the clean table, and the unaudited exclusions."""

from __future__ import annotations

import pytest

from salesflow import oracle, queries
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_agree_with_the_clean_total(spark, request, folder):
    got = queries.report_consistency(spark, request.getfixturevalue(folder)).collect()
    assert len(got) == 7
    assert all(r.consistent for r in got)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audit_coverage_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(queries.audit_coverage(spark, path), path, oracle.reference_sql("audit_coverage"))


def test_unaudited_rows_close_the_gap(spark, odd):
    recon = {r.table_name: r.row_count for r in queries.row_reconciliation(spark, odd).collect()}
    audited = queries.exclusion_reasons(spark, odd).count()
    unaudited = queries.audit_coverage(spark, odd).collect()[0].unaudited_rows
    assert audited + unaudited == recon["excluded_rows"]
