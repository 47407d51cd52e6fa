"""Test that reports with exact results match their SQL definitions on the sample tables."""

from __future__ import annotations

import duckdb
import pytest

from takebook.definitions import build_relation_sql
from takebook.llm import queries
from takebook.sources.tables import table_path
from tests.compare import assert_same_rows

REPORTS = {
    "near_duplicate_report": queries.near_duplicate_report,
    "repeated_bytes_report": queries.repeated_bytes_report,
    "exact_contamination": queries.contamination_report,
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_definition(spark, sample_dir, tmp_path, name):
    with duckdb.connect(config={"temp_directory": str(tmp_path)}) as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(table_path(sample_dir, table)).create_view(table)
        expected = conn.sql(build_relation_sql(name)).to_arrow_table()
    assert_same_rows(
        REPORTS[name](spark, sample_dir).select(*expected.column_names).toArrow(),
        expected,
    )
