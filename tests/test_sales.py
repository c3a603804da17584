"""Account, order, opportunity and case reports against DuckDB statements of
the same meaning."""

import pytest
from keelson.operators import sales
from tests.conftest import duck_for, duck_rows, rows_of


def test_status_filter_against_duckdb(spark, sf01):
    got = rows_of(sales.cases_by_priority(spark.read.parquet(f"{sf01}/case_table.parquet"),
                                          status="Open"))
    expected = duck_rows(duck_for(sf01), """
        SELECT coalesce(nullif(trim(priority, ' '), ''), 'Unknown') AS priority,
               CAST(count(*) AS BIGINT) AS n
        FROM case_table WHERE status = 'Open' GROUP BY 1 ORDER BY n DESC, priority""")
    assert got == expected
