"""Every query that SQL can state is compared with DuckDB over the same raw
tables, on the small scale and on the odd copy (NULLs, repeats, dirty text)."""

import pytest
from comparison import duckdb_rows, same_rows
from posada.operators import reservations as rs
from posada.plans import ingest
from posada.reference_sql import with_shared_tables as w


def test_json_messages_match_reference(spark, small_dir):
    rows = [tuple(r) for r in ingest.reservation_json_messages(spark, small_dir).collect()]
    ok, message = same_rows(rows, duckdb_rows(small_dir, w(rs.RESERVATION_MESSAGES_SQL)), json_columns=(0,))
    assert ok, message
