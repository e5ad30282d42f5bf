"""Report jobs against their plain-SQL statements, run by DuckDB over the same tables."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from railbird.plans import reports, reports_sql

CASES = [
    (reports.hourly_summary, reports_sql.HOURLY_ROLLUP_SQL),
    (reports.site_totals, reports_sql.SITE_TOTALS_SQL),
    (reports.tournament_entries, reports_sql.TOURNAMENT_ENTRIES_SQL),
    (reports.buy_in_summary, reports_sql.BUY_IN_SUMMARY_SQL),
    (reports.tournament_name_features, reports_sql.TOURNAMENT_NAME_FEATURES_SQL),
    (reports.hud, reports_sql.HUD_SQL),
    (reports.player_totals, reports_sql.PLAYER_TOTALS_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01"))
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    return folder


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, tables, job, sql):
    con = duckdb.connect()
    for name in ("seat_results", "tourney_results"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    res = con.execute(sql)
    sql_cols = [d[0] for d in res.description]
    expected = _rows(res.fetchall())
    got_df = job(spark, tables)
    assert got_df.columns == sql_cols
    got = _rows(got_df.collect())
    assert len(got) == len(expected)
    assert got == expected
