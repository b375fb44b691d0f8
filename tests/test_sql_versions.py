"""Queries that SQL can state, compared with their SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from barwise.plans import features, ingest
from barwise.sources.bars import TRADED_LINES_SQL
from barwise.sources.trades import HOURLY_BARS_FROM_TRADES_SQL, MINUTE_BARS_FROM_TRADES_SQL

CASES = [
    (ingest.bars_from_trades, MINUTE_BARS_FROM_TRADES_SQL, ["symbol", "date_time"]),
    (ingest.hourly_bars_from_trades, HOURLY_BARS_FROM_TRADES_SQL, ["symbol", "date_time"]),
    (ingest.bars_against_trades, ingest.BARS_AGAINST_TRADES_SQL, ["symbol", "date_time"]),
    (ingest.plan_backfill, ingest.PLAN_BACKFILL_SQL, ["symbol", "start_time"]),
    (features.filter_traded, TRADED_LINES_SQL, ["source_file", "line_no", "ingested_at"]),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def _duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in ("trades", "minute_bars", "symbols"):
        con.execute(f"create view {name} as select * from read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_sql(spark, folder, query, sql, key):
    got = query(spark, folder).toPandas()
    exp = _duck(folder, sql)
    assert list(got.columns) == list(exp.columns)
    got = got.sort_values(key + list(got.columns.difference(key))).reset_index(drop=True)
    exp = exp.sort_values(key + list(exp.columns.difference(key))).reset_index(drop=True)
    assert len(got) == len(exp)
    for c in got.columns:
        if pd.api.types.is_float_dtype(exp[c]):
            pd.testing.assert_series_equal(got[c], exp[c], check_names=False, rtol=1e-12, atol=1e-9, check_dtype=False)
        elif pd.api.types.is_datetime64_any_dtype(exp[c]):
            assert (pd.to_datetime(got[c]).values == pd.to_datetime(exp[c]).values).all(), c
        else:
            assert got[c].astype(object).tolist() == exp[c].astype(object).tolist(), c
