"""Approximate profiles against exact answers, and anomaly fences."""

from __future__ import annotations

import duckdb

from tabula import schemas as S
from tabula.plans import press
from tests.conftest import data_dir


def _con(directory):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW press_runs AS SELECT * FROM read_parquet('{directory}/press_runs.parquet')")
    return con


def test_distinct_estimates_within_five_percent(spark):
    directory = data_dir("sf0.01")
    got = {r.column: r.approx_distinct for r in press.distinct_approx(spark, directory).collect()}
    con = _con(directory)
    outside = 0
    for c in ["run_id", *S.PRESS_TEXT_COLUMNS]:
        exact = con.execute(f"SELECT count(DISTINCT {c}) FROM press_runs").fetchall()[0][0]
        if exact < 100:
            assert got[c] == exact, c
        elif abs(got[c] - exact) > 0.05 * exact:
            outside += 1
    assert outside <= 2


def test_quantiles_within_rank_error(spark):
    directory = data_dir("sf0.01")
    rows = {r.column: r for r in press.measurement_quantiles(spark, directory).collect()}
    parsed = press.numeric_parse(spark, directory).toPandas()
    for c in S.PRESS_MEASUREMENTS:
        values = sorted(v for v in parsed[c] if v == v)
        n = len(values)
        assert rows[c].n_non_null == n
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            q = rows[c][name]
            lo = sum(1 for v in values if v < q)
            hi = sum(1 for v in values if v <= q)
            # Some rank of q lies within 1% of n from p * n.
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n, (c, name)


def test_anomaly_removal_only_blanks_values(spark):
    directory = data_dir("sf0.01")
    parsed = {r.run_id: r for r in press.numeric_parse(spark, directory).collect()}
    cleaned = press.anomaly_removal(spark, directory).collect()
    assert len(cleaned) == len(parsed)
    blanked = 0
    for r in cleaned:
        for c in S.PRESS_MEASUREMENTS:
            if r[c] is None:
                blanked += parsed[r.run_id][c] is not None
            else:
                assert r[c] == parsed[r.run_id][c]
    assert blanked > 0
