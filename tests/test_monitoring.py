"""Drift against its SQL; calibration and backtest by their laws and on made-up versions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabula import schemas as S
from tabula.operators.bootstrap import alike_records, draws, group_draws, metric_intervals, resampled_metrics
from tabula.operators.history import known_before
from tabula.plans import delivery, experiments, monitoring, result_sql
from tests.conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drift_matches_sql(spark, scale):
    directory = data_dir(scale)
    assert_matches_sql(monitoring.intake_feature_drift(spark, directory), result_sql("intake_feature_drift"), directory, rel=1e-6)


def test_no_drift_between_equal_tables(spark):
    # Made-up rows, the same on both sides.
    rows = spark.createDataFrame([("m", 1), ("m", 1), ("m", None)], "month string, x int")
    found = monitoring.feature_drift(rows, rows, ["x"], "month").first()
    assert (found.n_rows, found.n_missing, found.n_unseen, found.psi) == (3, 1, 0, 0.0)


def test_calibration_laws(spark):
    directory = data_dir("sf0.01")
    rows = monitoring.delivery_probability_calibration(spark, directory).collect()
    test = experiments.delivery_split(spark, directory).test
    n, n_positive = test.agg(F.count("*"), F.sum(S.DELIVERY_TARGET)).first()
    assert sum(r.n for r in rows) == n and sum(r.n_positive for r in rows) == n_positive
    for r in rows:
        assert r.bin / 10 <= r.mean_probability <= (r.bin + 1) / 10
        assert math.isclose(r.positive_rate, r.n_positive / r.n)
    assert abs(sum(r.n * r.mean_probability for r in rows) - n_positive) <= 0.05 * n


def test_backtest_counts_and_floor(spark):
    directory = data_dir("sf0.01")
    found = monitoring.delivery_quarterly_backtest(spark, directory).orderBy("quarter_start").collect()
    table = spark.read.parquet(f"{directory}/deliveries.parquet").toPandas().drop_duplicates(["record_id", "recorded_at"])
    table["quarter"] = table["recorded_at"].dt.to_period("Q")
    table = table.sort_values("recorded_at")
    first = table.groupby("record_id")["quarter"].transform("min")
    needed = [*S.DELIVERY_FEATURES, S.DELIVERY_TARGET]
    assert len(found) > 3 and found[0].test_accuracy == found[0].stale_accuracy
    for r in found:
        start = dt.datetime.combine(r.quarter_start, dt.time())
        train = table[table["recorded_at"] < start].groupby("record_id").tail(1)
        test = table[(table["quarter"].dt.start_time == start) & (first == table["quarter"])].groupby("record_id").tail(1)
        assert (r.n_train, r.n_test) == (len(train.dropna(subset=needed)), len(test.dropna(subset=needed)))
        assert r.n_test < 1000 or r.test_accuracy >= 0.72


def test_backtest_of_one_label_and_of_nothing(spark):
    # Made-up records over two quarters, all with label 1.
    ddl = "id bigint, at timestamp_ntz, x int, y int"
    rows = [(1, dt.datetime(2025, 1, 5), 3, 1), (2, dt.datetime(2025, 4, 5), 4, 1)]
    found = monitoring.backtest(spark, spark.createDataFrame(rows, ddl), ["x"], "y", "id", "at").collect()
    assert [tuple(r) for r in found] == [(dt.date(2025, 4, 1), 1, 1, None, None)]
    assert monitoring.backtest(spark, spark.createDataFrame([], ddl), ["x"], "y", "id", "at").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clinic_history_matches_sql(spark, scale):
    directory = data_dir(scale)
    assert_matches_sql(delivery.intake_clinic_history(spark, directory), result_sql("intake_clinic_history"), directory)


def test_history_holds_nothing_from_the_future(spark):
    # Made-up versions: record 1 moves from group a to b at time 3; one question is asked at the very moment of a version.
    def at(hour):
        return dt.datetime(2024, 1, 1 + hour // 24, hour % 24)

    versions = spark.createDataFrame([(1, at(1), "a", 1), (1, at(3), "b", None), (2, at(30), "a", 0), (2, at(30), "a", 0)], "id int, at timestamp, grp string, y int")
    moments = spark.createDataFrame([(at(h), g) for h in (1, 2, 3, 4, 50) for g in "abc"], "asked timestamp, grp string")
    facts = {"n": F.lit(1), "known": F.col("y").isNotNull().cast("int")}
    found = known_before(moments, "asked", versions, "id", "at", "grp", facts).collect()
    nonzero = {(r.asked, r.grp): (r.n, r.known) for r in found if r.n}
    assert len(found) == 15
    assert nonzero == {(at(2), "a"): (1, 1), (at(3), "a"): (1, 1), (at(4), "b"): (1, 0), (at(50), "a"): (1, 1), (at(50), "b"): (1, 0)}


def test_history_of_null_groups_and_times_needs_no_join(spark):
    # Made-up versions; groups and the times of questions may be null, and some days have questions only.
    days = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    versions = spark.createDataFrame([(1, days[0], None, 1), (1, days[2], "a", 1), (2, days[0], None, None), (None, days[1], "a", 1), (None, days[3], "a", None)], "id int, at timestamp, grp string, y int")
    moments = spark.createDataFrame([(n, at, g) for n, at in enumerate([None, *days]) for g in ("a", None)], "n int, asked timestamp, grp string")
    found = known_before(moments, "asked", versions, "id", "at", "grp", {"known": F.lit(1), "sum": F.col("y")})
    counts = {(r.n, r.grp): (r.known, r.sum) for r in found.collect()}
    assert [counts[n, "a"] for n in range(6)] == [(0, 0), (0, 0), (0, 0), (1, 1), (2, 2), (2, 1)]
    assert [counts[n, None] for n in range(6)] == [(0, 0), (0, 0), (2, 1), (2, 1), (1, 0), (1, 0)]
    assert known_before(moments.limit(0), "asked", versions, "id", "at", "grp", {"known": F.lit(1)}).count() == 0
    assert known_before(moments, "asked", versions.limit(0), "id", "at", "grp", {"known": F.lit(1)}).where("known = 0").count() == 12
    # A join of each day's sums with its running sums would move all questions once more.
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_history_counts_a_version_once(spark):
    # Made-up versions: record 1 has one version three times, once with another value in a column that is not asked for and once in one that is.
    at = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    versions = spark.createDataFrame([(1, at[0], "a", 1, 5), (1, at[0], "a", 1, 6), (1, at[0], "a", 2, 5), (1, at[2], "a", 3, 5)], "id int, at timestamp, grp string, y int, z int")
    moments = spark.createDataFrame([(t, "a") for t in at], "asked timestamp, grp string")
    found = known_before(moments, "asked", versions, "id", "at", "grp", {"n": F.lit(1), "y": F.col("y")})
    rows = sorted((r.asked, r.n, r.y) for r in found.collect())
    assert [r[1] for r in rows] == [0, 1, 1, 1] and rows[1][2] in (1, 2) and rows[3][2] == 3
    # An aggregate for each column of a version would widen the rows that are shuffled.
    assert "partial_first" not in found._jdf.queryExecution().executedPlan().toString()


def test_recalibration_helps(spark):
    rows = {r.scores: r for r in monitoring.delivery_recalibration(spark, data_dir("sf0.01")).collect()}
    before, after = rows["model"], rows["recalibrated"]
    assert before.n_test == after.n_test >= 10_000
    assert after.calibration_error <= 0.03 and after.brier_score <= before.brier_score + 0.005


def test_records_are_drawn_like_with_replacement():
    found = draws(np.arange(20_000), 50)
    assert abs(found.mean() - 1) < 0.01 and abs(found.var() - 1) < 0.02
    assert abs(np.corrcoef(found[:, 0], found[:, 1])[0, 1]) < 0.03
    assert (draws(np.array([5, 5]), 9)[0] == draws(np.array([5]), 9)[0]).all()


def test_intervals_match_a_plain_bootstrap(spark):
    # Made-up scores of two models; every third record has two rows.
    rng = np.random.default_rng(5)
    record = np.concatenate([np.arange(1500), np.arange(0, 1500, 3)])
    y = rng.integers(0, 2, 1500)[record]
    p = {"a": np.round(0.3 * y + 0.7 * rng.random(len(y)), 2), "b": np.round(0.1 * y + 0.9 * rng.random(len(y)), 2)}
    right = {m: (p[m] > 0.5) == (y == 1) for m in p}

    def metrics(rows):
        found = {}
        for m in p:
            ranks = pd.Series(p[m][rows]).rank().to_numpy()
            pos = y[rows] == 1
            auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
            found["accuracy", m], found["roc_auc", m] = right[m][rows].mean(), auc
        return found | {(k, "difference"): found[k, "b"] - found[k, "a"] for k in ("accuracy", "roc_auc")}

    of_record = [np.flatnonzero(record == r) for r in range(1500)]
    plain = pd.DataFrame([metrics(np.concatenate([of_record[r] for r in rng.integers(0, 1500, 1500)])) for _ in range(600)])
    table = pd.DataFrame({"id": record, "y": y} | {f"p_{m}": p[m] for m in p} | {f"right_{m}": right[m] for m in p})
    whole = metrics(np.arange(len(y)))
    estimates = spark.createDataFrame([(k, m, float(v)) for (k, m), v in whole.items() if m != "difference"], "metric string, model string, estimate double")
    found = metric_intervals(resampled_metrics(spark.createDataFrame(table).repartition(3), "id", ["a", "b"]), estimates, "a", "b").collect()
    assert len(found) == 6
    for r in found:
        low, high = plain[r.metric, r.model].quantile([0.025, 0.975])
        assert math.isclose(r.estimate, whole[r.metric, r.model], abs_tol=1e-9)
        assert abs(r.lower - low) < 0.2 * (high - low) and abs(r.upper - high) < 0.2 * (high - low), (r, low, high)


def test_records_that_are_alike_are_drawn_as_one_group(spark):
    # Made-up rows: 30,000 records, every tenth with a second row, that differ in few ways.
    rows = spark.range(33_000).select((F.col("id") % 30_000).alias("record"), (F.col("id") % 10).alias("code"))
    groups = alike_records(rows, ["code"]).toPandas()
    assert len(groups) == 20 and groups["size"].sum() == 30_000
    assert sum(size * sum(n) for size, n in zip(groups["size"], groups["n"])) == 33_000
    found = group_draws(np.arange(300), np.full(300, 900), 100)
    assert abs(found.mean() - 900) < 1 and abs(found.var() - 900) < 30
    assert (group_draws(np.arange(9), np.ones(9, int), 5) == draws(np.arange(9), 5)).all()
