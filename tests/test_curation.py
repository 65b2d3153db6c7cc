"""The latest-version table: any batch order and replays give the same table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from tabula.operators.dedupe import latest_per_key
from tabula.plans import curation, result_sql
from tabula.plans.curation import delivery_latest_upsert, merge_latest, read_latest
from tests.conftest import assert_matches_sql, data_dir

DDL = "record_id bigint, recorded_at timestamp_ntz, value int"


def _rows():
    # Made-up versions: record 1 corrected twice, record 2 once, record 3 with a null value.
    t = dt.datetime(2025, 1, 1)
    return [
        (1, t, 10),
        (1, t + dt.timedelta(days=3), 11),
        (1, t + dt.timedelta(days=5), 12),
        (2, t, 20),
        (2, t, 20),
        (2, t + dt.timedelta(days=1), 21),
        (3, t + dt.timedelta(days=2), None),
    ]


def _merge(spark, rows, path, **options):
    merge_latest(spark.createDataFrame(rows, DDL), path, "record_id", "recorded_at", **options)


def _stored(spark, path):
    return sorted(tuple(r)[:3] for r in read_latest(spark, path).collect())


def test_merge_order_and_replay_do_not_matter(spark, tmp_path):
    rows = _rows()
    batches = [rows[:3], rows[3:5], rows[5:]]
    expected = sorted(tuple(r) for r in latest_per_key(spark.createDataFrame(rows, DDL), "record_id", "recorded_at").collect())
    for order in ([0, 1, 2], [2, 0, 1], [1, 2, 0, 1]):
        path = str(tmp_path / "-".join(map(str, order)))
        for i in order:
            _merge(spark, batches[i], path)
        assert _stored(spark, path) == expected
    assert [r[2] for r in expected] == [12, 21, None]


def test_merge_rewrites_only_touched_partitions(spark, tmp_path):
    path = tmp_path / "table"
    _merge(spark, [(i, dt.datetime(2025, 1, 1), i) for i in range(200)], str(path), buckets=16)
    before = {str(f) for f in path.glob("bucket_of_16=*/*.parquet")}
    _merge(spark, [(7, dt.datetime(2025, 1, 2), -7)], str(path), buckets=16)
    assert len(before - {str(f) for f in path.glob("bucket_of_16=*/*.parquet")}) == 1
    expected = [-7 if i == 7 else i for i in range(200)]
    assert [r[2] for r in _stored(spark, str(path))] == expected
    _merge(spark, [], str(path), buckets=16)
    assert [r[2] for r in _stored(spark, str(path))] == expected


def test_large_buckets_are_merged_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(curation, "ROWS_PER_TASK", 50)
    path = tmp_path / "table"
    for value in (1, 2):
        _merge(spark, [(i, dt.datetime(2025, 1, value), value) for i in range(400)], str(path), buckets=2)
    # 400 old and 400 new rows in two buckets, 50 a task.
    assert len(list(path.glob("bucket_of_2=*/*.parquet"))) == 16
    assert [r[2] for r in _stored(spark, str(path))] == [2] * 400


def test_merge_computes_its_batch_twice_at_most(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def counted(row):
        computed.add(1)
        return row

    for day in (1, 2):
        # Made-up versions; nulls in key and value are merged like any other.
        rows = [(i or None, dt.datetime(2025, 1, day), day if i % 2 else None) for i in range(50)]
        merge_latest(spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), DDL), str(tmp_path / "table"), "record_id", "recorded_at", 4)
    # Once to find the buckets it touches and their rows, once to write.
    assert computed.value == 2 * 2 * 50
    assert sorted(r[2] or 0 for r in read_latest(spark, str(tmp_path / "table")).collect()) == [0] * 25 + [2] * 25


def test_another_number_of_buckets_is_refused(spark, tmp_path):
    _merge(spark, _rows(), str(tmp_path / "table"), buckets=4)
    with pytest.raises(AnalysisException):
        _merge(spark, _rows(), str(tmp_path / "table"), buckets=8)
    assert read_latest(spark, str(tmp_path / "none")) is None


def test_newest_rows_of_numbers_and_times_need_no_sort(spark):
    plan = latest_per_key(spark.createDataFrame(_rows(), DDL), "record_id", "recorded_at")
    assert "SortAggregate" not in plan._jdf.queryExecution().executedPlan().toString()


def test_delivery_latest_upsert_matches_sql(spark):
    directory = data_dir("odd")
    assert_matches_sql(delivery_latest_upsert(spark, directory), result_sql("delivery_latest_upsert"), directory)
