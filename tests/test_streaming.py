"""Streaming jobs on made-up landing files: exactly-once output across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tabula import schemas as S
from tabula.operators import models
from tabula.operators.encoding import assembler
from tabula.plans.ingest import press_export_plan
from tabula.streaming import press

INTAKE_DDL = (
    "intake_id bigint, clinic_id bigint, event_at timestamp_ntz, arrived_at timestamp_ntz, "
    "age int, delivery_number int, delivery_time int, blood_pressure int, heart_problem int"
)


def _intake_rows(ids, day):
    # Made-up intake messages arriving on ``day``; a re-sent copy repeats every field but the
    # arrival time, and id 4 has a missing feature.
    arrived = dt.datetime(2025, 1, day, 12, 0, 0)
    return [(i, 100 + i % 2, dt.datetime(2025, 1, 1 + i % 3, 8), arrived, 20 + i, 1, i % 3, 1, None if i == 4 else i % 2) for i in ids]


def _model(spark, path):
    # Made-up training rows for a small logistic model.
    rows = [(20 + i % 20, 1 + i % 3, i % 3, i % 3, i % 2, (i % 5 > 1) * 1) for i in range(200)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in [*S.DELIVERY_FEATURES, "label"]))
    model = Pipeline(stages=[assembler(S.DELIVERY_FEATURES), models.logistic(0.01)]).fit(df)
    model.write().save(path)
    return model


def _lines(files):
    rows = []
    for name, lines in files.items():
        rows += [(name, i + 1, line) for i, line in enumerate(lines)]
    return rows


def test_press_ingest_stream_equals_batch_load(spark, tmp_path):
    root = str(tmp_path)
    good = ",".join(["x"] * 39 + ["band"])
    other = ",".join(["y"] * 39 + ["NoBand"])
    # Made-up export files: whole lines, a broken record split over two lines, a blank line.
    files = {
        "a.data": [good, other + "\r", "20240101,broken", "tail,of,record", ""],
        "b.data": [good, good],
        "c.data": [other],
    }
    ddl = "file_name string, line_no int, line string"
    landing = os.path.join(root, "landing")
    for n, names in enumerate([["a.data"], ["b.data", "c.data"]], start=1):
        spark.createDataFrame(_lines({k: files[k] for k in names}), ddl).write.parquet(os.path.join(landing, f"wave{n}"))
        press.ingest_stream(spark, os.path.join(landing, "*"), os.path.join(root, "out"), os.path.join(root, "ckpt"), 1)
        press.label_count_stream(spark, os.path.join(landing, "*"), os.path.join(root, "counts"), os.path.join(root, "ckpt_counts"), 1)
    press.ingest_stream(spark, os.path.join(landing, "*"), os.path.join(root, "out"), os.path.join(root, "ckpt"), 1)
    runs, quarantine = press.read_ingested(spark, os.path.join(root, "out"))
    plan = press_export_plan(spark.createDataFrame(_lines(files), ddl))
    assert sorted(map(tuple, runs.collect())) == sorted(map(tuple, plan.loaded.collect()))
    assert sorted((r.file_name, r.line_no) for r in quarantine.collect()) == [("a.data", 3), ("a.data", 4)]
    counts = {r.band_type: r.n for r in press.read_label_counts(spark, os.path.join(root, "counts")).collect()}
    assert counts == {"band": 3, "NoBand": 2}
    assert runs.where(F.col(S.PRESS_TARGET).isNull()).count() == 0
