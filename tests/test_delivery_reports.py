"""Delivery reports against the SQL that states their results, run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabula.plans import delivery
from tests.conftest import data_dir

JOBS = {
    "delivery_project_label": delivery.project_label,
    "delivery_drop_missing": delivery.drop_missing,
    "delivery_row_counts": delivery.row_counts,
    "delivery_class_distribution": delivery.class_distribution,
    "delivery_preview": delivery.preview,
    "delivery_clinic_label_rates": delivery.clinic_label_rates,
    "delivery_keyed_split": delivery.keyed_split,
    "delivery_split_class_balance": delivery.split_class_balance,
    "delivery_category_index": delivery.category_index,
    "delivery_label_index": delivery.label_index,
    "delivery_one_hot": delivery.one_hot,
    "delivery_assemble_features": delivery.assemble_features,
    "delivery_normalize_l1": delivery.normalize_l1,
    "delivery_feature_stages_fit": delivery.feature_stages_fit,
    "delivery_logistic_score_fixed": delivery.logistic_score_fixed,
    "delivery_mlp_forward_fixed": delivery.mlp_forward_fixed,
    "delivery_rmse": delivery.rmse,
    "delivery_accuracy": delivery.accuracy,
    "delivery_test_error": delivery.test_error,
    "delivery_confusion_matrix": delivery.confusion_matrix,
    "delivery_roc_auc": delivery.roc_auc,
    "intake_arrival_delay": delivery.intake_arrival_delay,
    "delivery_record_versions": delivery.record_versions,
    "delivery_correction_columns": delivery.correction_columns,
}


def test_record_versions_move_each_row_once(spark):
    # An Expand would send one more copy of every row for each further column of distinct values.
    plan = delivery.record_versions(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


def test_correction_columns_of_odd_versions(spark, tmp_path):
    # Made-up versions: copies, a value that goes missing and comes back, a record that moves to another clinic, and a null key.
    t = [dt.datetime(2025, 1, d) for d in range(1, 5)]
    rows = [
        (1, 7, t[0], 30, 1), (1, 7, t[0], 30, 1), (1, 7, t[1], None, 1), (1, 7, t[2], None, 0), (1, 8, t[3], 31, 0), (1, 8, t[3], 31, 0),
        (2, 7, t[0], 40, None), (None, 9, t[0], 20, 1), (None, 9, t[1], 20, 1), (3, 9, None, 50, 1), (3, 9, t[0], 51, 1),
    ]
    table = spark.createDataFrame(rows, "record_id bigint, clinic_id bigint, recorded_at timestamp_ntz, age int, caesarean int")
    table = table.select("*", *[F.lit(None).cast("int").alias(c) for c in ("delivery_number", "delivery_time", "blood_pressure", "heart_problem")])
    table.write.parquet(str(tmp_path / "deliveries.parquet"))
    found = {(r.clinic_id, r.column): (r.n_comparisons, r.n_changed) for r in delivery.correction_columns(spark, str(tmp_path)).collect()}
    assert len(found) == 18
    assert {k: v for k, v in found.items() if v[1]} == {(7, "age"): (2, 1), (7, "caesarean"): (2, 1), (8, "age"): (1, 1), (9, "age"): (2, 1)}
    assert (found[7, "heart_problem"], found[8, "caesarean"], found[9, "caesarean"]) == ((2, 0), (1, 0), (2, 0))


def test_correction_columns_shuffle_each_value_once(spark):
    # Aggregates over copies and a struct of all measured values would widen the rows on their two ways.
    plan = delivery.correction_columns(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "partial_first" not in plan and "struct(age" not in plan
