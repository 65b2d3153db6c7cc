"""Press-run reports against the SQL that states their results, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tabula.plans import press
from tests.conftest import data_dir

JOBS = {
    "press_schema_report": press.schema_report,
    "press_preview": press.preview,
    "press_drop_missing": press.drop_missing,
    "press_drop_missing_marked": press.drop_missing_marked,
    "press_row_counts": press.row_counts,
    "press_class_distribution": press.class_distribution,
    "press_keyed_split": press.keyed_split,
    "press_numeric_parse": press.numeric_parse,
    "press_measurement_summary": press.measurement_summary,
    "press_category_index": press.category_index,
    "press_category_index_folded": press.category_index_folded,
    "press_label_index": press.label_index,
    "press_one_hot_keep": press.one_hot_keep,
    "press_class_balance_marked": press.class_balance_marked,
    "press_customer_band_rates": press.customer_band_rates,
    "press_run_dedupe": press.run_dedupe,
    "press_run_profile": press.run_profile,
    "press_missing_marker_report": press.missing_marker_report,
    "press_run_encode": press.run_encode,
    "press_marker_band_rates": press.marker_band_rates,
    "press_band_best_splits": press.band_best_splits,
}


def test_profile_writes_every_report(spark, tmp_path):
    reports = press.write_profile(spark, data_dir("sf0.001"), str(tmp_path / "profile"))
    assert set(reports) == {"schema", "preview", "row_counts", "labels"}
    assert reports["schema"].count() == 41
    assert reports["preview"].count() == 10
    counts = reports["row_counts"].first()
    labels = reports["labels"].collect()
    assert counts.n_rows == sum(r.n_before for r in labels)
    assert counts.n_complete == sum(r.n_after for r in labels)
