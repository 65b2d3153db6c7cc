"""Batch loads of export files: declared-schema loads with quarantine, and schema scans.

The export tables hold one row per text line (file_name, line_no, line), as
``tabula.sources.lines.read_text_lines`` reads them from storage. A load
parses every line once and writes it, loaded or quarantined, under a fresh
folder in the shared working folder, with its line counts beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabula import schemas as S
from tabula.session import new_work_dir, read_table
from tabula.sources import delimited


def delivery_export_plan(lines: DataFrame) -> delimited.LinePlan:
    """Clinic CSV exports under the declared delivery schema; header lines are skipped wherever they occur."""
    return delimited.load_typed(lines, S.DELIVERY_EXPORT_FIELDS, header=S.DELIVERY_EXPORT_HEADER)


def press_export_plan(lines: DataFrame) -> delimited.LinePlan:
    """Headerless press exports: lines of exactly 40 fields load as text, others are quarantined."""
    return delimited.load_text(lines, S.PRESS_TEXT_COLUMNS)


def load_exports(spark: SparkSession, plan: delimited.LinePlan, purpose: str) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Write a load and read its parts back: (loaded, quarantine, line counts)."""
    out = new_work_dir(spark, purpose)
    written = delimited.write_load(plan, out)
    counts = spark.read.parquet(f"{out}/counts").first().asDict()
    return delimited.loaded_rows(written), delimited.quarantined_lines(written), counts


def delivery_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed delivery rows loaded from the clinic exports (the quarantine is written beside them)."""
    lines = read_table(spark, data_dir, "delivery_export_lines")
    loaded, _, _ = load_exports(spark, delivery_export_plan(lines), "delivery-ingest")
    return loaded


def press_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """40-column text rows loaded from the press exports (the quarantine is written beside them)."""
    lines = read_table(spark, data_dir, "press_export_lines")
    loaded, _, _ = load_exports(spark, press_export_plan(lines), "press-ingest")
    return loaded


def delivery_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema of the clinic exports read with header names and inferred types, with null counts."""
    return delimited.scan_report(read_table(spark, data_dir, "delivery_export_lines"), width=None, header=True)


def press_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema of the headerless press exports read with positional names and inferred types."""
    return delimited.scan_report(read_table(spark, data_dir, "press_export_lines"), width=len(S.PRESS_TEXT_COLUMNS), header=False)
