"""Continuous loads of press export files, and running label counts.

Files land whole (all lines of one export file together). Each micro-batch is
parsed exactly as the batch load parses (``tabula.plans.ingest``), so the
stream and the batch load agree line for line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula import schemas as S
from tabula.plans.ingest import press_export_plan
from tabula.sources.delimited import loaded_rows, quarantined_lines
from tabula.streaming.common import schema_of, file_stream, latest_snapshot, read_batches, run_to_end, write_batch

LINES_SCHEMA = schema_of("file_name string, line_no int, line string")
OUTCOME_SCHEMA = schema_of(
    "file_name string, line_no int, "
    + "".join(f"{c} string, " for c in S.PRESS_TEXT_COLUMNS)
    + "line_text string, line_fields int, line_status string"
)
LABEL_COUNTS_SCHEMA = schema_of("band_type string, n bigint")


def _load_batch(batch: DataFrame, batch_id: int, output: str) -> None:
    write_batch(press_export_plan(batch).outcome, output, batch_id, ["line_status"])


def ingest_stream(spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Load export lines landing under ``source`` into ``output``; read them with ``read_ingested``.

    Each micro-batch is parsed once and written under its batch id; a batch
    replayed after a failure overwrites its own earlier attempt, and the
    checkpoint ensures no committed batch runs twice.
    """
    lines = file_stream(spark, source, LINES_SCHEMA, max_files_per_trigger)
    query = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _load_batch(df, batch_id, output))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def read_ingested(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """(runs, quarantine) loaded so far by ``ingest_stream``."""
    written = read_batches(spark, output, OUTCOME_SCHEMA)
    return loaded_rows(written), quarantined_lines(written)


def label_count_stream(spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Running count of loaded runs per label as written, over export lines landing under ``source``."""
    lines = file_stream(spark, source, LINES_SCHEMA, max_files_per_trigger)
    counts = press_export_plan(lines).loaded.groupBy(S.PRESS_TARGET).agg(F.count(F.lit(1)).alias("n"))
    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, output, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def read_label_counts(spark: SparkSession, output: str) -> DataFrame:
    return latest_snapshot(spark, output, LABEL_COUNTS_SCHEMA)
