"""Loading comma-separated exports held as lines: declared-schema loads with quarantine, and schema scans.

Input is a DataFrame of lines (file_name, line_no, line), as read by
``tabula.sources.lines.read_text_lines`` or kept in a table. Every line is
classified on its own, so the work is a narrow map over the lines: no shuffle,
no ordering, and any number of files in any number of partitions. Lines that
do not fit the declared layout go whole to a quarantine table instead of
failing the load or being dropped silently.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabula.functions.text import DECIMAL_PATTERN, parse_integer, strip_cr

INTEGER_TYPES = ("int", "bigint")


@dataclass
class LinePlan:
    """Classified lines and the values that a loaded line gives."""

    classified: DataFrame
    values: list[Column]

    @property
    def loaded(self) -> DataFrame:
        return self.classified.where(F.col("status") == "loaded").select("file_name", "line_no", *self.values)

    @property
    def quarantine(self) -> DataFrame:
        return self.classified.where(F.col("status") == "quarantined").select("file_name", "line_no", "text", "n_fields")

    @property
    def outcome(self) -> DataFrame:
        """Every line once, with line_status, its values, and text and field count if it is quarantined.

        Written partitioned by line_status, it holds a whole load after one
        pass; ``loaded_rows`` and ``quarantined_lines`` each read their part.
        """
        rejected = F.col("status") == "quarantined"
        return self.classified.select(
            "file_name",
            "line_no",
            *self.values,
            F.when(rejected, F.col("text")).alias("line_text"),
            F.when(rejected, F.col("n_fields")).alias("line_fields"),
            F.col("status").alias("line_status"),
        )


def loaded_rows(outcome: DataFrame) -> DataFrame:
    """The loaded rows of a written ``LinePlan.outcome``."""
    return outcome.where(F.col("line_status") == "loaded").drop("line_text", "line_fields", "line_status")


def quarantined_lines(outcome: DataFrame) -> DataFrame:
    """The quarantined lines of a written ``LinePlan.outcome``: file, line number, text and number of fields."""
    rejected = outcome.where(F.col("line_status") == "quarantined")
    return rejected.select("file_name", "line_no", F.col("line_text").alias("text"), F.col("line_fields").alias("n_fields"))


def _fields(text: Column, sep: str) -> Column:
    return F.split(text, re.escape(sep), -1)


def classify_lines(
    lines: DataFrame,
    width: int,
    header: str | None = None,
    sep: str = ",",
    field_ok: list[Column] | None = None,
) -> DataFrame:
    """Add text (line without its final carriage return), fields, n_fields and status.

    status is 'blank' for an empty line, 'header' for a line equal to
    ``header``, 'loaded' for a line of exactly ``width`` fields that pass
    ``field_ok`` (per field, given the field's Column ``f``), else 'quarantined'.
    """
    text = strip_cr("line")
    fields = _fields(F.col("text"), sep)
    staged = lines.withColumn("text", text).withColumn("fields", fields).withColumn("n_fields", F.size("fields"))
    right_width = F.col("n_fields") == F.lit(width)
    checks = [F.coalesce(ok, F.lit(False)) for ok in (field_ok or [])]
    fields_ok = reduce(lambda a, b: a & b, checks, F.lit(True))
    status = F.when(F.col("text") == F.lit(""), F.lit("blank"))
    if header is not None:
        status = status.when(F.col("text") == F.lit(header), F.lit("header"))
    status = status.when(right_width & fields_ok, F.lit("loaded")).otherwise(F.lit("quarantined"))
    return staged.withColumn("status", status)


def load_typed(lines: DataFrame, fields: list[tuple[str, str]], header: str | None = None, sep: str = ",") -> LinePlan:
    """Load lines under a declared schema of integer fields; no type inference.

    A field, trimmed of spaces, must be empty (null) or an optional minus sign
    and digits that fit its type. Any other line, or a line with the wrong
    number of fields, is quarantined whole with its file, number and text.
    Each field is parsed once; the check and the loaded value share it.
    """
    for name, type_name in fields:
        if type_name not in INTEGER_TYPES:
            raise ValueError(f"field {name}: only {INTEGER_TYPES} are supported, not {type_name}")
    raw = [F.get(F.col("fields"), i) for i in range(len(fields))]
    parsed = lines.withColumn("fields", _fields(strip_cr("line"), sep)).select(
        "*", *[parse_integer(r, t).alias(f"_v{i}") for i, (r, (_, t)) in enumerate(zip(raw, fields))]
    )
    checks = [(F.trim(r) == F.lit("")) | F.col(f"_v{i}").isNotNull() for i, r in enumerate(raw)]
    classified = classify_lines(parsed.drop("fields"), len(fields), header, sep, checks)
    return LinePlan(classified, [F.col(f"_v{i}").alias(n) for i, (n, _) in enumerate(fields)])


def load_text(lines: DataFrame, names: list[str], header: str | None = None, sep: str = ",") -> LinePlan:
    """Load lines of exactly ``len(names)`` fields as text, exactly as written; quarantine the rest."""
    return LinePlan(
        classify_lines(lines, len(names), header, sep), [F.get(F.col("fields"), i).alias(n) for i, n in enumerate(names)]
    )


def line_counts(lines: DataFrame, status: str = "status") -> DataFrame:
    """Lines read, loaded, skipped (blank or header) and quarantined, in one aggregation."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col(status) == "loaded").alias("lines_loaded"),
        F.count_if(F.col(status).isin("blank", "header")).alias("lines_skipped"),
        F.count_if(F.col(status) == "quarantined").alias("lines_quarantined"),
    )


def write_load(plan: LinePlan, out_dir: str) -> DataFrame:
    """Write every line's outcome to ``out_dir``/lines in one pass and the line counts to ``out_dir``/counts.

    Returns the written outcome. The counts read only its folder names and row counts.
    """
    outcome = plan.outcome
    outcome.write.partitionBy("line_status").parquet(f"{out_dir}/lines")
    written = outcome.sparkSession.read.schema(outcome.schema).parquet(f"{out_dir}/lines")
    line_counts(written, "line_status").write.parquet(f"{out_dir}/counts")
    return written


def scan_report(lines: DataFrame, width: int | None, header: bool, sep: str = ",") -> DataFrame:
    """Schema of delimited lines with inferred column types, and null counts per column.

    With ``header`` line 1 of each file names the columns and is not data; otherwise columns are named _c0, _c1, ... Blank lines are skipped;
    every other line is a record, padded with nulls or truncated to the width.
    An empty field is null. A column's type is the first of int, bigint,
    double and string that every non-null value parses as exactly.
    """
    text = strip_cr("line")
    staged = lines.select("file_name", "line_no", text.alias("text"))
    records = staged.where(F.col("text") != "")
    if header:
        head = staged.where(F.col("line_no") == 1).orderBy("file_name").select("text").first()
        if head is None:
            raise ValueError("no header line")
        names = head["text"].split(sep)
        if width is not None:
            names = (names + [f"_c{i}" for i in range(len(names), width)])[:width]
        records = records.where(F.col("line_no") > 1)
    else:
        if width is None:
            first = records.orderBy("file_name", "line_no").select("text").first()
            width = 0 if first is None else len(first["text"].split(sep))
        names = [f"_c{i}" for i in range(width)]
    width = len(names)
    cells = records.select(F.posexplode(_fields(F.col("text"), sep)).alias("position", "value")).where(F.col("position") < width)
    v = F.nullif(F.col("value"), F.lit(""))
    is_int = v.rlike(r"^[+-]?[0-9]+\z")
    flags = cells.select(
        "position",
        v.alias("v"),
        (is_int & v.try_cast("int").isNotNull()).alias("is_int"),
        (is_int & v.try_cast("bigint").isNotNull()).alias("is_bigint"),
        v.rlike(DECIMAL_PATTERN).alias("is_double"),
    )
    per_position = flags.groupBy("position").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count("v").alias("n_non_null"),
        F.bool_and(F.col("v").isNull() | F.col("is_int")).alias("all_int"),
        F.bool_and(F.col("v").isNull() | F.col("is_bigint")).alias("all_bigint"),
        F.bool_and(F.col("v").isNull() | F.col("is_double")).alias("all_double"),
    )
    spark = lines.sparkSession
    positions = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "position int, name string")
    kind = (
        F.when(F.coalesce(F.col("all_int"), F.lit(True)), "int")
        .when(F.col("all_bigint"), "bigint")
        .when(F.col("all_double"), "double")
        .otherwise("string")
    )
    # Every record has a first cell, so the fullest position counts the records.
    n_records = F.coalesce(F.max("n_cells").over(Window.partitionBy(F.lit(1))), F.lit(0))
    non_null = F.coalesce(F.col("n_non_null"), F.lit(0)).cast("bigint")
    # Short records have no cell at a position: those count as nulls.
    return positions.join(per_position, "position", "left").select(
        F.col("position").cast("int").alias("position"),
        "name",
        kind.alias("data_type"),
        (n_records - non_null).cast("bigint").alias("n_null"),
        non_null.alias("n_non_null"),
    ).orderBy("position")
