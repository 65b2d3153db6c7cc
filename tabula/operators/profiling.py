"""Profiling a table: schema, preview, row and class counts, missing values, distinct counts, quantiles.

Each report is one aggregation over the table (partial aggregates on the map
side, a small final merge), so profiling a wide table costs one scan, not one
scan per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.operators.cleaning import all_present, any_marker, text_columns


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The schema as rows: position (0-based), name, data_type, nullable."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    schema = "position int, name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def preview(df: DataFrame, order_by: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in a repeatable order (ascending, nulls first).

    ``orderBy`` followed by ``limit`` plans as a top-k: each partition keeps its
    own ``n`` best rows and only those are merged.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def row_counts(df: DataFrame, columns: list[str] | None = None, marker: str | None = None) -> DataFrame:
    """Rows before and after dropping incomplete rows, in one pass.

    Returns n_rows and n_complete, and with ``marker`` also n_complete_marked,
    which treats a text value equal to the marker as missing too.
    """
    cols = columns or df.columns
    complete = all_present(cols)
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count_if(complete).alias("n_complete")]
    if marker is not None:
        marked = complete & ~any_marker([c for c in text_columns(df) if c in cols], marker)
        aggs.append(F.count_if(marked).alias("n_complete_marked"))
    return df.agg(*aggs)


def class_distribution(df: DataFrame, label: str | Column, name: str | None = None) -> DataFrame:
    """Each value of the label (null is its own group) with its row count ``n``."""
    label_col = F.col(label) if isinstance(label, str) else label
    alias = name or (label if isinstance(label, str) else "label")
    return df.groupBy(label_col.alias(alias)).agg(F.count(F.lit(1)).alias("n"))


def long_form(df: DataFrame, columns: list[str], keep: list[str] | None = None, name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` into (name, value) rows, values as text, nulls kept.

    Feeding the unpivot straight into an aggregate keeps it inside one
    generated stage, so the wide rows are never materialised.
    """
    keep = keep or []
    if not columns:
        raise ValueError("no columns to unpivot")
    projected = df.select(*keep, *[F.col(c).cast("string").alias(c) for c in columns])
    return projected.unpivot(keep, columns, name, value)


def missing_report(df: DataFrame, text_cols: list[str], numeric_cols: list[str], marker: str = "?") -> DataFrame:
    """Per text column: nulls, exact markers, and distinct values before and after cleaning.

    Cleaning drops nulls and markers, then trims and upper-cases categories; the
    columns in ``numeric_cols`` are instead read as decimal numbers, so '0.2' and
    '.2' are one value and unparseable text is dropped.
    """
    from tabula.functions.text import fold_upper, parse_decimal

    long = long_form(df, text_cols, name="column", value="value")
    numeric = F.col("column").isin(numeric_cols) if numeric_cols else F.lit(False)
    dropped = F.col("value").isNull() | (F.col("value") == F.lit(marker))
    clean_text = F.when(~dropped & ~numeric, fold_upper("value"))
    clean_number = F.when(~dropped & numeric, parse_decimal("value"))
    # One shuffle: (column, value) pairs with their counts; distinct counts come from the pairs.
    pairs = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy("column")
        .agg(
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_null"),
            F.sum(F.when(F.col("value") == F.lit(marker), F.col("n")).otherwise(0)).cast("bigint").alias("n_marker"),
            F.count("value").cast("bigint").alias("n_distinct_raw"),
            (F.countDistinct(clean_text) + F.countDistinct(clean_number)).cast("bigint").alias("n_distinct_clean"),
        )
        .orderBy(F.array_position(F.array(*[F.lit(c) for c in text_cols]), F.col("column")))
    )


def approx_distinct(df: DataFrame, columns: list[str], rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Estimated distinct non-null values per column, exact for small counts.

    The columns are unpivoted into (column, value) pairs and one HyperLogLog++
    sketch is kept per column: a grouped aggregate with one sketch per group
    rather than one row holding every column's sketch. Columns whose estimate
    is under ``exact_below`` are then counted exactly in a second pass, which
    stays small because those columns have few values.
    """
    long = long_form(df, columns, name="column", value="value")
    estimates = {r["column"]: int(r["n"]) for r in long.groupBy("column").agg(F.approx_count_distinct("value", rsd).alias("n")).collect()}
    small = [c for c in columns if estimates.get(c, 0) < exact_below]
    exact: dict[str, int] = {}
    if small:
        counted = long_form(df, small, name="column", value="value").where(F.col("value").isNotNull()).groupBy("column").agg(F.countDistinct("value").alias("n"))
        exact = {r["column"]: int(r["n"]) for r in counted.collect()}
    rows = [(c, exact.get(c, 0) if c in small else estimates[c]) for c in columns]
    return df.sparkSession.createDataFrame(rows, "column string, approx_distinct bigint")


def numeric_quantiles(df: DataFrame, columns: list[str], probs: list[float], names: list[str], accuracy: int = 10000) -> DataFrame:
    """Per numeric column: non-null count and approximate quantiles, in one aggregation.

    ``percentile_approx`` merges Greenwald-Khanna sketches; its rank error is
    at most 1/``accuracy`` of the count.
    """
    aggs = []
    for c in columns:
        aggs.append(F.count(c).alias(f"{c}__n"))
        aggs.append(F.percentile_approx(c, probs, accuracy).alias(f"{c}__q"))
    row = df.agg(*aggs)
    per_column = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__n").cast("bigint").alias("n_non_null"),
            *[F.col(f"{c}__q")[i].cast("double").alias(name) for i, name in enumerate(names)],
        )
        for c in columns
    ]
    return row.select(F.explode(F.array(*per_column)).alias("s")).select("s.*")


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per numeric column: non-null and missing counts, minimum, maximum and mean, in one aggregation."""
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__m"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
            F.avg(c).alias(f"{c}__avg"),
        ]
    row = df.agg(*aggs)
    per_column = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__n").cast("bigint").alias("n_non_null"),
            F.col(f"{c}__m").cast("bigint").alias("n_missing"),
            F.col(f"{c}__min").cast("double").alias("min_value"),
            F.col(f"{c}__max").cast("double").alias("max_value"),
            F.col(f"{c}__avg").cast("double").alias("mean_value"),
        )
        for c in columns
    ]
    return row.select(F.explode(F.array(*per_column)).alias("s")).select("s.*")


def label_rates(df: DataFrame, group: Column, label: Column, positive, labelled: Column | None = None, names: dict[str, str] | None = None) -> DataFrame:
    """Per group: rows, labelled rows, positive rows and the positive share of labelled rows.

    The share is null for a group with no labelled row. Grouping uses partial
    aggregation, so one group holding a large share of the rows costs no more
    than any other.
    """
    names = {"group": "group", "n_rows": "n_rows", "n_labelled": "n_labelled", "n_positive": "n_positive", "rate": "rate", **(names or {})}
    is_labelled = labelled if labelled is not None else label.isNotNull()
    agg = df.groupBy(group.alias(names["group"])).agg(
        F.count(F.lit(1)).alias(names["n_rows"]),
        F.count_if(is_labelled).alias(names["n_labelled"]),
        F.count_if(is_labelled & (label == F.lit(positive))).alias(names["n_positive"]),
    )
    return agg.withColumn(names["rate"], F.try_divide(F.col(names["n_positive"]).cast("double"), F.col(names["n_labelled"]).cast("double")))

