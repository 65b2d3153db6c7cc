"""Jobs over the wide press-run table: profiling, cleaning, encoding and measurement statistics.

Press runs arrive with every field as text: '?' marks a missing value,
categories come in several letter cases and one number is spelt several ways.
Reports that describe the table as loaded keep the text as stored; cleaning
jobs fold case, treat the marker as missing and read measurements as numbers.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula import schemas as S
from tabula.functions.text import fold_lower, fold_upper, parse_decimal
from tabula.operators import cleaning, encoding, profiling
from tabula.operators.best_splits import best_splits
from tabula.operators.combinations import exact_medians, telling_combinations
from tabula.operators.split import with_keyed_part
from tabula.session import new_work_dir, read_table, spread

# Seed and weights of the keyed train/test split of press runs.
SPLIT_SEED = 1
SPLIT_WEIGHTS = (0.8, 0.2)


def press_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "press_runs")


def complete_runs(df: DataFrame) -> DataFrame:
    """Runs with no null in any column; '?' is ordinary text, so only broken-record fragments go."""
    return cleaning.drop_missing(df)


def split_runs(df: DataFrame) -> DataFrame:
    """Add the keyed part ('train' 80%, 'test' 20%) of each run."""
    return with_keyed_part(df, S.PRESS_KEY, SPLIT_SEED, SPLIT_WEIGHTS, ("train", "test"))


def folded_label() -> Column:
    """The label trimmed and lower-cased, so 'BAND' and 'band' agree."""
    return fold_lower(S.PRESS_TARGET)


def parsed_measurements(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The measurement columns read as decimal numbers; markers and bad text become null."""
    keep = keep if keep is not None else [S.PRESS_KEY]
    return df.select(*keep, *[parse_decimal(c).alias(c) for c in S.PRESS_MEASUREMENTS])


def folded_category(column: str, marker: str = S.MISSING_MARKER) -> Column:
    """A category trimmed and upper-cased; null, empty and the marker are missing."""
    v = fold_upper(column)
    return F.when(v.isNull() | (v == F.lit("")) | (v == F.lit(marker)), F.lit(None).cast("string")).otherwise(v)


# ---------------------------------------------------------------- table as loaded


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run table's schema as rows: position, name, type, nullable."""
    return profiling.schema_report(spark, press_runs(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten runs with the smallest run_id."""
    return profiling.preview(press_runs(spark, data_dir), [S.PRESS_KEY], 10)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs with no null in any column; '?' counts as a value."""
    return complete_runs(press_runs(spark, data_dir))


def drop_missing_marked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs with no null and no text column equal to '?'."""
    return cleaning.drop_missing_marked(press_runs(spark, data_dir), S.MISSING_MARKER)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All runs, complete runs, and complete runs without a '?' marker, in one pass."""
    return profiling.row_counts(press_runs(spark, data_dir), marker=S.MISSING_MARKER)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per label value exactly as stored."""
    return profiling.class_distribution(press_runs(spark, data_dir), S.PRESS_TARGET)


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run with its hash fraction and part of the 80/20 split."""
    return split_runs(press_runs(spark, data_dir).select(S.PRESS_KEY))


def missing_marker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column: nulls, '?' markers, and distinct values before and after cleaning."""
    return profiling.missing_report(press_runs(spark, data_dir), S.PRESS_TEXT_COLUMNS, S.PRESS_MEASUREMENTS, S.MISSING_MARKER)


def class_balance_marked(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the folded label balance shifts when runs with a '?' marker are dropped."""
    runs = press_runs(spark, data_dir)
    kept = cleaning.all_present(runs.columns) & ~cleaning.any_marker(S.PRESS_TEXT_COLUMNS, S.MISSING_MARKER)
    counted = runs.groupBy(folded_label().alias("label")).agg(
        F.count(F.lit(1)).alias("n_before"),
        F.count_if(kept).alias("n_after"),
    )
    # The windows run over one row per folded label.
    everything = Window.partitionBy()
    total_before = F.sum("n_before").over(everything)
    total_after = F.sum("n_after").over(everything)
    return counted.select(
        "label",
        "n_before",
        "n_after",
        (F.col("n_before").cast("double") / total_before.cast("double")).alias("share_before"),
        F.try_divide(F.col("n_after").cast("double"), total_after.cast("double")).alias("share_after"),
    )


def distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per column, exact below 200."""
    runs = press_runs(spark, data_dir)
    return profiling.approx_distinct(runs, runs.columns)


def numeric_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """run_id and the 19 measurements as doubles."""
    return parsed_measurements(press_runs(spark, data_dir))


def measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of each measurement."""
    parsed = parsed_measurements(press_runs(spark, data_dir), keep=[])
    return profiling.numeric_quantiles(parsed, S.PRESS_MEASUREMENTS, [0.25, 0.5, 0.75], ["q25", "q50", "q75"])


def measurement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, minimum, maximum and mean of each measurement."""
    parsed = parsed_measurements(press_runs(spark, data_dir), keep=[])
    return profiling.numeric_summary(parsed, S.PRESS_MEASUREMENTS)


def customer_band_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folded customer: runs, labelled runs, band runs and the band share."""
    label = folded_label()
    return profiling.label_rates(
        press_runs(spark, data_dir),
        fold_upper("customer"),
        label,
        "band",
        labelled=label.isin(*S.PRESS_LABELS),
        names={"group": "customer", "n_rows": "n_runs", "n_positive": "n_band", "rate": "band_rate"},
    )


def anomaly_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements as numbers, with values outside Tukey fences blanked out."""
    from tabula.operators.anomalies import blank_outside_fences

    parsed = parsed_measurements(press_runs(spark, data_dir))
    return blank_outside_fences(parsed, S.PRESS_MEASUREMENTS)


def run_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of runs equal in all 40 text columns: the first run_id and the load count."""
    from tabula.operators.dedupe import collapse_copies

    return collapse_copies(press_runs(spark, data_dir), S.PRESS_TEXT_COLUMNS, S.PRESS_KEY, "n_loads")


# ---------------------------------------------------------------- category numbering


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency numbering of the 35 features as stored, over complete runs."""
    vocab = encoding.frequency_vocabulary(complete_runs(press_runs(spark, data_dir)), S.PRESS_FEATURES)
    return vocab.select("feature", "value", F.col("n").cast("bigint"), "category_index")


def category_index_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency numbering of the 16 categories after folding, '?' and empty as missing, over all runs."""
    runs = press_runs(spark, data_dir)
    folded = runs.select(*[folded_category(c).alias(c) for c in S.PRESS_CATEGORICAL])
    vocab = encoding.frequency_vocabulary(folded, S.PRESS_CATEGORICAL)
    return vocab.select("feature", "value", F.col("n").cast("bigint"), "category_index")


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency numbering of the label as stored, over complete runs."""
    vocab = encoding.frequency_vocabulary(complete_runs(press_runs(spark, data_dir)), [S.PRESS_TARGET])
    return vocab.select("value", F.col("n").cast("bigint"), F.col("category_index").alias("label_index"))


def feature_cells(features: list[str]) -> Column:
    """An array with name and value, as text, of each feature."""
    return F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in features])


def slots_of(train: DataFrame, test: DataFrame, features: list[str], key: str) -> DataFrame:
    """The one-hot slot of every row and feature of ``test``, with one slot for each value that ``train`` has.

    hot_slot is null for a value that ``train`` lacks. Values find their slots by
    a join, so a feature may have any number of them.
    """
    vocabulary = encoding.frequency_vocabulary(train, features).select("feature", "value", F.col("category_index").alias("hot_slot"))
    widths = vocabulary.groupBy("feature").agg(F.count("*").cast("int").alias("width"))
    # One row for each feature, so it is always small.
    cells = test.select(key, F.inline(feature_cells(features))).join(F.broadcast(widths), "feature", "left")
    return cells.join(vocabulary, ["feature", "value"], "left").select(key, "feature", F.coalesce("width", F.lit(0)).alias("width"), "hot_slot")


def one_hot_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test runs' one-hot slots of the 35 features, vocabularies from training runs; a value never seen in training sets none."""
    parted = split_runs(complete_runs(press_runs(spark, data_dir)))
    return slots_of(parted.where("part = 'train'"), parted.where("part = 'test'"), S.PRESS_FEATURES, S.PRESS_KEY)


def encode_runs(df: DataFrame, features: list[str], label: str, key: str) -> DataFrame:
    """Index every feature and the label by value frequency; one row per run and feature.

    Returns run key, feature, value, category_index, n_categories (k) and
    label_index. Values find their numbers by a join, so a column may have any
    number of categories. Unknown column names fail before anything is read. The
    one-hot width of a feature is k - 1, which is 0 rather than an error for a
    constant column.
    """
    missing = [c for c in [*features, label, key] if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    vocabulary = encoding.frequency_vocabulary(df, features)
    sizes = vocabulary.groupBy("feature").agg(F.count("*").cast("int").alias("n_categories"))
    labels = encoding.frequency_vocabulary(df, [label]).select(
        F.col("value").alias("label_value"), F.col("category_index").alias("label_index")
    )
    # The label joins while a run is still one row; sizes has one row for each feature.
    return (
        df.withColumn("label_value", F.col(label).cast("string"))
        .join(labels, "label_value")
        .select(key, "label_index", F.inline(feature_cells(features)))
        .join(F.broadcast(sizes), "feature")
        .join(vocabulary, ["feature", "value"])
        .select(key, "feature", "value", "category_index", "n_categories", "label_index")
    )


def run_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category numbers of every complete run's 35 features and label, written as a table and read back."""
    encoded = encode_runs(complete_runs(press_runs(spark, data_dir)), S.PRESS_FEATURES, S.PRESS_TARGET, S.PRESS_KEY)
    out = os.path.join(new_work_dir(spark, "press-encoded"), "runs")
    encoded.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def run_profile_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The profile of the run table: schema, preview, row counts and label counts before and after cleaning."""
    runs = press_runs(spark, data_dir)
    complete = cleaning.all_present(runs.columns)
    labels = runs.groupBy(F.col(S.PRESS_TARGET)).agg(F.count(F.lit(1)).alias("n_before"), F.count_if(complete).alias("n_after"))
    return {
        "schema": profiling.schema_report(spark, runs),
        "preview": profiling.preview(runs, [S.PRESS_KEY], 10),
        "row_counts": profiling.row_counts(runs),
        "labels": labels,
    }


def write_profile(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Write each profile report under ``out_dir``/<report> and return them read back."""
    written = {}
    for name, report in run_profile_reports(spark, data_dir).items():
        path = os.path.join(out_dir, name)
        report.write.mode("errorifexists").parquet(path)
        written[name] = spark.read.parquet(path)
    return written


def run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the run table (schema, preview, row counts, label counts before and after cleaning); returns the label counts."""
    return write_profile(spark, data_dir, new_work_dir(spark, "press-profile"))["labels"]


def marker_band_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column, the band rate of labelled runs with a '?' marker in it and of those with a value.

    Shows which missing markers carry the label, the reason dropping marked
    rows shifts the class balance. Runs whose folded label is neither 'band'
    nor 'noband' are left out; a null value counts on neither side.
    """
    label = folded_label()
    runs = press_runs(spark, data_dir).where(label.isin(*S.PRESS_LABELS)).withColumn("is_band", label == F.lit("band"))
    columns = [c for c in S.PRESS_TEXT_COLUMNS if c != S.PRESS_TARGET]
    long = profiling.long_form(runs, columns, keep=["is_band"], name="column", value="value").where(F.col("value").isNotNull())
    marked = F.col("value") == F.lit(S.MISSING_MARKER)
    counted = long.groupBy("column").agg(
        F.count_if(marked).alias("n_marked"),
        F.count_if(marked & F.col("is_band")).alias("n_marked_band"),
        F.count_if(~marked).alias("n_unmarked"),
        F.count_if(~marked & F.col("is_band")).alias("n_unmarked_band"),
    )
    return counted.select(
        "column",
        "n_marked",
        F.try_divide(F.col("n_marked_band").cast("double"), F.col("n_marked").cast("double")).alias("band_rate_marked"),
        "n_unmarked",
        F.try_divide(F.col("n_unmarked_band").cast("double"), F.col("n_unmarked").cast("double")).alias("band_rate_unmarked"),
    )


def band_best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the 35 features, the one condition on it that best separates runs with a band defect from the others."""
    runs = press_runs(spark, data_dir).where(folded_label().isin(*S.PRESS_LABELS))
    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")

    def cell(name: str, category: Column, number: Column) -> Column:
        return F.struct(F.lit(name).alias("feature"), category.alias("category"), number.alias("number"))

    cells = [cell(c, folded_category(c), no_number) for c in S.PRESS_CATEGORICAL]
    cells += [cell(c, no_text, parse_decimal(c)) for c in S.PRESS_MEASUREMENTS]
    values = runs.select((folded_label() == "band").alias("positive"), F.inline(F.array(*cells)))
    return best_splits(values, S.PRESS_FEATURES).withColumnsRenamed(
        {"n_rows": "n_runs", "rate_inside": "band_rate_inside", "rate_outside": "band_rate_outside"}
    )


def band_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of settings, of any size, that go with band defects more than any of their parts does.

    A category is a setting by its folded value, a measurement by being 'low',
    up to the column's median, or 'high'.
    """
    runs = spread(press_runs(spark, data_dir)).where(folded_label().isin(*S.PRESS_LABELS))
    measured = F.array(*[F.struct(F.lit(c).alias("feature"), parse_decimal(c).alias("number")) for c in S.PRESS_MEASUREMENTS])
    medians = dict(exact_medians(runs.select(F.inline(measured))).collect())

    def level(column: str) -> Column:
        number = parse_decimal(column)
        return F.when(number <= medians.get(column), "low").when(number.isNotNull(), "high")

    values = {c: folded_category(c) for c in S.PRESS_CATEGORICAL} | {c: level(c) for c in S.PRESS_MEASUREMENTS}
    settings = F.array(*[F.struct(F.lit(c).alias("feature"), v.alias("value")) for c, v in values.items()])
    rows = runs.select((folded_label() == "band").alias("positive"), settings.alias("settings"))
    return telling_combinations(rows, S.PRESS_FEATURES).withColumnsRenamed(
        {"n_rows": "n_runs", "n_positive": "n_band", "rate": "band_rate"}
    )
