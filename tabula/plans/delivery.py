"""Jobs over labelled delivery records: cleaning, encoding, fixed-rule scoring and metrics.

Each public function takes a session and the folder holding the
``deliveries`` table and returns a DataFrame; nothing is collected except
vocabularies and model weights. The fixed scoring rules let metric code be
checked without depending on a training run.
"""

from __future__ import annotations

from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula import schemas as S
from tabula.operators import cleaning, encoding, metrics, profiling
from tabula.operators.history import known_before
from tabula.operators.split import with_keyed_part
from tabula.session import read_table

# Seed and weights of the keyed train/test split of delivery records.
SPLIT_SEED = 12345
SPLIT_WEIGHTS = (0.7, 0.3)

# Coefficients of the fixed logistic scoring rule: intercept, then age,
# delivery_number, delivery_time, blood_pressure, heart_problem.
FIXED_LOGISTIC_INTERCEPT = -2.5
FIXED_LOGISTIC_COEFFICIENTS = [0.08, 0.3, 0.5, 0.7, 1.2]

# Layer widths of the delivery perceptron.
MLP_LAYERS = [5, 4, 3, 2]


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deliveries")


def complete_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery rows with every feature and the label present; repeats and corrections stay."""
    return cleaning.drop_missing(deliveries(spark, data_dir), S.DELIVERY_FEATURES + [S.DELIVERY_TARGET])


def split_deliveries(df: DataFrame) -> DataFrame:
    """Add the keyed part ('train' 70%, 'test' 30%) of each record; all rows of a record share it."""
    return with_keyed_part(df, S.DELIVERY_KEY, SPLIT_SEED, SPLIT_WEIGHTS, ("train", "test"))


def standin_margin_tenths() -> Column:
    """Ten times the margin of the fixed delivery rule, as an exact integer.

    m = 0.1*(age - 28) + heart_problem + 0.8*(blood_pressure - 1) + 0.5*(delivery_number - 1) - 0.3.
    Working in tenths keeps m = 0 exactly zero, where binary fractions would
    leave a rounding residue and flip the predicted class.
    """
    return (
        (F.col("age") - 28)
        + 10 * F.col("heart_problem")
        + 8 * (F.col("blood_pressure") - 1)
        + 5 * (F.col("delivery_number") - 1)
        - 3
    )


def standin_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows scored by the fixed rule: margin, prediction (margin > 0) and label."""
    tenths = standin_margin_tenths()
    return complete_deliveries(spark, data_dir).select(
        "record_id",
        "recorded_at",
        tenths.alias("margin_tenths"),
        (tenths.cast("double") / 10.0).alias("margin"),
        F.when(tenths > 0, 1).otherwise(0).alias("prediction"),
        F.col(S.DELIVERY_TARGET).alias("label"),
    )


# ---------------------------------------------------------------- selection and cleaning


def project_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key and features with the target renamed ``label``; every row kept."""
    return cleaning.project_label(deliveries(spark, data_dir), [S.DELIVERY_KEY, *S.DELIVERY_FEATURES], S.DELIVERY_TARGET)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no null in any of the nine columns."""
    return cleaning.drop_missing(deliveries(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows and complete rows, counted in one pass."""
    return profiling.row_counts(deliveries(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label value, null being its own group."""
    return profiling.class_distribution(deliveries(spark, data_dir), S.DELIVERY_TARGET)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten rows by key, time, then the other columns."""
    order = ["record_id", "recorded_at"] + [c for c in S.DELIVERY_COLUMNS if c not in ("record_id", "recorded_at")]
    return profiling.preview(deliveries(spark, data_dir), order, 10)


def clinic_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic: rows, labelled rows, caesarean rows and their share of labelled rows."""
    return profiling.label_rates(
        deliveries(spark, data_dir),
        F.col("clinic_id"),
        F.col(S.DELIVERY_TARGET),
        1,
        names={"group": "clinic_id", "rate": "positive_rate"},
    )


# ---------------------------------------------------------------- keyed split


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct record: its hash fraction ``u`` and part."""
    records = deliveries(spark, data_dir).select(S.DELIVERY_KEY).distinct()
    return split_deliveries(records)


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and shares within the train and test parts of the keyed split."""
    counted = split_deliveries(complete_deliveries(spark, data_dir)).groupBy("part", S.DELIVERY_TARGET).agg(F.count(F.lit(1)).alias("n"))
    # The window runs over at most (parts x labels) rows.
    share = F.col("n").cast("double") / F.sum("n").over(Window.partitionBy("part")).cast("double")
    return counted.withColumn("share", share)


# ---------------------------------------------------------------- encoding


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency numbering of the four coded columns over complete rows."""
    vocab = encoding.frequency_vocabulary(complete_deliveries(spark, data_dir), S.DELIVERY_CODED)
    return vocab.select("feature", "value", F.col("n").cast("bigint"), "category_index")


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency numbering of the label; the majority class gets 0."""
    vocab = encoding.frequency_vocabulary(complete_deliveries(spark, data_dir), [S.DELIVERY_TARGET])
    return vocab.select("value", F.col("n").cast("bigint"), F.col("category_index").alias("label_index"))


def _feature_rows(df: DataFrame, keep: list[str], per_feature: list[Column]) -> DataFrame:
    return df.select(*keep, F.explode(F.array(*per_feature)).alias("f")).select(*keep, "f.*")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator slots of the coded columns, dropping the last category (k - 1 slots).

    The indexer and encoder are fitted on the complete rows; a column with a
    single category makes the encoder fail, as k - 1 = 0 slots are not a vector.
    """
    rows = complete_deliveries(spark, data_dir)
    coded = S.DELIVERY_CODED
    stages = [encoding.indexer(coded, "error"), encoding.one_hot(coded, drop_last=True)]
    model, encoded = encoding.fit_transform(stages, rows, rows)
    sizes = [len(labels) for labels in model.stages[0].labelsArray]
    if min(sizes) < 2:
        raise ValueError("one-hot encoding with the last category dropped needs at least two categories per column")
    per_feature = [
        F.struct(F.lit(c).alias("feature"), F.lit(k - 1).alias("width"), encoding.hot_slot(i, k - 1).alias("hot_slot"))
        for c, k, i in zip(coded, sizes, encoding.index_columns(coded))
    ]
    return _feature_rows(encoded, ["record_id", "recorded_at"], per_feature)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five features as one vector per complete row, one output row per position."""
    rows = complete_deliveries(spark, data_dir)
    assembled = VectorAssembler(inputCols=S.DELIVERY_FEATURES, outputCol="features").transform(rows)
    return encoding.vector_long(assembled, "features", ["record_id", "recorded_at"])


def normalize_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors scaled so their absolute values sum to one (rows, not columns)."""
    rows = complete_deliveries(spark, data_dir)
    assembled = VectorAssembler(inputCols=S.DELIVERY_FEATURES, outputCol="features").transform(rows)
    normalized = Normalizer(inputCol="features", outputCol="normalized", p=1.0).transform(assembled)
    return encoding.vector_long(normalized, "normalized", ["record_id", "recorded_at"])


def feature_stages_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexing, one-hot encoding and assembly fitted on train and applied to test.

    Each coded column gets one slot per training value; a test value unseen in
    training sets no slot (indexer ``keep`` puts it in the dropped last slot).
    """
    parted = split_deliveries(complete_deliveries(spark, data_dir))
    train = parted.where(F.col("part") == "train")
    test = parted.where(F.col("part") == "test")
    stages = encoding.feature_stages(["age"], S.DELIVERY_CODED, one_hot_categories=True)
    _, encoded = encoding.fit_transform(stages, train, test)
    return encoding.vector_long(encoded, "features", ["record_id", "recorded_at"])


# ---------------------------------------------------------------- fixed scoring rules


def logistic_score_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, probability and class of a logistic model with fixed coefficients."""
    # In hundredths the margin is an exact integer: -250 + 8 age + 30 dn + 50 dt + 70 bp + 120 hp.
    hundredths = (
        F.lit(int(round(FIXED_LOGISTIC_INTERCEPT * 100)))
        + sum(int(round(w * 100)) * F.col(c) for w, c in zip(FIXED_LOGISTIC_COEFFICIENTS, S.DELIVERY_FEATURES))
    )
    margin = hundredths.cast("double") / 100.0
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return complete_deliveries(spark, data_dir).select(
        "record_id",
        "recorded_at",
        margin.alias("margin"),
        probability.alias("probability"),
        F.when(probability > 0.5, 1).otherwise(0).alias("prediction"),
        F.col(S.DELIVERY_TARGET).alias("label"),
    )


def fixed_mlp_weights(layers: list[int]) -> list[float]:
    """The fixed test weights w_i = ((i mod 7) - 3) / 10 for every weight of the layers."""
    n = sum(layers[i] * layers[i + 1] + layers[i + 1] for i in range(len(layers) - 1))
    return [((i % 7) - 3) / 10 for i in range(n)]


def mlp_forward_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward pass of the 5-4-3-2 perceptron with fixed weights over L1-normalised features."""
    from tabula.operators.models import mlp_forward

    rows = complete_deliveries(spark, data_dir)
    x = encoding.normalize_l1_array(encoding.assemble_array(S.DELIVERY_FEATURES))
    with_x = rows.select("record_id", "recorded_at", x.alias("x"))
    inputs = [F.col("x")[i] for i in range(MLP_LAYERS[0])]
    scored = mlp_forward(with_x, inputs, MLP_LAYERS, fixed_mlp_weights(MLP_LAYERS), ["record_id", "recorded_at"])
    return scored.select(
        "record_id",
        "recorded_at",
        F.col("p0"),
        F.col("p1"),
        F.when(F.col("p1") > F.col("p0"), 1).otherwise(0).alias("prediction"),
    )


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the fixed rule's 0/1 prediction against the label."""
    return metrics.rmse(standin_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the fixed rule's margin."""
    return metrics.roc_auc(standin_scored(spark, data_dir), "margin_tenths", "label")


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned ROC AUC of the fixed rule's margin, without sorting the scores."""
    return metrics.roc_auc_approx(standin_scored(spark, data_dir), "margin_tenths", "label")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of complete rows the fixed rule predicts right."""
    return metrics.accuracy(standin_scored(spark, data_dir))


def test_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and error of the fixed rule on the keyed test part."""
    scored = split_deliveries(standin_scored(spark, data_dir)).where(F.col("part") == "test")
    return metrics.test_error(scored)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (label, prediction) of the fixed rule."""
    return metrics.confusion_counts(standin_scored(spark, data_dir))



def intake_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic and event month, intake messages by how many calendar days after the event they arrived.

    Copies of a message are counted once. The buckets (same day, 1, 2-3, 4-7,
    more than 7 days) show how long scoring and profiles must keep waiting for
    late rows.
    """
    messages = read_table(spark, data_dir, "delivery_intake").select(S.INTAKE_KEY, "clinic_id", "event_at", "arrived_at").dropDuplicates([S.INTAKE_KEY])
    delay = F.datediff(F.to_date("arrived_at"), F.to_date("event_at"))
    return messages.groupBy("clinic_id", F.trunc(F.to_date("event_at"), "month").alias("event_month")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(delay <= 0).alias("n_same_day"),
        F.count_if(delay == 1).alias("n_one_day"),
        F.count_if(delay.between(2, 3)).alias("n_two_to_three_days"),
        F.count_if(delay.between(4, 7)).alias("n_four_to_seven_days"),
        F.count_if(delay > 7).alias("n_over_seven_days"),
    )


def record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: rows, distinct versions (recorded_at), first and last version time, and whether corrections changed the label.

    An audit of the correction stream behind the latest-version table; one
    aggregation by record_id, partially combined in each task. Only the version
    times are counted as distinct values; a second such column would make every
    row move once more for each.
    """
    label = F.col(S.DELIVERY_TARGET)
    return deliveries(spark, data_dir).groupBy(S.DELIVERY_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("recorded_at").alias("n_versions"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
        F.coalesce(F.min(label) < F.max(label), F.lit(False)).alias("label_changed"),
    )


def correction_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic and measured column: comparisons of consecutive record versions, how many changed the column, and the rate.

    Copies of a version count once. A comparison belongs to the clinic of the
    later version; null against a value is a change, null against null is not.
    """
    measured = [*S.DELIVERY_FEATURES, S.DELIVERY_TARGET]
    in_time = Window.partitionBy(S.DELIVERY_KEY).orderBy("recorded_at")

    def as_before(column: str) -> Column:
        # One column at a time: a struct of all would be shuffled beside the columns themselves.
        return F.col(column).eqNullSafe(F.lag(column).over(in_time))

    # Copies are equal in every column, so distinct rows drop them without an aggregate per column.
    versions = deliveries(spark, data_dir).select(S.DELIVERY_KEY, "recorded_at", "clinic_id", *measured).distinct()
    compared = versions.select(
        "clinic_id", F.row_number().over(in_time).alias("nth"), as_before("recorded_at").alias("same_version"), *[(~as_before(c)).alias(c) for c in measured]
    ).where("nth > 1 and not same_version")
    changed = [F.count_if(c).alias(c) for c in measured]
    totals = compared.groupBy("clinic_id").agg(F.count("*").alias("n_comparisons"), *changed)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("n_changed")) for c in measured])
    return totals.select("clinic_id", "n_comparisons", F.inline(cells)).select(
        "clinic_id", "column", "n_comparisons", "n_changed", (F.col("n_changed") / F.col("n_comparisons")).alias("change_rate")
    )


def intake_clinic_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each arriving message, its clinic's records and caesarean rate as they were known when the delivery happened."""
    messages = read_table(spark, data_dir, "delivery_intake").dropDuplicates([S.INTAKE_KEY]).select(S.INTAKE_KEY, "clinic_id", "event_at")
    label = F.col(S.DELIVERY_TARGET)
    facts = {"n_records": F.lit(1), "n_labelled": label.isNotNull().cast("int"), "n_positive": (label == 1).cast("int")}
    versions = read_table(spark, data_dir, "deliveries")
    known = known_before(messages, "event_at", versions, S.DELIVERY_KEY, "recorded_at", "clinic_id", facts)
    rate = F.try_divide(F.col("n_positive").cast("double"), F.col("n_labelled").cast("double"))
    return known.withColumn("positive_rate", rate)
