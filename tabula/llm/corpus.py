"""Corpus jobs over the tables ``documents``, ``pages``, ``benchmark`` and ``labels`` in one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.byte_pairs import read_ranks, token_round_trip
from tabula.llm.decontamination import benchmark_overlap
from tabula.llm.exact_dedup import exact_duplicates
from tabula.llm.language import fit_language, language_of
from tabula.llm.main_text import page_main_text
from tabula.llm.mixing import mix_sources
from tabula.llm.quality import fit_quality, quality_score
from tabula.llm.sharding import shard_assignments
from tabula.llm.simhash import near_duplicates
from tabula.llm.support import in_fold
from tabula.llm.toxicity import fit_toxicity, toxicity_score
from tabula.llm.word_runs import word_runs
from tabula.session import read_table

TOXIC_FROM = 0.3
GOOD_FROM = 0.7
SHARDS = 40


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_main_text(read_table(spark, sf_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash of every document and the group of near copies it belongs to."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), words_per_shingle=3, max_bits=3)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the documents is held out from learning."""
    docs, held_out = read_table(spark, sf_dir, "documents"), in_fold("doc_id", 4, 2)
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays: the one with the largest doc_id."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"), keep="largest")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in a mixture that lifts small sources (weights follow the root of their size)."""
    return mix_sources(read_table(spark, sf_dir, "documents").select("doc_id", "source"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is held out from learning."""
    docs, held_out = read_table(spark, sf_dir, "documents"), in_fold("doc_id", 3, 1)
    model = fit_language(docs, ~held_out)
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document and its place there, with near equal bytes per shard."""
    return shard_assignments(read_table(spark, sf_dir, "documents"), SHARDS)


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and from which items."""
    return benchmark_overlap(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document; a quarter of the documents is held out from learning."""
    docs, held_out = read_table(spark, sf_dir, "documents"), in_fold("doc_id", 4, 2)
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def hex_digest(data: Column) -> Column:
    """SHA-256 in lowercase hex."""
    return F.sha2(data.cast("binary"), 256)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    tokens = token_round_trip(F.col("text"), read_ranks("byte_bpe_50k.tiktoken"))
    return read_table(spark, sf_dir, "documents").select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        hex_digest(F.col("ids")).alias("ids_sha256"),
        hex_digest(F.col("decoded")).alias("decoded_sha256"),
    )


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document: repeated stretches of words, the one with most periods, and digests of all and of the text without them."""
    found = docs.select("doc_id", word_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # More periods first; runs come by start, then period, so an equal one later changes nothing.
    most = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run.length * best.period > best.length * run.period, run).otherwise(best),
    )
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        hex_digest(F.array_join(listed, "")).alias("runs_sha256"),
        hex_digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
