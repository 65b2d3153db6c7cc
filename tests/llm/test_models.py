"""Learned operators by held-out accuracy on texts made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tabula.llm.language import fit_language, language_of
from tabula.llm.quality import fit_quality, quality_score
from tabula.llm.support import in_fold
from tabula.llm.toxicity import fit_toxicity, toxicity_score

SCHEMA = "doc_id long, text string, lang string, toxic int, quality int"


def texts(spark):
    """Two invented languages; toxic texts hold two of four insults, poor ones repeat words with symbols."""
    rng = random.Random(4)
    syllables = {"xa": ["lo", "mi", "ra", "ten", "su"], "yo": ["kra", "zub", "wet", "gri", "pok"]}
    rows = []
    for i in range(600):
        lang, toxic, good = rng.choice(["xa", "yo"]), rng.random() < 0.3, rng.random() < 0.6
        words = ["".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(60)]
        if toxic:
            for w in rng.sample(["fumblehead", "gruntface", "dimwit", "stinker"], 2):
                words.insert(rng.randrange(60), w)
        if not good:
            words = [w + "%%%" for w in words]
        rows.append((i, " ".join(words), lang, int(toxic), int(good)))
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def odd(spark):
    return spark.createDataFrame([(None,), ("",), ("123 ...",), ("a" * 200_000,)], "text string")


def test_toxicity(spark):
    docs, held = texts(spark), in_fold("doc_id", 4, 2)
    model = fit_toxicity(docs, docs.select("doc_id", "toxic"), ~held)
    right = (toxicity_score(F.col("text"), model) >= 0.3) == (F.col("toxic") == 1)
    assert docs.where(held).agg(F.avg(right.cast("int"))).first()[0] > 0.95
    assert all(0 <= r[0] <= 1 for r in odd(spark).select(toxicity_score(F.col("text"), model)).collect())
    unlabelled = fit_toxicity(docs, docs.select("doc_id", "toxic").limit(0), ~held)
    assert unlabelled.score([]) < 0.01


def test_quality(spark):
    docs, held = texts(spark), in_fold("doc_id", 4, 2)
    model = fit_quality(docs, docs.select("doc_id", "quality"), ~held)
    right = (quality_score(F.col("text"), model) >= 0.7) == (F.col("quality") == 1)
    assert docs.where(held).agg(F.avg(right.cast("int"))).first()[0] > 0.95
    assert all(0 <= r[0] <= 1 for r in odd(spark).select(quality_score(F.col("text"), model)).collect())
    unlabelled = fit_quality(docs, docs.select("doc_id", "quality").limit(0), ~held)
    assert docs.limit(3).select(quality_score(F.col("text"), unlabelled)).first()[0] == 0.5


def test_quality_reads_the_order_of_words(spark):
    """Made-up sentences against the same words shuffled: both look alike and hold the same words."""
    rng = random.Random(8)
    parts = [["the", "a", "this"], ["old", "small", "green"], ["ship", "dog", "tree"], ["sees", "meets", "likes"], ["some"], ["rain", "bread"]]
    rows = []
    for i in range(1200):
        words = [rng.choice(p) for _ in range(6) for p in parts]
        if i % 2:
            rng.shuffle(words)
        rows.append((i, " ".join(words), 1 - i % 2))
    docs, held = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(4), in_fold("doc_id", 4, 2)
    model = fit_quality(docs, docs.select("doc_id", "quality"), ~held)
    right = (quality_score(F.col("text"), model) >= 0.5) == (F.col("quality") == 1)
    assert docs.where(held).agg(F.avg(right.cast("int"))).first()[0] > 0.95


def test_language(spark):
    docs, held = texts(spark), in_fold("doc_id", 3, 1)
    model = fit_language(docs, ~held)
    found = docs.where(held).select("lang", language_of(F.col("text"), model).alias("f"))
    assert found.agg(F.avg((F.col("lang") == F.col("f.lang")).cast("int"))).first()[0] > 0.98
    assert [r[0].lang for r in odd(spark).select(language_of(F.col("text"), model)).collect()][:3] == ["und"] * 3
    assert docs.limit(2).select(language_of(F.col("text"), fit_language(docs.limit(0), ~held))).first()[0].lang == "und"
