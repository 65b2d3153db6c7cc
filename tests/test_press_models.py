"""Laws of the band-defect models: accuracy floors, importance of features, slots found by a join."""

from __future__ import annotations

import math

import pytest

from tabula import schemas as S
from tabula.plans import press


def right_share(rows) -> float:
    return sum(r["n"] for r in rows if r["label"] == r["prediction"]) / sum(r["n"] for r in rows)


def test_slots_come_from_training_values(spark):
    # Made-up runs: ties go by text, so '10' comes before '2'; a value not seen in training sets no slot.
    train = spark.createDataFrame([(1, "10", "x"), (2, "2", "x"), (3, None, "x")], "run long, a string, b string")
    test = spark.createDataFrame([(4, "2", "x"), (5, "3", None)], "run long, a string, b string")
    found = {tuple(r) for r in press.slots_of(train, test, ["a", "b"], "run").collect()}
    assert found == {(4, "a", 2, 1), (4, "b", 1, 0), (5, "a", 2, None), (5, "b", 1, None)}
    assert {r.width for r in press.slots_of(train.limit(0), test, ["a"], "run").collect()} == {0}
