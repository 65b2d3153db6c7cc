"""Setting combinations against counting every one of them, on made-up runs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tabula import schemas as S
from tabula.operators import combinations as operator
from tabula.operators.combinations import exact_medians, telling_combinations
from tabula.plans import press
from tests.conftest import data_dir

FEATURES = ["steam", "ink", "speed", "wax"]
DDL = "positive boolean, settings array<struct<feature:string,value:string>>"


def _made_up_rows(n):
    rng = random.Random(5)
    for _ in range(n):
        values = [rng.choice(choices) for choices in (["YES", "NO", None], ["A=1", "B"], ["low", "high"], ["low", None])]
        positive = rng.random() < (0.9 if values[0] == "YES" and values[2] == "low" else 0.3)
        yield positive, list(zip(FEATURES, values))


def _counted(rows, share, gain):
    """Every combination looked up in every row."""

    def counts(settings):
        inside = [positive for positive, cells in rows if settings <= set(cells)]
        return len(inside), sum(inside)

    values = sorted({c for _, cells in rows for c in cells if c[1] is not None}, key=lambda c: (FEATURES.index(c[0]), c[1]))
    found = []
    for size in range(1, len(FEATURES) + 1):
        for settings in combinations(values, size):
            n, positive = counts(set(settings))
            if n < share * len(rows) or n == 0:
                continue
            parts = [counts(set(settings) - {s}) for s in settings]
            if all(positive / n >= b / a + gain - 1e-9 for a, b in parts):
                found.append((" & ".join(f"{f}={v}" for f, v in settings), size, n, positive, positive / n))
    return sorted(found)


@pytest.mark.parametrize(("n", "share", "gain"), [(300, 0.1, 0.05), (300, 0.02, 0.0), (70, 0.05, 0.1), (1, 0.1, 0.0)])
def test_combinations_equal_counting_all(spark, n, share, gain):
    rows = list(_made_up_rows(n))
    got = telling_combinations(spark.createDataFrame(rows, DDL).repartition(3), FEATURES, share, gain)
    assert sorted(tuple(r) for r in got.collect()) == _counted(rows, share, gain)


def test_settings_of_nearly_all_rows_are_not_combined(spark, monkeypatch):
    # Made-up rows: twelve features have one value throughout, only steam tells.
    features = ["steam", *(f"same{i}" for i in range(12))]
    rows = [(i % 4 == 0, [("steam", "YES" if i % 4 < 2 else "NO"), *((f, "x") for f in features[1:])]) for i in range(200)]
    counted, count = [], operator.count_combinations
    monkeypatch.setattr(operator, "count_combinations", lambda blocks, wanted, *rest: counted.append(len(wanted)) or count(blocks, wanted, *rest))
    got = telling_combinations(spark.createDataFrame(rows, DDL), features).collect()
    assert [tuple(r) for r in got] == [("steam=YES", 1, 100, 50, 0.5)]
    assert sum(counted) == 14


def test_no_rows_and_no_settings_give_nothing(spark):
    assert telling_combinations(spark.createDataFrame([], DDL), FEATURES).count() == 0
    assert telling_combinations(spark.createDataFrame([(True, []), (False, [("ink", None)])], DDL), FEATURES).count() == 0


def test_medians_are_the_lower_middle_number(spark):
    columns = {"a": [4.0, 1.0, 3.0, 2.0], "b": [5.0, 5.0, 9.0], "c": [None, 7.0], "d": [None], "e": [float(i * 5 % 1001) for i in range(1001)]}
    values = spark.createDataFrame([(f, v) for f, c in columns.items() for v in c], "feature string, number double")
    assert dict(exact_medians(values).collect()) == {"a": 2.0, "b": 5.0, "c": 7.0, "e": 500.0}


def test_case_spaces_and_number_spelling_do_not_matter(spark, tmp_path):
    runs = press.press_runs(spark, data_dir("sf0.001"))
    respelt = {c: f"concat(' ', lower({c}), '  ')" for c in S.PRESS_CATEGORICAL} | {
        c: f"if({c} rlike '^[0-9]+$', concat({c}, '.0'), {c})" for c in S.PRESS_MEASUREMENTS
    }
    runs.selectExpr(*[f"{respelt.get(c, c)} AS {c}" for c in runs.columns]).write.parquet(str(tmp_path / "press_runs.parquet"))
    expected = sorted(tuple(r) for r in press.band_combinations(spark, data_dir("sf0.001")).collect())
    assert expected and sorted(tuple(r) for r in press.band_combinations(spark, str(tmp_path)).collect()) == expected
