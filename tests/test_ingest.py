"""Export loads and schema scans against the SQL that states their results, plus line-count laws and made-up edge cases."""

from __future__ import annotations

import pytest

from tabula import schemas as S
from tabula.plans import ingest, result_sql
from tabula.sources import delimited
from tabula.sources.lines import read_text_lines
from tests.conftest import assert_matches_sql, data_dir

JOBS = {
    "delivery_csv_ingest": ingest.delivery_csv_ingest,
    "press_csv_ingest": ingest.press_csv_ingest,
    "delivery_csv_scan": ingest.delivery_csv_scan,
    "press_csv_scan": ingest.press_csv_scan,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_result_sql(spark, name, scale):
    directory = data_dir(scale)
    assert_matches_sql(JOBS[name](spark, directory), result_sql(name), directory)


def test_line_counts_add_up(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/delivery_export_lines.parquet")
    loaded, quarantine, counts = ingest.load_exports(spark, ingest.delivery_export_plan(lines), "test-ingest")
    written = spark.read.parquet(f"{loaded.inputFiles()[0].rsplit('/lines/', 1)[0]}/counts").first().asDict()
    assert written == counts
    assert counts["lines_read"] == lines.count()
    assert counts["lines_loaded"] == loaded.count()
    assert counts["lines_quarantined"] == quarantine.count()
    assert counts["lines_read"] == counts["lines_loaded"] + counts["lines_skipped"] + counts["lines_quarantined"]


def test_made_up_lines(spark, tmp_path):
    # Made-up export lines covering each way a line can be rejected or skipped.
    rows = [
        ("a.csv", 1, S.DELIVERY_EXPORT_HEADER + "\r"),
        ("a.csv", 2, "1,20,1,0,1,0,1\r"),
        ("a.csv", 3, "2, 21 ,,0,1,0,1"),
        ("a.csv", 4, "3,NA,1,0,1,0,1"),
        ("a.csv", 5, "4,2.0,1,0,1,0,1"),
        ("a.csv", 6, "5,20,1,0,1,0"),
        ("a.csv", 7, "6,20,1,0,1,0,1,9"),
        ("a.csv", 8, "7,99999999999,1,0,1,0,1"),
        ("a.csv", 9, ""),
        ("a.csv", 10, S.DELIVERY_EXPORT_HEADER),
        ("a.csv", 11, "-8,?,1,0,1,0,1"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    plan = ingest.delivery_export_plan(lines)
    loaded = {r["line_no"]: r for r in plan.loaded.collect()}
    assert sorted(loaded) == [2, 3]
    assert loaded[3]["age"] == 21 and loaded[3]["delivery_number"] is None
    assert sorted(r["line_no"] for r in plan.quarantine.collect()) == [4, 5, 6, 7, 8, 11]
    counts = delimited.line_counts(plan.classified).first().asDict()
    assert counts == {"lines_read": 11, "lines_loaded": 2, "lines_skipped": 3, "lines_quarantined": 6}


def test_read_text_lines_numbers_lines(spark, tmp_path):
    path = tmp_path / "exports"
    path.mkdir()
    (path / "one.csv").write_bytes(b"h\r\n1\r\n\r\n2\n")
    got = sorted((r["line_no"], r["line"]) for r in read_text_lines(spark, str(path)).collect())
    assert got == [(1, "h\r"), (2, "1\r"), (3, "\r"), (4, "2")]


def test_scan_pads_and_truncates(spark):
    # Made-up headerless lines: a short one, a long one and a blank one.
    rows = [("f", 1, "1,a,2.5,x"), ("f", 2, "2,b"), ("f", 3, "3,c,4,y,extra"), ("f", 4, "")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    report = {r["name"]: r for r in delimited.scan_report(lines, width=4, header=False).collect()}
    assert report["_c0"]["data_type"] == "int" and report["_c0"]["n_non_null"] == 3
    assert report["_c2"]["data_type"] == "double" and report["_c2"]["n_null"] == 1
    assert report["_c3"]["data_type"] == "string" and report["_c3"]["n_null"] == 1


def test_read_delimited_files(spark, tmp_path):
    from tabula.sources.files import read_delimited

    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up files: a header file with CRLF ends, and a headerless file with a short line, a long line and blank lines.
    (folder / "with_header.csv").write_bytes(b"a,b,c\r\n1,x,2.5\r\n2,y,?\r\n")
    headed = read_delimited(spark, str(folder / "with_header.csv"), header=True)
    assert headed.columns == ["a", "b", "c"]
    assert [f.dataType.simpleString() for f in headed.schema.fields] == ["int", "string", "string"]
    marked = read_delimited(spark, str(folder / "with_header.csv"), header=True, missing_marker="?")
    assert marked.schema["c"].dataType.simpleString() == "double"
    assert sorted(r.c for r in marked.collect() if r.c is not None) == [2.5]
    (folder / "plain.data").write_text("1,2,3,4\n5,6\n7,8,9,10,11\n\n\n")
    plain = read_delimited(spark, str(folder / "plain.data"), header=False)
    rows = sorted(tuple(r) for r in plain.collect())
    assert plain.columns == ["_c0", "_c1", "_c2", "_c3"]
    assert rows == [(1, 2, 3, 4), (5, 6, None, None), (7, 8, 9, 10)]


def test_second_carriage_return_and_special_separators(spark):
    from tabula.sources.delimited import load_typed

    # Made-up lines: one clean, one with a carriage return too many.
    lines = spark.createDataFrame([("f", 1, "1|2\r"), ("f", 2, "3|4\r\r")], "file_name string, line_no int, line string")
    plan = load_typed(lines, [("a", "int"), ("b", "int")], sep="|")
    assert [(r.a, r.b) for r in plan.loaded.collect()] == [(1, 2)]
    assert [r.line_no for r in plan.quarantine.collect()] == [2]
