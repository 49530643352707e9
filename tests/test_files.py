"""Tests for reading and writing export files. The malformed lines are synthetic."""

import gzip

import pytest

from makeready.sources.files import (
    read_export,
    rejected_lines,
    write_export,
    write_lines,
)
from makeready.sources.layouts import FileLayout
from tests.support import assert_rows_equal, make_df, session_settings

CSV_LAYOUT = FileLayout(("a", "b", "c"), ",", "UTF-8")
TSV_LAYOUT = FileLayout(("a", "b", "c"), "\t", "ISO-8859-1")


def test_handles_quotes_blank_lines_and_varying_field_counts(spark, tmp_path):
    lines = ['"1,5","say ""hi""",9"', "", " \t", '"NA", x ,a\\', "short"]
    lines += ["1,2,3,", 'a"b,c"d,', ",,"]
    path = tmp_path / "log + 100%.txt"
    path.write_bytes("\r\n".join(lines).encode() + b"\nbad \xff byte")
    expected = [
        ("1,5", 'say "hi"', '9"'),
        (None, " x ", "a\\"),
        ("short", None, None),
        ('a"b', 'c"d', None),
        (None, None, None),
        ("bad � byte", None, None),
    ]
    records_df = read_export(spark, str(path), CSV_LAYOUT, f"{tmp_path}/rejected")
    assert_rows_equal(
        records_df, [(path.name, n, *row) for n, row in enumerate(expected, 1)]
    )
    assert_rows_equal(
        rejected_lines(spark, f"{tmp_path}/rejected").read(), [(path.name, "1,2,3,")]
    )


def test_strict_read_fails_on_line_with_too_many_fields(spark, tmp_path):
    (tmp_path / "wide.txt").write_text("1,2,3\n1,2,3,4")
    with pytest.raises(ValueError, match="wide.txt"):
        read_export(spark, str(tmp_path), CSV_LAYOUT, strict=True)


def test_reads_long_field_from_gzip_file_without_truncation(spark, tmp_path):
    text = 'ç"\t' * 50_000
    line = '"' + text.replace('"', '""') + '"\tend'
    (tmp_path / "plan.txt.gz").write_bytes(gzip.compress(line.encode("latin-1")))
    assert_rows_equal(
        read_export(spark, str(tmp_path), TSV_LAYOUT),
        [("plan.txt.gz", 1, text, "end", None)],
    )


def test_record_numbers_are_contiguous_across_splits_part_files_and_rejected_lines(
    spark, tmp_path
):
    lines_df = spark.range(6000).selectExpr(
        "if(id < 5000, 'large', '') AS name",
        "id",
        "concat(id, if(id % 2 = 0, ',,,', ',x'))",
    )
    write_lines(lines_df, f"{tmp_path}/files")
    assert len(list(tmp_path.glob("files/file=large.parts/part-*"))) > 1
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        records_df = read_export(spark, f"{tmp_path}/files", CSV_LAYOUT)
    expected = [("large", n, str(2 * n - 1)) for n in range(1, 2501)]
    expected += [("", n, str(4999 + 2 * n)) for n in range(1, 501)]
    assert_rows_equal(records_df.select("file_name", "record_no", "a"), expected)


def test_export_round_trip_preserves_records(spark, tmp_path):
    rows = [
        ("março.txt", 1, "Concluído", "a\tb", '"quoted" first'),
        ("março.txt", 2, None, None, None),
        ("março.txt", 3, " ", None, " "),
        ("other.txt", 1, '9"', '"', None),
    ]
    records_df = make_df(
        spark, f"file_name string, record_no bigint, {TSV_LAYOUT.schema}", rows
    )
    write_export(records_df, f"{tmp_path}/out", TSV_LAYOUT)
    assert_rows_equal(read_export(spark, f"{tmp_path}/out", TSV_LAYOUT), rows)
    assert any(
        b"Conclu\xeddo" in part.read_bytes() for part in tmp_path.glob("out/*/part-*")
    )


@pytest.mark.parametrize("name", ["_jan.txt", "2024/.jan.txt", "_old/jan.txt"])
def test_hidden_export_files_raise_instead_of_being_skipped(spark, tmp_path, name):
    (tmp_path / "_SUCCESS").touch()
    (tmp_path / "feb.txt").write_text("1,2,3")
    assert read_export(spark, str(tmp_path), CSV_LAYOUT).count() == 1
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("4,5,6")
    with pytest.raises(ValueError, match=name.removesuffix("/jan.txt")):
        read_export(spark, str(tmp_path), CSV_LAYOUT)
