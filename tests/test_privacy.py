"""Tests for pseudonymisation. All names and secrets are fictional."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from makeready.functions.parsing import MISSING_MARKERS
from makeready.operators.allocation import earned_hours
from makeready.operators.rollups import build_shift_report
from makeready.plans.inputs import load_entries, load_plans
from makeready.plans.privacy import (
    pseudonymise,
    pseudonymise_entry_export,
    pseudonymise_files,
)
from makeready.sources.files import read_export
from makeready.sources.layouts import ENTRY_TSV
from makeready.workspace import get_shared_folder
from tests.support import assert_rows_equal, make_df
from tests.worked_example import EXPECTED_SHIFT_REPORT

SECRET = "made-up test secret"


def pseudonyms(spark, names, secret=SECRET):
    df = make_df(
        spark, "real string, employee string", [(name, name) for name in names]
    )
    return dict(pseudonymise(df, secret).collect())


def test_pseudonym_depends_on_secret_but_not_on_other_names(spark):
    baseline = pseudonyms(spark, ["Ana"])["Ana"]
    assert pseudonyms(spark, ["Bia", "Ana"])["Ana"] == baseline
    assert pseudonyms(spark, ["Ana"], "another made-up secret")["Ana"] != baseline
    with pytest.raises(ValueError):
        pseudonyms(spark, ["Ana"], "")


def test_pseudonyms_do_not_collide_with_already_pseudonymised_input(spark):
    names = ["Ana", pseudonyms(spark, ["Ana"])["Ana"]]
    assert set(pseudonyms(spark, names).values()).isdisjoint(names)


def test_names_and_secret_are_never_written_even_for_rejected_lines(spark, tmp_path):
    line = "\t".join(
        ["1", "100001", "201", "1", "1", "P", "Produção", "7", "Zuleica Inventada"]
    )
    (tmp_path / "log.txt").write_text(f"{line}\n{line}" + "\t" * 20, encoding="latin-1")
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_paths = set(shared_dir.iterdir())
    written_df = pseudonymise_files(
        spark, f"{tmp_path}/log.txt", f"{tmp_path}/out", SECRET
    )
    scratch_text = str(
        [
            pq.read_table(folder).to_pylist()
            for folder in set(shared_dir.iterdir()) - existing_paths
        ]
    )
    assert (
        "Produção" in scratch_text
        and "Zuleica" not in scratch_text
        and SECRET not in scratch_text
    )
    assert_rows_equal(read_export(spark, f"{tmp_path}/out", ENTRY_TSV), written_df)
    output_bytes = b"".join(
        file.read_bytes() for file in tmp_path.glob("out/**/*") if file.is_file()
    )
    assert "Produção".encode("latin-1") in output_bytes
    assert b"Zuleica" not in output_bytes and SECRET.encode() not in output_bytes


def test_secret_key_is_not_exposed_in_query_plan(spark, example_data, capsys):
    pseudonymise(load_entries(spark, example_data).select("employee"), SECRET).explain(
        "extended"
    )
    query_plan = capsys.readouterr().out
    assert "sha2" in query_plan and "0x" not in query_plan and SECRET not in query_plan


def test_pseudonymisation_does_not_change_shift_report(spark, example_data):
    entries_df = pseudonymise(load_entries(spark, example_data), SECRET)
    detail_df = earned_hours(entries_df, load_plans(spark, example_data))
    assert_rows_equal(build_shift_report(detail_df), EXPECTED_SHIFT_REPORT)
