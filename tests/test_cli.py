import json
from pathlib import Path

import pytest

from makeready import cli
from makeready.sources.files import read_export
from makeready.sources.layouts import ENTRY_TSV
from makeready.sources.published import FolderStore, read_sorted_report
from makeready.sources.tables import SCHEMAS
from makeready.streaming.live_machines import MachineStatusBoard
from tests import worked_example
from tests.support import entry, plan, raw, update
from tests.worked_example import EXPECTED_SHIFT_REPORT


@pytest.fixture
def run(spark):
    return lambda command: cli.main(command.split(), spark)


def test_refresh_then_export_series(spark, run, example_data, tmp_path):
    run(f"--overrun-cap 1 refresh --data {example_data} --target {tmp_path} --strict")
    run(f"series --target {tmp_path} --month 1 --machine PRESS-A --out {tmp_path}/one")
    run(f"export-json --target {tmp_path} --out {tmp_path}/all")
    series = json.loads(
        "".join(map(Path.read_text, sorted(tmp_path.glob("one/reply/part-*"))))
    )
    assert sorted(point["ho_diaria_realizada"] for point in series) == [
        2.75,
        3.5,
        4.5,
        4.6,
    ]
    assert spark.read.json(f"{tmp_path}/all/series").count() == 6


def test_machine_report_and_compare_from_text_files(spark, run, tmp_path):
    (tmp_path / "log.txt").write_text(worked_example.TIME_ENTRIES_CSV, encoding="utf-8")
    (tmp_path / "bad.txt").write_text(
        worked_example.TIME_ENTRIES_CSV.replace('"0,58"', "x"), encoding="utf-8"
    )
    (tmp_path / "plan.txt").write_text(
        worked_example.PLAN_FILE_CONTENT, encoding="latin-1"
    )
    command = f"machine-report-files --plans {tmp_path}/plan.txt --quarantine {tmp_path}/rejected"
    for cap, expected_hours in (
        (1.1, [4.6, 11.35, 1.0, 3.5]),
        (1, [4.6, 10.75, 1.0, 3.5]),
    ):
        run(
            f"--overrun-cap {cap} {command} --entries {tmp_path}/log.txt --out {tmp_path}/{cap}"
        )
        report_df = spark.read.parquet(f"{tmp_path}/{cap}").orderBy(
            "machine", "business_date"
        )
        assert [row.earned_h for row in report_df.collect()] == expected_hours
    with pytest.raises(ValueError, match="spent_h"):
        run(f"{command} --entries {tmp_path}/bad.txt --out {tmp_path}/never --strict")
    run(
        f"compare --old {tmp_path}/log.txt --new {tmp_path}/bad.txt --out {tmp_path}/diff"
    )
    summary_df = spark.read.parquet(f"{tmp_path}/diff/summary")
    assert summary_df.collect() == [("10", "changed", 1, 1, "spent_h")]


def test_run_accepts_custom_rules_only_for_jobs_that_support_them(
    spark, run, example_data, tmp_path
):
    with pytest.raises(SystemExit, match="default rules"):
        run(
            f"--overrun-cap 1 run daily_by_shift --data {example_data} --out {tmp_path}/out"
        )
    run(
        f"--overrun-cap 1 run machine_report --data {example_data} --out {tmp_path}/out"
    )
    assert spark.read.parquet(f"{tmp_path}/out").filter("earned_h = 10.75").count() == 1


@pytest.mark.parametrize("correct", ["update", "backfill --month 2024-02"])
def test_update_or_backfill_applies_corrections_after_load(
    spark, run, shop, tmp_path, correct
):
    void_update = update(1, plan(order_id="100005"), void=True)
    data_dir = shop(**worked_example.build_source_tables(), plan_updates=[void_update])
    run(f"load --data {data_dir} --folder {tmp_path}")
    run(f"{correct} --data {data_dir} --folder {tmp_path}")
    assert (
        read_sorted_report(FolderStore(spark, str(tmp_path))).collect()
        == EXPECTED_SHIFT_REPORT[:-1]
    )


def test_pseudonymise_reads_secret_from_environment(spark, run, tmp_path, monkeypatch):
    (tmp_path / "log.txt").write_text("1" + "\t" * 8 + "Ana")
    command = f"pseudonymise --entries {tmp_path}/log.txt --out {tmp_path}/out"
    monkeypatch.delenv(cli.SECRET_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=cli.SECRET_VARIABLE):
        run(command)
    monkeypatch.setenv(cli.SECRET_VARIABLE, "made-up test secret")
    run(command)
    assert read_export(spark, f"{tmp_path}/out", ENTRY_TSV).first().employee not in (
        None,
        "Ana",
    )


def test_follow_once_processes_available_rows(spark, run, tmp_path):
    raw(spark, "time_entries", [entry()] * 3).write.parquet(
        f"{tmp_path}/time_entries.parquet"
    )
    run(f"follow machine-status --data {tmp_path} --out {tmp_path}/board --once")
    assert MachineStatusBoard(spark, f"{tmp_path}/board").read().first().entries == 3


@pytest.mark.parametrize("job", cli.STREAMING_JOBS)
def test_streaming_job_starts_with_empty_source(run, tmp_path, job):
    for table in SCHEMAS:
        (tmp_path / "data" / f"{table}.parquet").mkdir(parents=True)
    run(f"follow {job} --data {tmp_path}/data --out {tmp_path}/out --once")
    assert list(tmp_path.glob("out/*progress"))


def test_run_writes_job_output(spark, run, example_data, tmp_path):
    run(f"run pending_earned_hours --data {example_data} --out {tmp_path}/out")
    (pending,) = spark.read.parquet(f"{tmp_path}/out").collect()
    assert (pending.order_id, pending.pending_earned_h) == ("100007", 2.0)
