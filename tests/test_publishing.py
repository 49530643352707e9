"""Tests for publishing the report to the folder and database stores, and for dashboard queries."""

import json
import uuid
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from makeready.plans import dashboard
from makeready.sources.folders import Folder
from makeready.sources.published import DatabaseStore, FolderStore, read_sorted_report
from tests.support import assert_rows_equal, make_df, raw
from tests.worked_example import FEB_1, JAN_30, JAN_31, EXPECTED_SHIFT_REPORT

REPORT_SCHEMA = (
    "business_date date, machine string, shift string, "
    "earned_h double, earned_mtd_h double, target_h double, target_mtd_h double"
)
NULL_MACHINE_ROW = (JAN_30.replace(year=2025), None, "1 Turno", 1.0, 1.0, 2.0, 2.0)
JANUARY_FIRST_SHIFT = [
    ("2024-01-30T00:00:00", 4.6, 4.6, 5.0, 5.0),
    ("2024-01-31T00:00:00", 2.75, 7.35, 0.0, 5.0),
]


@pytest.fixture
def folder_store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path))


@pytest.fixture
def database_url(spark, tmp_path):
    """Return the JDBC URL of an embedded in-memory Derby database (Spark bundles Derby)."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def database_store(spark, database_url):
    # Disable predicate pushdown: Spark writes strings as CLOB, which Derby cannot compare.
    return DatabaseStore(spark, database_url, {"pushDownPredicate": "false"})


@pytest.fixture(params=["folder_store", "database_store"])
def store(request):
    return request.getfixturevalue(request.param)


def content(folder):
    return "".join(part.read_text() for part in sorted(folder.rglob("part-*")))


def read_json_lines(folder):
    return [json.loads(line) for line in content(folder).splitlines()]


def test_publish_overwrites_entire_table(spark, store):
    for rows in (
        EXPECTED_SHIFT_REPORT,
        [NULL_MACHINE_ROW, *EXPECTED_SHIFT_REPORT[:2]],
        [],
    ):
        store.publish(make_df(spark, REPORT_SCHEMA, rows))
        assert read_sorted_report(store).collect() == rows


def test_series_filters(spark, store):
    store.publish(
        make_df(spark, REPORT_SCHEMA, [*EXPECTED_SHIFT_REPORT, NULL_MACHINE_ROW])
    )
    report_df = store.read()
    assert (
        dashboard.series(report_df, " +01", "PRESS-A", "1 Turno").collect()
        == JANUARY_FIRST_SHIFT
    )
    both_years = [*JANUARY_FIRST_SHIFT, ("2025-01-30T00:00:00", 1.0, 1.0, 2.0, 2.0)]
    assert dashboard.series(report_df, 1, "", "1 Turno").collect() == both_years
    assert dashboard.series(report_df).count() == len(EXPECTED_SHIFT_REPORT) + 1
    assert dashboard.series(report_df, 0).isEmpty()
    assert dashboard.series(report_df, machine="PRESS-%' OR '1'='1").isEmpty()
    with pytest.raises(ValueError, match="maio"):
        dashboard.series(report_df, "maio")


def test_folder_store_writes_display_column_names_partitioned_by_month(
    spark, folder_store
):
    with pytest.raises(FileNotFoundError):
        folder_store.read()
    folder_store.publish(make_df(spark, REPORT_SCHEMA, EXPECTED_SHIFT_REPORT))
    snapshot_dir = Path(folder_store.outlet.path)
    january_table = pq.ParquetFile(
        next(snapshot_dir.glob("month_start=2024-01-01/*.parquet"))
    ).read()
    assert list(january_table.to_pylist()[0].items()) == [
        ("Data de Conclusão", datetime(2024, 1, 30)),
        ("Nome do Equipamento", "PRESS-A"),
        ("Hora Ouro", 4.6),
        ("hora ouro acumulada", 4.6),
        ("Hora Ouro Meta", 5.0),
        ("hora ouro meta acumulada", 5.0),
        ("Turno", "1 Turno"),
    ]


@pytest.mark.parametrize("by_month", [True, False])
def test_external_readers_see_only_latest_rows_at_stable_path(
    spark, tmp_path, by_month
):
    spark.range(3).write.parquet(f"{tmp_path}/aggregate_data")
    (tmp_path / "neighbour.txt").write_text("untouched")
    for rows in (EXPECTED_SHIFT_REPORT, EXPECTED_SHIFT_REPORT[:2]):
        FolderStore(spark, str(tmp_path), by_month=by_month).publish(
            make_df(spark, REPORT_SCHEMA, rows)
        )
        table = pq.read_table(tmp_path / "aggregate_data")
        assert table.shape == (len(rows), 7 + by_month)
        assert spark.read.parquet(f"{tmp_path}/aggregate_data").count() == len(rows)
    assert (
        dashboard.series(FolderStore(spark, str(tmp_path)).read(), month=1).count() == 2
    )
    assert (tmp_path / "neighbour.txt").read_text() == "untouched"


def test_interrupted_partition_swap_is_completed_on_next_write(spark, folder_store):
    def make_month_df(month_start):
        return make_df(spark, "month_start date", [(month_start,)])

    def fail_on_staged_move(folder, path):
        if "/new/" in folder.path:
            raise OSError("made-up stop")
        original_move(folder, path)

    original_move = Folder.move_to
    folder_store.publish(make_df(spark, REPORT_SCHEMA, EXPECTED_SHIFT_REPORT))
    with patch.object(Folder, "move_to", fail_on_staged_move), pytest.raises(OSError):
        folder_store.revise(
            make_month_df(JAN_30.replace(day=1)),
            make_df(spark, REPORT_SCHEMA, EXPECTED_SHIFT_REPORT[:1]),
        )
    folder_store.revise(make_month_df(FEB_1), make_df(spark, REPORT_SCHEMA, []))
    assert read_sorted_report(folder_store).collect() == EXPECTED_SHIFT_REPORT[:1]


@pytest.mark.parametrize(
    "columns", ["id INT", '"Hora Ouro Meta" DOUBLE, "Hora Ouro" DOUBLE']
)
def test_database_table_is_recreated_on_schema_mismatch(spark, database_store, columns):
    database_store._execute(f"CREATE TABLE aggregate_data ({columns})")
    database_store.publish(make_df(spark, REPORT_SCHEMA, EXPECTED_SHIFT_REPORT))
    assert read_sorted_report(database_store).collect() == EXPECTED_SHIFT_REPORT


def test_each_response_is_one_json_document_chunked_by_date(spark, tmp_path):
    request_args = [
        {},
        {"month_arg": "maio"},
        {"month_arg": "7"},
        {"machine_arg": "PRESS-B"},
    ]
    report_df = make_df(spark, REPORT_SCHEMA, EXPECTED_SHIFT_REPORT)
    requests_df = raw(spark, "dashboard_requests", request_args)
    chunks = sorted(
        dashboard.write_responses(report_df, requests_df, str(tmp_path)).collect()
    )
    assert [chunk[:5] for chunk in chunks] == [
        (1, 1, 200, JAN_30, 1),
        (1, 2, 200, JAN_31, 3),
        (1, 3, 200, FEB_1, 3),
        (2, 1, 500, None, 0),
        (3, 1, 200, None, 0),
        (4, 1, 200, FEB_1, 1),
    ]
    responses = [
        json.loads(content(tmp_path / f"replies/request_id={n}")) for n in (1, 2, 3, 4)
    ]
    assert responses[0] == json.loads("".join(chunk.piece for chunk in chunks[:3]))
    assert_rows_equal(
        [point.values() for point in responses[0]], dashboard.series(report_df)
    )
    assert responses[1:3] == [{"error": "Erro ao buscar dados"}, []]
    assert responses[3] == [
        dashboard.series(report_df, machine="PRESS-B").first().asDict()
    ]


def test_month_filter_is_pushed_down_to_database(spark, database_url, capsys):
    store = DatabaseStore(spark, database_url)
    store.publish(
        make_df(spark, REPORT_SCHEMA, [*EXPECTED_SHIFT_REPORT, NULL_MACHINE_ROW])
    )
    february_df = dashboard.series(store.read(), month=2)
    february_df.explain()
    assert capsys.readouterr().out.count("Scan JDBCRelation") == 1
    assert [point.ho_diaria_realizada for point in february_df.collect()] == [
        0.333,
        0.667,
        3.5,
    ]


def test_database_publish_rolls_back_on_constraint_violation(spark, database_store):
    database_store.publish(make_df(spark, REPORT_SCHEMA, EXPECTED_SHIFT_REPORT))
    database_store._execute('ALTER TABLE aggregate_data ADD CHECK ("Hora Ouro" <> 1)')
    with pytest.raises(Py4JJavaError):
        database_store.publish(make_df(spark, REPORT_SCHEMA, [NULL_MACHINE_ROW]))
    assert read_sorted_report(database_store).collect() == EXPECTED_SHIFT_REPORT


def test_export_sorts_results_by_date_and_writes_errors_separately(spark, tmp_path):
    requests_df = raw(
        spark, "dashboard_requests", [{}, {"month_arg": "maio"}, {"month_arg": "2"}]
    )
    dashboard.export_request_results(
        make_df(spark, REPORT_SCHEMA, EXPECTED_SHIFT_REPORT[::-1]),
        requests_df,
        str(tmp_path),
    )
    exported = read_json_lines(tmp_path / "series")
    sort_keys = [(point["request_id"], point["data_conclusao"]) for point in exported]
    assert sort_keys == sorted(sort_keys)
    assert [request_id for request_id, _ in sort_keys] == [1] * 7 + [3] * 3
    assert read_json_lines(tmp_path / "errors") == [
        {"request_id": 2, "month_arg": "maio", "error": "unreadable month"}
    ]


def test_json_export_keeps_null_fields_and_overwrites_previous_export(spark, tmp_path):
    for rows in (EXPECTED_SHIFT_REPORT, [NULL_MACHINE_ROW]):
        dashboard.export_json(
            dashboard.build_monthly_payloads(make_df(spark, REPORT_SCHEMA, rows)),
            str(tmp_path),
        )
    (exported,) = read_json_lines(tmp_path / "series")
    assert exported["machine"] is None
