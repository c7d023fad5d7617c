"""End-to-end CLI tests, from an empty directory to query results."""

import re
from pathlib import Path

import pytest

from pitmetry.cli.main import EXIT_INSUFFICIENT_DATA, QUERIES, main
from pitmetry.schemas import MACHINES, MESSAGES, READINGS, REQUESTS
from tests.builders import (
    make_body,
    make_deliveries,
    make_request,
    collect_sorted,
    write_table,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main(list(map(str, args)), spark) == status
        return capsys.readouterr().out

    return run_cli


def test_new_deployment_end_to_end(run, tmp_path):
    store_args = ("--store", tmp_path)
    run("job", "starter", *store_args)
    run("job", "statistics", *store_args, status=EXIT_INSUFFICIENT_DATA)
    assert "Caterpillar" not in run("show", "model_ranking", *store_args)

    write_table(
        tmp_path,
        REQUESTS,
        [make_request(1, "add_machine", machine_id="NEW-1", type_id=5, brand_id=1)],
    )
    healthy_body = make_body(machine_id="CAT-TRK-001", oil_temp_c=90)
    fault_body = make_body(machine_id="NEW-1", oil_temp_c=101, alert_label="Fuite")
    write_table(tmp_path, MESSAGES, make_deliveries([healthy_body, fault_body, "PING"]))
    run("job", "requests", *store_args)
    run("stream", "ingest", "--dashboard", *store_args)
    run("stream", "overheat_onsets", *store_args)
    run("job", "statistics", *store_args)

    assert "Caterpillar|95.50" in run("show", "model_ranking", *store_args)
    assert "malformed" in run("show", "quarantine", *store_args)
    assert "101.00" in run("show", "overheat_onsets", *store_args)
    assert "71.0" in run("show", "dashboard", *store_args)
    assert "Fuite" in run("query", "latest_telemetry", *store_args)
    assert run("job", "signatures", *store_args) == "1\n"


def test_query_accepts_typed_parameters_and_writes_output(
    spark, run, awkward_dir, tmp_path
):
    pagination_args = ("--set", "per_page=2", "--set", "page=2")
    run(
        "query",
        "fleet_catalog_pages",
        "--tables",
        awkward_dir,
        *pagination_args,
        "--output",
        tmp_path / "page"
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "page")), "row_no", "machine_id"
    ) == [(3, "A"), (4, "A ")]
    probe_args = ("--set", 'probes={"mine": [1, 2, 3, 4, 5]}')
    assert "mine" in run(
        "query", "signature_probe_search", "--tables", awkward_dir, *probe_args
    )
    assert "Balourd" not in run(
        "query",
        "active_alerts",
        "--tables",
        awkward_dir,
        "--set",
        "as_of=2030-01-01T00:00",
    )


def test_database_can_be_queried_and_imported_into_store(
    run, awkward, database, tmp_path
):
    for table in (MACHINES, READINGS):
        database.replace(table, awkward.read(table))
    store_args = ("--store", tmp_path / "mine")
    assert run("job", "import_database", *store_args) == "machines sensor_data\n"
    assert run("query", "top_anomalies", "--database") == run(
        "query", "top_anomalies", *store_args
    )


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["query", "machine_stats"], "needs --tables"),
        (
            ["query", "top_anomalies", "--tables", "x", "--set", "size=3"],
            "it has: count",
        ),
        (
            ["query", "top_anomalies", "--tables", "x", "--set", "count=many"],
            "--set count",
        ),
        (["job", "statistics", "--tables", "x"], "needs --store"),
        (["job", "forecast", "--store", "x"], "needs --split-time"),
        (["query", "machine_stats", "--database"], "no database is named"),
        (["query", "machine_stats", "--store", "x"], "no table sensor_data in x"),
    ],
)
def test_invalid_usage_exits_with_error_message(spark, capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments, spark)
    assert complaint in capsys.readouterr().err


def test_docs_list_every_query():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", markdown, re.MULTILINE)) == sorted(QUERIES)
