"""End-to-end CLI tests for the incident recovery workflow."""

import re

import pytest

from costloom import cli
from costloom.queries.catalog import QUERIES
from costloom.sources.tables import read_table
from tests.support import (
    to_multiset,
    header,
    inner,
    line,
    make_request_sample,
    write_tables,
)


@pytest.fixture
def run(spark, capsys):
    def run(command: str) -> tuple[int, str]:
        exit_code = cli.main(command.split())
        return exit_code, "".join(capsys.readouterr())

    return run


def test_load_recalculate_repair_and_verify(run, tmp_path):
    assemblies = "ABC"
    export_dir = write_tables(
        tmp_path / "export",
        pri=[line(price=2, assembly=name) for name in assemblies],
        asp=[header(1, assembly=name) for name in assemblies],
        aspnum=[inner(1, assembly=name) for name in assemblies],
    )
    store_dir = tmp_path / "store"
    assert run(f"load --input {export_dir} --output {store_dir}")[0] == 0
    assert run(f"check-sync --input {store_dir}")[0] == cli.EXIT_OUT_OF_SYNC
    assert "step1_pri_cost=3" in run(f"recalculate --output {store_dir} --strict")[1]
    assert run(f"repair --output {store_dir}")[0] == cli.EXIT_ERROR
    assert run(f"queue-repairs --output {store_dir}")[0] == 0
    assert (
        "changed=2"
        in run(f"repair --output {store_dir} --batch-size 2 --max-batches 1")[1]
    )
    assert run(f"check-sync --input {store_dir}")[0] == cli.EXIT_OUT_OF_SYNC
    assert "changed=1" in run(f"repair --output {store_dir} --batch-size 1")[1]
    assert run(f"check-sync --input {store_dir}")[0] == 0
    assert run(f"nightly --output {store_dir} --run-id 2026-07-03")[0] == 0
    assert "成本恢復" in run(f"show asp --input {store_dir}")[1]
    assert "成本恢復" not in run(f"show asp --input {store_dir} --version 1")[1]
    assert run(f"show asp --input {store_dir} --version 99")[0] == cli.EXIT_ERROR


def test_repairs_persist_when_every_command_passes_export_as_input(
    run, spark, tmp_path
):
    assemblies, store_dir = "ABC", tmp_path / "store"
    pri = [line(total=2, assembly=name) for name in assemblies]
    asp = [header(1, assembly=name) for name in assemblies]
    path_args = f"--input {write_tables(tmp_path / 'export', pri=pri, asp=asp)} --output {store_dir}"
    for command in (
        "queue-repairs",
        "repair --batch-size 1 --max-batches 2",
        "repair",
        "override",
        "propagate",
    ):
        assert run(f"{command} {path_args}")[0] == 0
    assert to_multiset(read_table(spark, store_dir, "asp"), "asp_purprice") == {(2,): 3}
    assert read_table(spark, store_dir, "repair_queue").isEmpty()


def test_trace_and_override_single_key(run, tmp_path):
    pri = [line(total=2.5), line(total=2.5), line(total=8, assembly="A2")]
    export_dir = write_tables(
        tmp_path / "export", pri=pri, asp=[header(1)], aspnum=[inner(2.5)]
    )
    store_dir = tmp_path / "store"
    key_args = "--material M1 --assembly A1"
    run(f"load --input {export_dir} --output {store_dir}")

    def get_trace_rows():
        return re.findall(
            r"\|(\w+)\|([\d.]+)\|(\d+)\|",
            run(f"trace --input {store_dir} {key_args}")[1].replace(" ", ""),
        )

    assert get_trace_rows() == [
        ("asp", "1.000000", "1"),
        ("aspnum", "2.500000", "1"),
        ("pri", "2.500000", "2"),
    ]
    assert (
        "rolled_back=1"
        in run(f"override-one --output {store_dir} {key_args} --price null")[1]
    )
    assert (
        "committed=1"
        in run(f"override-one --output {store_dir} {key_args} --price 2.5")[1]
    )
    assert get_trace_rows()[0] == ("asp", "2.500000", "1")


def test_failed_sync_gate_returns_out_of_sync_exit_code(run, tmp_path):
    path_args = f"--input {write_tables(tmp_path / 'export', pri=[line()])} --output {tmp_path / 'store'}"
    assert run(f"nightly {path_args} --run-id 1 --gated")[0] == cli.EXIT_OUT_OF_SYNC
    assert run(f"runbook {path_args} --run-id 1")[0] == cli.EXIT_OUT_OF_SYNC
    assert "blocked" in run(f"show runbook_stages --input {tmp_path / 'store'}")[1]


def test_validation_failure_prints_rejected_rows(run, tmp_path):
    export_dir = write_tables(
        tmp_path / "export",
        pri=[line(total=price, assembly="DISPUTED") for price in (1, 2)],
    )
    exit_code, output = run(
        f"update-additive --input {export_dir} --output {tmp_path / 'store'} --strict"
    )
    assert exit_code == cli.EXIT_ERROR
    assert "DISPUTED" in output


def test_stream_processes_available_data_and_stops(run, tmp_path):
    export_dir = write_tables(
        tmp_path / "export", requests=[make_request_sample(0), make_request_sample(600)]
    )
    exit_code, output = run(
        f"watch-waits --input {export_dir} --output {tmp_path / 'store'}"
    )
    assert exit_code == 0
    assert "rows=2" in output
    assert (
        "2026-06-10 08:10:00"
        in run(f"show wait_windows --input {tmp_path / 'store'}")[1]
    )


def test_list_show_and_export_queries(run, small_dir, tmp_path):
    assert len(run("list")[1].splitlines()) == len(QUERIES)
    assert "rows_count" in run(f"query mode_histogram --input {small_dir}")[1]
    assert (
        run(f"query mode_histogram --input {small_dir} --day 2026-06-30")[0]
        == cli.EXIT_ERROR
    )
    run(
        f"query rows_since --input {small_dir} --since 2030-01-01 --output {tmp_path / 'report'} --format csv"
    )
    (report,) = (tmp_path / "report").glob("*.csv")
    assert report.read_text().startswith("rows_since,groups_since,undated_rows\n0,0,")
