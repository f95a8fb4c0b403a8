"""Tests for schema validation on read and for publishing table versions."""

import shutil
import tempfile
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from costloom.errors import CostloomError, PublishConflictError, SchemaError
from costloom.session import run_concurrently
from costloom.sources.store import TableStore
from costloom.sources.tables import open_source, read_table, stream_table
from costloom.sources.workspace import materialize, get_shared_folder
from tests.support import make_arrow_table, to_multiset, make_df, header, inner


def write_prices(draft, price):
    draft.write("asp", make_df(draft.spark, "asp", [header(price)]))


def read_first_price(spark, location):
    return read_table(spark, location, "asp").first().asp_purprice


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_missing_columns_and_type_mismatches_raise_schema_error(spark, tmp_path, read):
    table = (
        make_arrow_table("asp", [header(1)])
        .drop_columns("asp_user")
        .set_column(2, "asp_purprice", pa.array([1.0]))
    )
    pq.write_table(table, tmp_path / "asp.parquet")
    with pytest.raises(
        SchemaError,
        match=r"asp_purprice is double, not decimal\(18,6\); asp_user is missing",
    ):
        read(spark, str(tmp_path), "asp")


def test_missing_table_raises_schema_error(spark, tmp_path):
    with pytest.raises(SchemaError, match="table asp can't be read"):
        read_table(spark, str(tmp_path), "asp")


def test_extra_columns_are_placed_after_schema_columns(spark, tmp_path):
    table = make_arrow_table("asp", [header(1)])
    pq.write_table(
        table.add_column(0, "remark", pa.array(["x"])), tmp_path / "asp.parquet"
    )
    assert read_table(spark, str(tmp_path), "asp").columns == [
        *table.column_names,
        "remark",
    ]


def test_reads_table_from_catalog(spark):
    make_df(spark, "asp", [header(3)]).createOrReplaceGlobalTempView("asp")
    assert read_first_price(spark, "catalog:global_temp") == 3


def test_failed_job_publishes_nothing(spark, store):
    def failing_job(draft):
        write_prices(draft, 2)
        raise RuntimeError("stopped")

    store.run(write_prices, price=1)
    with pytest.raises(RuntimeError):
        store.run(failing_job)
    assert read_first_price(spark, store.folder.root) == 1


def test_old_versions_stay_readable_and_unchanged_tables_carry_over(spark, store):
    store.run(lambda draft: draft.write("aspnum", make_df(spark, "aspnum", [inner(7)])))
    for price in range(2, 12):
        assert (
            store.run(write_prices, price=price).number
            == store.latest().number
            == price
        )
    assert store.version(3).table("asp").first().asp_purprice == 3
    assert store.latest().table("aspnum").first().aspnum_price == 7


def test_publishing_from_stale_version_raises_conflict(spark, store):
    store.run(write_prices, price=1)
    stale_source = open_source(spark, f"file://{store.folder.root}/")
    store.run(write_prices, price=2)
    with pytest.raises(PublishConflictError):
        store.run(write_prices, stale_source, price=3)
    assert read_first_price(spark, store.folder.root) == 2


def test_first_writer_wins_on_concurrent_commit(store, monkeypatch):
    store.commit(1, {}, {"writer": "first"})
    with monkeypatch.context() as patch, pytest.raises(PublishConflictError):
        patch.setattr(store.folder, "exists", lambda name: False)
        store.commit(1, {}, {"writer": "second"})
    assert store.latest().notes == {"writer": "first"}


def test_store_can_be_copied_to_another_location(spark, store, tmp_path):
    store.run(write_prices, price=1)
    copied_version = TableStore(
        spark, shutil.copytree(store.folder.root, tmp_path / "copy")
    ).latest()
    assert copied_version.tables["asp"].path.startswith(str(tmp_path / "copy"))
    assert to_multiset(copied_version.table("asp")) == to_multiset(
        store.latest().table("asp")
    )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(10), odd="count_if(id % 2 = 1)")
    assert materialized.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert materialized.tallies == {"rows": 10, "odd": 5}


def test_job_cleans_up_only_its_own_intermediate_tables(spark, store):
    unrelated_table = materialize(spark.range(1))
    job_tables = []

    def job(draft):
        job_tables.extend(
            run_concurrently(spark, [lambda: materialize(spark.range(3))] * 2)
        )
        draft.write("numbers", job_tables[0].rows)

    assert store.run(job).table("numbers").count() == 3
    assert [Path(table.path).exists() for table in (unrelated_table, *job_tables)] == [
        True,
        False,
        False,
    ]


def test_local_session_defaults_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[8]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_shared_folder(session)
        == get_shared_folder(session)
        == str(*tmp_path.iterdir())
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(CostloomError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
