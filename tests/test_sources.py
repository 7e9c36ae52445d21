"""Tests for the landing zone, Parquet tables, catalog registration and shared scratch storage."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from aerolake.schemas import DATE, TIMESTAMP, INT, LONG, STRING, struct
from aerolake.scratch import checkpoint, materialize, get_shared_folder
from aerolake.sources.catalog import (
    publish,
    get_published_folder,
    register_folder,
    register_table,
)
from aerolake.sources.landing import RECORD_SEPARATOR, land, read_landing_zone
from aerolake.sources.runs import RunTable
from aerolake.sources.tables import AppendTable, append_parquet
from aerolake.sources.versioned import VersionedTable, merge_aggregates
from tests.building import (
    documents,
    epoch,
    make_dataframe,
    collect_rows,
    run,
    collect_values,
)

COUNTRY_SCHEMA = struct(country=STRING, n=INT)
COUNTS_SCHEMA = struct(day=DATE, n=LONG)
MONDAY = date(2025, 9, 1)
TUESDAY = date(2025, 9, 2)


def test_land_preserves_payloads_and_never_overwrites(spark, tmp_path):
    # The malformed documents are synthetic test data.
    payloads = ['{"a": 1}', '{"a": 1}', "[\r\n 1\n]\n", "\n\n", '{"cut', "\x1eÅ東", ""]
    payloads = [
        "\ufeff{}",
        *payloads,
        f"a{RECORD_SEPARATOR}b",
        "\x1b",
        f"\x1bs\x1be{RECORD_SEPARATOR}",
        "a\x1bs",
    ]
    for _ in range(2):
        land(documents(spark, *payloads), str(tmp_path))
    assert [path.name for path in tmp_path.glob("stamp=*")] == ["stamp=20250831_200000"]
    assert collect_rows(read_landing_zone(spark, str(tmp_path))) == sorted(
        (run(0), p) for p in payloads * 2
    )


def test_land_raises_on_blank_path_and_failed_write(spark, tmp_path):
    with pytest.raises(ValueError, match="folder"):
        land(documents(spark, "{}"), " ")
    (tmp_path / "file").touch()
    with pytest.raises((PySparkException, Py4JJavaError)):
        land(documents(spark, "{}"), str(tmp_path / "file"))


def test_plain_files_derive_run_hour_from_filename_or_modification_time(
    spark, tmp_path
):
    nested_dir = tmp_path / "20200101_000000" / "deep"
    nested_dir.mkdir(parents=True)
    (nested_dir / "fetch20250831_211503.json").write_text("[\n  1\n]")
    (tmp_path / "unstamped.json").write_text("2")
    os.utime(tmp_path / "unstamped.json", (epoch(2.5), epoch(2.5)))
    assert collect_rows(read_landing_zone(spark, str(tmp_path))) == [
        (run(1), "[\n  1\n]"),
        (run(2), "2"),
    ]


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    table = AppendTable(str(tmp_path / "table"), COUNTRY_SCHEMA, ["country"])
    assert table.read(spark).isEmpty()
    table.append(make_dataframe(spark, [("NA", 1), ("01", 2)], COUNTRY_SCHEMA), "first")
    for _ in range(2):
        table.append(
            make_dataframe(spark, [("NA", 3), ("", 4), (None, 5)], COUNTRY_SCHEMA),
            "second",
        )
    assert collect_rows(table.read(spark)) == [
        ("01", 2),
        ("NA", 1),
        ("NA", 3),
        (None, 4),
        (None, 5),
    ]


def test_register_folder_discovers_new_partitions_and_supports_pruning(spark, tmp_path):
    table_dir = tmp_path / "it's a table"
    for rows in ([("AA", 1)], [("NA", 2)]):
        append_parquet(
            make_dataframe(spark, rows, COUNTRY_SCHEMA), str(table_dir), ["country"]
        )
        register_folder(
            spark, "registered", str(table_dir), COUNTRY_SCHEMA, ["country"]
        )
    assert collect_values(spark.table("registered"), "n") == [1, 2]

    (table_dir / "country=AA" / "broken.parquet").write_text(
        "made up for the test; must not be read"
    )
    spark.catalog.refreshTable("registered")
    assert collect_values(
        spark.sql("SELECT n FROM registered WHERE country = 'NA'"), "n"
    ) == [2]
    with pytest.raises(ValueError, match="already stands for"):
        register_folder(spark, "registered", str(tmp_path / "other"), COUNTRY_SCHEMA)
    with pytest.raises(FileNotFoundError):
        register_folder(spark, "mistyped", str(tmp_path / "other"), COUNTRY_SCHEMA)


def test_publish_drops_stale_partitions(spark, tmp_path):
    counts = [
        publish(
            make_dataframe(spark, rows, COUNTRY_SCHEMA),
            "published",
            str(tmp_path),
            ["country"],
        )
        for rows in ([("AA", 1), ("BB", 2)], [("BB", 3)])
    ]
    assert counts == [2, 1]
    assert collect_rows(spark.table("published"), "country", "n") == [("BB", 3)]
    published_dir = Path(get_published_folder(spark, str(tmp_path)))
    assert [path.name for path in published_dir.glob("country=*")] == ["country=BB"]


def test_failed_write_leaves_published_table_readable(spark, tmp_path):
    failing_df = spark.range(3).select(
        when(col("id") > 1, raise_error("disk full")).otherwise(0)
    )
    for row_count in (1, 2, 3):
        assert publish(spark.range(row_count), "steady", str(tmp_path)) == row_count
        with pytest.raises(PySparkException, match="disk full"):
            publish(failing_df.toDF("id"), "steady", str(tmp_path))
        assert spark.table("steady").count() == row_count
        assert (
            spark.read.parquet(get_published_folder(spark, str(tmp_path))).count()
            == row_count
        )


def test_replace_runs_does_not_scan_unrelated_loads(spark, tmp_path):
    schema = struct(COUNTRY_SCHEMA, run_at=TIMESTAMP)
    table = RunTable(str(tmp_path / "table"), schema, ["country"], name="by_run")
    register_table(spark, "by_run", table)
    table.append(
        make_dataframe(spark, [("AA", 1, run(0)), ("a/b", 2, run(1))], schema), "first"
    )
    table.append(make_dataframe(spark, [(None, 3, run(2))], schema), "second")
    unrelated_load_dir = tmp_path / "table" / "country=AA" / "load_id=other"
    unrelated_load_dir.mkdir()
    (unrelated_load_dir / "broken.parquet").write_text(
        "made up for the test; must not be read"
    )

    for _ in range(2):
        replacement_df = make_dataframe(
            spark, [("é %", 4, run(1)), ("AA", 5, run(30))], schema
        )
        table.replace_runs(replacement_df, [epoch(1), epoch(30)], "third")
    assert collect_values(table.read_runs(spark, [epoch(0), epoch(1)]), "n") == [1, 4]
    spark.catalog.refreshTable("by_run")
    catalog_rows = collect_rows(spark.table("by_run"), "n", "country")
    assert catalog_rows == [(1, "AA"), (3, None), (4, "é %"), (5, "AA")]


def test_keyed_merge_writes_only_changed_rows_and_compacts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("aerolake.sources.versioned.MAX_LIVE_SNAPSHOTS", 2)
    table = VersionedTable(str(tmp_path), COUNTRY_SCHEMA, key=["country"])
    merge_fn = merge_aggregates(n=F.max)
    table.merge(
        make_dataframe(spark, [("AA", 1), ("BB", 1), (None, 1)], COUNTRY_SCHEMA),
        "a",
        merge_fn,
    )
    table.merge(
        make_dataframe(spark, [("BB", 0), (None, 2)], COUNTRY_SCHEMA), "b", merge_fn
    )
    uncompacted_dirs = table.live_folders(spark)
    assert collect_rows(spark.read.parquet(uncompacted_dirs[1])) == [
        (None, 2)
    ] and not table.expired_folders(spark)

    table.merge(make_dataframe(spark, [("CC", 3)], COUNTRY_SCHEMA), "c", merge_fn)
    table.merge(make_dataframe(spark, [("AA", 9)], COUNTRY_SCHEMA), "a", merge_fn)
    assert (
        len(table.live_folders(spark)) == 1
        and table.expired_folders(spark) == uncompacted_dirs
    )
    assert collect_rows(table.read(spark)) == [
        ("AA", 1),
        ("BB", 1),
        ("CC", 3),
        (None, 2),
    ]


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    table = VersionedTable(str(tmp_path), COUNTS_SCHEMA, "day")
    merge_fn = merge_aggregates(n=F.sum)
    first_batch_df = make_dataframe(
        spark, [(MONDAY, 1), (TUESDAY, 1), (None, 1)], COUNTS_SCHEMA
    )
    table.merge(first_batch_df, "a", merge_fn)
    snapshot_df = table.read(spark)
    unchanged_dir = table.live_folders(spark)[0]
    table.merge(
        make_dataframe(spark, [(TUESDAY, 2), (None, 4)], COUNTS_SCHEMA), "b", merge_fn
    )
    table.merge(first_batch_df, "a", merge_fn)
    table.merge(make_dataframe(spark, [], COUNTS_SCHEMA), "c", merge_fn)
    assert collect_rows(table.read(spark)) == [(MONDAY, 1), (TUESDAY, 3), (None, 5)]
    assert unchanged_dir.endswith(str(MONDAY)) and unchanged_dir in table.live_folders(
        spark
    )
    assert collect_values(snapshot_df, "n") == [1, 1, 1]


def test_uncommitted_merge_is_not_visible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("power lost")

    table = VersionedTable(str(tmp_path), COUNTS_SCHEMA, "day")
    merge_fn = merge_aggregates(n=F.sum)
    changes_df = make_dataframe(spark, [(MONDAY, 1)], COUNTS_SCHEMA)
    table.merge(changes_df, "a", merge_fn)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("aerolake.sources.files.write_text", fail_write)
        table.merge(changes_df, "b", merge_fn)
    assert collect_values(table.read(spark), "n") == [1]
    table.merge(changes_df, "b", merge_fn)
    assert collect_values(table.read(spark), "n") == [2]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
