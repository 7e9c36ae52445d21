"""Test that matches sharing a weather reading stay co-located in shuffles and on disk."""

from __future__ import annotations

from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from aerolake.layers.enriched import enrich, enriched_table
from aerolake.operators.joins import LOT, assign_balanced_partitions
from aerolake.operators.search import SpatialStats
from aerolake.plans import gold, silver
from aerolake.schemas import PLANE_STATES, WEATHER_READINGS
from aerolake.sources.archive import Archive
from tests.awkward import write_edge_case_archive
from tests.building import (
    make_arrow_table,
    make_dataframe,
    make_reading,
    collect_rows,
    state,
)
from tests.comparing import assert_tables_equal, run_sql

RUNS, AIRCRAFT, CITIES = 8, 30, 3


@pytest.fixture(autouse=True)
def dense(monkeypatch):
    monkeypatch.setattr(SpatialStats, "is_dense", lambda self, search: True)


@pytest.fixture(scope="module")
def busy_archive(tmp_path_factory):
    """Build a synthetic archive with equal-sized runs and ten aircraft per reading."""
    archive_dir = tmp_path_factory.mktemp("busy")
    write_edge_case_archive(archive_dir)
    state_rows = [
        state(
            100 * hour + n,
            hour,
            (10.0, 10.0 * (n % CITIES) + n / 64),
            icao24=f"{n:06x}",
        )
        for hour in range(RUNS)
        for n in range(AIRCRAFT)
    ]
    reading_rows = [
        make_reading(100 * hour + n, hour, (10.0, 10.0 * n), city=f"City {n}")
        for hour in range(RUNS)
        for n in range(CITIES)
    ]
    pq.write_table(
        make_arrow_table(state_rows, PLANE_STATES), archive_dir / "plane_states.parquet"
    )
    pq.write_table(
        make_arrow_table(reading_rows, WEATHER_READINGS),
        archive_dir / "weather_readings.parquet",
    )
    return str(archive_dir)


def assert_sorted_and_compressed(df, *sort_columns):
    """Assert that all matches are stored in ZSTD files, each sorted by ``sort_columns``."""
    parquet_files = [pq.ParquetFile(urlparse(path).path) for path in df.inputFiles()]
    assert sum(file.metadata.num_rows for file in parquet_files) == RUNS * AIRCRAFT
    for file in parquet_files:
        rows = list(zip(*file.read().select(sort_columns).to_pydict().values()))
        assert rows == sorted(rows)
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_partitions_are_balanced_and_do_not_split_keys(spark, monkeypatch):
    monkeypatch.setattr("aerolake.operators.joins.ROWS_PER_LOT", 500)
    keys_per_run = [20, 1500, 30, 400, 50]
    input_rows = [
        (run, key)
        for run, num_keys in enumerate(keys_per_run)
        for key in range(num_keys)
    ] * 2
    partitioned_df, num_partitions = assign_balanced_partitions(
        make_dataframe(spark, input_rows, "run int, key int"),
        "run",
        "key",
        len(input_rows),
    )
    assignments = collect_rows(partitioned_df, "run", "key", LOT)
    assert [row[:2] for row in assignments] == sorted(input_rows)
    assert len(set(assignments)) == len(set(input_rows))
    partition_sizes = Counter(partition for _, _, partition in assignments)
    assert sorted(partition_sizes) == list(range(num_partitions)) == list(range(8))
    assert max(partition_sizes.values()) < 600
    assert len(
        {(run, partition) for run, _, partition in assignments}
    ) < num_partitions + len(keys_per_run)


def test_runs_span_few_partitions(spark, uncoalesced, busy_archive):
    archive = Archive(spark, busy_archive)
    matches_df = enrich(archive.states, archive.readings).withColumn(
        "task", spark_partition_id()
    )
    assignments = collect_rows(matches_df, "run_at", "task")
    partitions = {partition for _, partition in assignments}
    assert len(assignments) == RUNS * AIRCRAFT and len(partitions) > 1
    assert len(set(assignments)) < RUNS + len(partitions)


def test_published_matches_are_clustered_by_reading(spark, configure, busy_archive):
    # A high open cost gives each input file its own task, and therefore its own output file.
    configure("spark.sql.files.openCostInBytes", "1g")
    published_df = gold.gold_flight_weather(spark, busy_archive)
    assert_tables_equal(
        published_df.toArrow(), run_sql(gold.GOLD_FLIGHT_WEATHER_SQL, busy_archive)
    )
    assert_sorted_and_compressed(published_df, "time_position", "weather_nearest_city")


def test_batches_are_clustered_by_reading_across_restart(
    spark, monkeypatch, tmp_path, busy_archive
):
    job_dirs = [str(tmp_path / name) for name in ("source", "target", "progress")]
    monkeypatch.setattr(silver, "_job_folders", lambda spark: job_dirs)
    report_df = silver.incremental_enrich(spark, busy_archive)
    assert_tables_equal(
        report_df.toArrow(), run_sql(silver.INCREMENTAL_ENRICH_SQL, busy_archive)
    )
    assert_sorted_and_compressed(enriched_table(job_dirs[1]).read(spark), "reading_id")
