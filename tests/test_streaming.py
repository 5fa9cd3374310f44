"""Streaming telemetry jobs: the result does not depend on how the stream is
split into micro-batches, and a restarted stream neither loses nor repeats."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.compute as pc
import pyarrow.parquet as pq

from quarry.streaming import episodes
from quarry.streaming import telemetry as stream_jobs
from quarry.streaming.batches import day_runs
from tests.compare import duck, rows_equal


def _split_table(source: str, target, parts: int) -> list[str]:
    """Write telemetry as ``parts`` files in loaded order, oldest first."""
    table = pq.read_table(os.path.join(source, "fact_equipment_telemetry.parquet"))
    table = table.take(pc.sort_indices(table, [("loaded_at", "ascending"), ("telemetry_id", "ascending")]))
    folder = target / "fact_equipment_telemetry.parquet"
    folder.mkdir(parents=True)
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = str(folder / f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
        files.append(path)
    return files


def _expected(root: str, sql: str):
    return duck(root).execute(sql).fetchall()


def test_dedup_is_the_same_for_any_batch_split(spark, odd, tmp_path):
    _split_table(odd, tmp_path / "tables", 4)
    got = stream_jobs.telemetry_stream_dedup(spark, str(tmp_path / "tables"), str(tmp_path / "out"), max_files=1)
    ok, why = rows_equal([tuple(r) for r in got.collect()], _expected(odd, stream_jobs.TELEMETRY_STREAM_DEDUP_SQL))
    assert ok, why


def test_alarm_counts_are_the_same_for_any_batch_split(spark, odd, tmp_path):
    _split_table(odd, tmp_path / "tables", 3)
    got = stream_jobs.alarm_stream_counts(spark, str(tmp_path / "tables"), str(tmp_path / "out"), max_files=1)
    ok, why = rows_equal([tuple(r) for r in got.collect()], _expected(odd, stream_jobs.ALARM_STREAM_COUNTS_SQL))
    assert ok, why


def test_restarted_stream_neither_loses_nor_repeats(spark, odd, tmp_path):
    files = _split_table(odd, tmp_path / "all", 4)
    live = tmp_path / "live" / "fact_equipment_telemetry.parquet"
    live.mkdir(parents=True)
    for path in files[:2]:
        os.link(path, live / os.path.basename(path))
    out = str(tmp_path / "out")
    stream_jobs.telemetry_stream_dedup(spark, str(tmp_path / "live"), out, max_files=1)
    stream_jobs.alarm_stream_counts(spark, str(tmp_path / "live"), out, max_files=1)
    for path in files[2:]:
        os.link(path, live / os.path.basename(path))
    dedup = stream_jobs.telemetry_stream_dedup(spark, str(tmp_path / "live"), out, max_files=1)
    alarms = stream_jobs.alarm_stream_counts(spark, str(tmp_path / "live"), out, max_files=1)
    ok, why = rows_equal([tuple(r) for r in dedup.collect()], _expected(odd, stream_jobs.TELEMETRY_STREAM_DEDUP_SQL))
    assert ok, why
    ok, why = rows_equal([tuple(r) for r in alarms.collect()], _expected(odd, stream_jobs.ALARM_STREAM_COUNTS_SQL))
    assert ok, why


def test_episodes_are_the_same_for_any_batch_split_and_after_a_restart(spark, odd, tmp_path):
    files = _split_table(odd, tmp_path / "all", 6)
    live = tmp_path / "live" / "fact_equipment_telemetry.parquet"
    live.mkdir(parents=True)
    # The oldest readings come last, so many episodes grow backwards or are joined.
    for half in (files[3:], files[:3]):
        for path in half:
            os.link(path, live / os.path.basename(path))
        got = episodes.alarm_episodes_stream(spark, str(tmp_path / "live"), store_path=str(tmp_path / "out"), max_files=1)
    ok, why = rows_equal([tuple(r) for r in got.collect()], _expected(odd, episodes.ALARM_EPISODES_STREAM_SQL))
    assert ok, why


def test_a_late_alarm_joins_two_episodes_into_one(spark, tmp_path):
    schema = ("date_id int, time_id int, equipment_id bigint, sensor_id bigint, is_alarm boolean, "
              "loaded_at timestamp_ntz")
    handle = episodes.episode_handler(spark, str(tmp_path), 8, "30 days")

    def batch(number, *rows):
        cells = ", ".join(f"({day}, {time}, 1L, {sensor}L, true, timestamp_ntz'2024-01-03 00:00:00')"
                          for day, time, sensor in rows)
        handle(spark.sql(f"SELECT * FROM VALUES {cells}").toDF(*[f.split()[0] for f in schema.split(", ")]), number)
        state = episodes.newest_state(spark.read.parquet(str(tmp_path / "episodes")))
        return sorted((str(r.started_at), str(r.ended_at), r.alarms, len(r.sensor_ids)) for r in state.collect())

    assert len(batch(0, (20240101, 1000, 7), (20240102, 200, 7))) == 2
    joined = [("2024-01-01 10:00:00", "2024-01-02 02:00:00", 3, 2)]
    assert batch(1, (20240101, 1800, 8)) == joined
    # The same readings again, as a replay or under new ids, change nothing.
    assert batch(1, (20240101, 1800, 8)) == joined
    assert batch(2, (20240101, 1000, 7), (20240101, 1800, 8)) == joined


def test_a_late_row_opens_its_own_day_only(spark):
    days = spark.createDataFrame([(20240105,), (20240106,), (20230301,), (20240105,)], "date_id int")
    assert day_runs(days) == [(20230301, 20230301), (20240105, 20240106)]


def test_only_changed_alarm_counts_are_stored_and_rows_are_sorted_once(spark, tmp_path):
    columns = ("telemetry_id bigint, date_id int, time_id int, equipment_id bigint, sensor_id bigint, is_alarm boolean, "
               "loaded_at timestamp_ntz")
    at = dt.datetime(2024, 1, 1, 9)
    # Made-up readings: machine 2 has no alarm, machine 1 loses its only one to a repeat, machine 3 keeps its own.
    batches = [[(1, 20240101, 800, 1, 5, True, at), (2, 20240101, 800, 2, 6, False, at), (3, 20240101, 800, 3, 7, True, at)],
               [(4, 20240101, 800, 1, 5, False, at), (5, 20240101, 801, 2, 6, False, at)]]
    handle = stream_jobs.alarm_handler(spark, f"{tmp_path}/readings", f"{tmp_path}/counts", "30 days")
    for number, rows in enumerate(batches):
        handle(spark.createDataFrame(rows, columns), number)
    stored = spark.read.parquet(f"{tmp_path}/counts").select("batch_id", "equipment_id", "alarms", "readings")
    assert sorted(map(tuple, stored.collect())) == [(0, 1, 1, 1), (0, 3, 1, 1), (1, 1, 0, 1)]

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    readings = stream_jobs.latest_readings(stream_jobs.timely_readings(spark.createDataFrame(batches[0], columns)))
    assert len(re.findall(r"\bSort \[", plan(readings.sortWithinPartitions("date_id")))) == 1
    counts = plan(stream_jobs.changed_counts(stream_jobs.reading_changes(readings.localCheckpoint(), None)))
    assert "HashAggregate" in counts and not re.search("Sort|Join", counts)
