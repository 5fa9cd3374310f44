"""Late and repeated changes, streams in any order, and jobs without SQL against plain versions."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import curve, history, matching, reliability, rolling
from quarry.sources.warehouse import read_table
from quarry.streaming import outcomes, silence
from tests.compare import assert_matches_sql


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_lists_of_changes_add_up_in_any_order(spark, sf, tmp_path):
    staged = read_table(spark, sf, "staging_equipment_status")
    late, early = (staged.filter(F.col("change_id") % 2 == i) for i in (0, 1))
    history.machine_status_history(spark, sf, late, str(tmp_path)).count()
    both = history.machine_status_history(spark, sf, early, str(tmp_path))
    assert_matches_sql(both, history.MACHINE_STATUS_HISTORY_SQL, sf)
    assert rows(history.machine_status_history(spark, sf, late, str(tmp_path))) == rows(both)
    assert len([x for x in os.listdir(tmp_path / "machine_status_changes") if x.startswith("version=")]) == 2


@pytest.fixture(scope="module")
def shuffled(spark, sf, tmp_path_factory):
    """Telemetry and stops dealt into a few files without any order."""
    root = tmp_path_factory.mktemp("shuffled")
    for name in ("fact_equipment_telemetry", "fact_equipment_downtime"):
        read_table(spark, sf, name).repartition(3, F.rand(7)).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_silences_and_outcomes_in_batches_without_order(spark, sf, shuffled, tmp_path):
    for job, sql in ((silence.silent_sensors_stream, silence.SILENT_SENSORS_STREAM_SQL),
                     (outcomes.alarm_outcomes_stream, outcomes.ALARM_OUTCOMES_STREAM_SQL)):
        done = job(spark, shuffled, store_path=str(tmp_path), max_files=1)
        assert_matches_sql(done, sql, sf)
        # A restart finds nothing new and changes nothing.
        assert rows(job(spark, shuffled, store_path=str(tmp_path), max_files=1)) == rows(done)
    reports = spark.read.parquet(f"{tmp_path}/silence_reports")
    assert reports.count() == reports.select("sensor_id", "event", "silent_since").distinct().count()
    now = silence.silent_sensors_stream(spark, shuffled, store_path=str(tmp_path)).filter("returned_at is not null")
    assert now.join(reports.filter("event = 'returned'"), ["sensor_id", "silent_since"], "left_anti").isEmpty()


def test_summaries_stay_within_their_error(spark, sf, tmp_path):
    facts = read_table(spark, sf, "fact_production")
    first = rolling.add_summaries(spark, facts.filter("date_id < 20240301"), f"{tmp_path}/mine_days")
    known = {os.path.basename(f) for f in first.inputFiles()}
    got = rolling.rolling_operators(spark, sf, store_path=str(tmp_path)).toPandas()
    assert known < {os.path.basename(f) for f in spark.read.parquet(f"{tmp_path}/mine_days").inputFiles()}
    table = facts.selectExpr("mine_id", "to_date(cast(date_id as string), 'yyyyMMdd') day", "date_id", "operator_id", "tons_mined").toPandas()
    days = table["day"].map(lambda day: day.toordinal()).to_numpy()
    assert len(got) == len(table[["mine_id", "date_id"]].drop_duplicates())
    for row in got.sample(200, random_state=1).itertuples():
        day = days[(table["date_id"] == row.date_id).to_numpy()][0]
        window = table[(table["mine_id"] == row.mine_id) & (days <= day) & (days > day - 28)]
        exact = window["operator_id"].nunique()
        tons = np.sort(window["tons_mined"].astype(float).to_numpy())
        value = float(row.median_tons)
        low, high = np.searchsorted(tons, value), np.searchsorted(tons, value, "right")
        assert row.production_rows == len(window) and abs(row.operators - exact) <= max(1, 0.05 * exact)
        assert high > low and low - max(1, 0.02 * len(tons)) <= len(tons) / 2 <= high + max(1, 0.02 * len(tons))


def test_one_copy_serves_every_filter(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.1")
    facts = read_table(spark, root, "fact_production")
    total = facts.count()
    conditions = {"mine": "mine_id = 1", "date": "date_id between 20240201 and 20240229", "shift": "shift_id = 1"}
    conditions["all"] = " and ".join(conditions.values())
    for row in curve.production_any_filter(spark, root, store_path=str(tmp_path)).collect():
        n, tons = facts.filter(conditions[row["filter_name"]]).agg(F.count("*"), F.sum("tons_mined")).first()
        assert (row["matching_rows"], row["tons"]) == (n, tons)
        assert n / total <= row["read_share"] <= n / total + 0.25
    copy = spark.read.parquet(f"{tmp_path}/fact_production")
    assert copy.count() == total and copy.exceptAll(facts).isEmpty()


def distance(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_sheets_get_the_only_nearest_mine(spark, data_dir, scale, tmp_path):
    root = os.path.join(data_dir, scale)
    mines = {row["mine_id"]: row["mine_name"].strip().lower() for row in read_table(spark, root, "dim_mine").collect()}
    got = {row["sheet_id"]: (row["mine_id"], row["edits"]) for row in matching.match_lab_sheets(spark, root, store_path=str(tmp_path)).collect()}
    sheets = read_table(spark, root, "staging_lab_sheets").collect()
    assert len(got) == len(sheets)
    for sheet in sheets:
        near = sorted((distance(sheet["mine_name"].strip().lower(), name), i) for i, name in mines.items()) if sheet["mine_name"] is not None else []
        clear = near and near[0][0] <= 3 and near[0][0] < near[1][0]
        assert got[sheet["sheet_id"]] == ((near[0][1], near[0][0]) if clear else (None, None)), sheet
    assert spark.read.parquet(f"{tmp_path}/sheets_for_review").count() == sum(mine is None for mine, _ in got.values())


def test_short_names_are_found(spark):
    words = ["".join(letters) for n in range(4) for letters in itertools.product("ab", repeat=n)] + ["abcdef", "xyabcd"]
    typed = spark.createDataFrame([(word,) for word in words], "name string")
    known = spark.createDataFrame([(1, "a"), (2, "bbb"), (3, "abcde")], "id long, name string")
    got = {row["name"]: (row["id"], row["edits"]) for row in matching.nearest_names(typed, known, 2).collect()}
    for word in words:
        near = sorted((distance(word, name), i) for i, name in ((1, "a"), (2, "bbb"), (3, "abcde")))
        clear = near[0][0] <= 2 and near[0][0] < near[1][0]
        assert got.get(word) == ((near[0][1], near[0][0]) if clear else None), word


def plain_runs(values, shortest, penalty):
    n, best = len(values), None
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
            edges = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                spread = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                option = (round(spread + penalty * k, 6), k, cuts)
                best = option if best is None else min(best, option)
    return [0, *best[2]]


def test_runs_equal_a_search_of_all_divisions():
    pick = np.random.default_rng(3)
    for _ in range(150):
        n, shortest, penalty = int(pick.integers(4, 16)), int(pick.integers(2, 4)), float(pick.integers(1, 12))
        values = np.round(pick.normal(0, 2, n)) + (np.arange(n) > n // 2) * int(pick.integers(0, 6))
        assert reliability.best_runs(values, shortest, penalty) == plain_runs(values, shortest, penalty)


def test_planted_shifts_are_found(spark):
    checks = [(sensor, f"2024-01-{day:02d} 0{hour}:00:00", level + (day % 2) / 10 + hour) for day in range(1, 29) for hour in (1, 2)
              for sensor, level in ((1, 0 if day < 15 else 9), (2, 3))] + [(1, "2024-01-03 05:00:00", None), (3, "2024-01-03 05:00:00", 1.0)]
    table = spark.createDataFrame(checks, "sensor_id long, checked_at string, deviation_pct double")
    found = reliability.level_shifts(table).collect()
    assert [(row["sensor_id"], str(row["shifted_on"]), round(row["level_after"] - row["level_before"])) for row in found] == [(1, "2024-01-15", 9)]
