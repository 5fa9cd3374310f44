"""Jobs whose result SQL cannot state exactly (approximate sketches, a pivot
whose columns follow the data, text cards, profiles), checked against
brute-force computations over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pandas as pd
import pytest

from quarry.plans import downtime, equipment, kpi, production, telemetry
from tests.compare import duck

SCALES = ["sf0.01", "odd"]


def _half_up(x, dp):
    q = decimal.Decimal(1).scaleb(-dp)
    return float(decimal.Decimal(x).quantize(q, rounding=decimal.ROUND_HALF_UP))


@pytest.mark.parametrize("scale", SCALES)
def test_pivot_over_top_reasons_equals_brute_force(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    con = duck(root)
    per = con.execute("""SELECT d.equipment_id, r.reason_code, SUM(d.duration_min) AS m
                         FROM fact_equipment_downtime d JOIN dim_downtime_reason r ON d.reason_id = r.reason_id
                         GROUP BY 1, 2""").df()
    totals = per.groupby("reason_code")["m"].sum().dropna()
    top = sorted(totals.index, key=lambda c: (-totals[c], c))[:5]
    cells = per[per.reason_code.isin(top)]
    expected = {}
    for eq, grp in cells.groupby("equipment_id"):
        row = {c: 0.0 for c in top}
        for _, r in grp.iterrows():
            if r.m is not None and not pd.isna(r.m):
                row[r.reason_code] = _half_up(decimal.Decimal(str(r.m)) / 60, 1)
        expected[eq] = (row, round(sum(row.values()), 1))
    got = downtime.downtime_pivot_top_reasons(spark, root)
    assert got.columns == ["equipment_id", *top, "total_hours"]
    rows = got.collect()
    assert {r.equipment_id for r in rows} == set(expected)
    for r in rows:
        cells_expected, total = expected[r.equipment_id]
        assert all(math.isclose(r[c], cells_expected[c], abs_tol=1e-9) for c in top)
        assert math.isclose(r.total_hours, total, abs_tol=1e-6)


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_distinct_operators_within_five_percent(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    exact = {(m, mo): n for m, mo, n in duck(root).execute(
        """SELECT mine_id, printf('%04d-%02d', date_id // 10000, date_id // 100 % 100), COUNT(DISTINCT operator_id)
           FROM fact_production GROUP BY 1, 2""").fetchall()}
    got = {(r.mine_id, r.month): r.operators for r in production.approx_distinct_operators(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_quantiles_within_one_percent_of_rank(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    values = duck(root).execute(
        """SELECT s.sensor_type, t.sensor_value FROM fact_equipment_telemetry t
           JOIN dim_sensor s ON t.sensor_id = s.sensor_id WHERE t.sensor_value IS NOT NULL""").df()
    by_type = {k: sorted(float(v) for v in g.sensor_value) for k, g in values.groupby("sensor_type")}
    rows = telemetry.approx_sensor_quantiles(spark, root).collect()
    assert {r.sensor_type for r in rows} == set(by_type)
    for r in rows:
        vals = by_type[r.sensor_type]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, float(r.p50)), (0.95, float(r.p95))):
            below = sum(1 for x in vals if x < v)
            upto = sum(1 for x in vals if x <= v)
            assert upto > 0 and below <= q * n + 0.01 * n and upto >= q * n - 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_equipment_card_describes_every_machine(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    machines = duck(root).execute(
        """SELECT e.equipment_id, e.equipment_name, e.inventory_number, trim(m.mine_name), e.status
           FROM dim_equipment e LEFT JOIN dim_mine m ON e.mine_id = m.mine_id""").fetchall()
    cards = {r.equipment_id: r.card for r in equipment.equipment_card(spark, root).collect()}
    assert set(cards) == {m[0] for m in machines}
    labels = {"CRT": "mine car", "LHD": "loader", "SKP": "skip hoist", "TRK": "truck"}
    for eid, name, inv, mine, status in machines:
        card = cards[eid]
        assert card.startswith(labels.get(inv.split("-")[1] if inv.count("-") >= 2 else "", "unknown") + " " + name)
        if mine:
            assert f", mine {mine}" in card
        if status:
            assert f", status {status}" in card
        serial = inv.split("-")[2] if inv.count("-") >= 2 else ""
        if serial.isdigit():
            assert f", serial {int(serial)}" in card


@pytest.mark.parametrize("scale", SCALES)
def test_column_profile_matches_pandas(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    pdf = pd.read_parquet(os.path.join(root, "fact_production.parquet"))
    order = pdf["production_id"].astype(float)
    rows = {r.column_name: r for r in kpi.profile_columns(spark, root).collect()}
    assert set(rows) == set(pdf.columns)
    for c in pdf.columns:
        r = rows[c]
        assert math.isclose(r.null_fraction, pdf[c].isna().mean(), abs_tol=1e-12)
        exact = pdf[c].nunique(dropna=True)
        assert abs(r.distinct_values - exact) <= max(1, 0.06 * exact)
        col = pdf[c]
        if isinstance(col.dropna().iloc[0] if col.notna().any() else None, (dt.date, dt.datetime, pd.Timestamp)):
            continue
        if pd.api.types.is_numeric_dtype(col) or isinstance(col.dropna().iloc[0], decimal.Decimal):
            both = pd.DataFrame({"v": col.astype(float), "o": order}).dropna()
            corr = both["v"].rank().corr(both["o"].rank())
            if r.order_correlation is None:
                assert corr is None or math.isnan(corr)
            else:
                assert math.isclose(r.order_correlation, corr, abs_tol=0.01)


def test_repeated_readings_are_combined_before_the_shuffle(spark):
    readings = spark.range(1000).selectExpr(
        "id telemetry_id", "if(id < 900, 1, id) sensor_id", "if(id < 900, null, 5) time_id", "string(id) flag")
    latest = telemetry.dedup_latest(readings.union(readings), ["sensor_id", "time_id"], "telemetry_id")
    assert latest.columns == readings.columns
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, readings.filter("telemetry_id >= 899").collect()))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan and "Window" not in plan
