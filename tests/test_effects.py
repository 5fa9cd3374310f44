"""Effects of operators and machines against a direct solution of their equations."""

from __future__ import annotations

import os

import numpy as np
import pytest

from quarry.plans import effects


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_effects_equal_a_direct_solution(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    rows = spark.read.parquet(f"{root}/fact_production.parquet").filter("operator_id IS NOT NULL AND operating_hours > 0").toPandas()
    rate = rows["tons_mined"].astype(float) / rows["operating_hours"].astype(float)
    names = [("operator", i) for i in sorted(set(rows["operator_id"]))] + [("machine", i) for i in sorted(set(rows["equipment_id"]))]
    place = {name: i for i, name in enumerate(names)}
    held = np.zeros((len(rows), len(names)))
    for kind, column in (("operator", "operator_id"), ("machine", "equipment_id")):
        held[np.arange(len(rows)), [place[kind, i] for i in rows[column]]] = 1
    expected = np.linalg.solve(held.T @ held + 10 * np.eye(len(names)), held.T @ (rate - rate.mean()).to_numpy())
    got = {(r.kind, r.id): r for r in effects.operator_machine_effects(spark, root).collect()}
    assert set(got) == set(names)
    assert [got[name].production_rows for name in names] == held.sum(0).astype(int).tolist()
    assert np.allclose([got[name].effect for name in names], expected, rtol=1e-5, atol=1e-9)


def test_no_production_gives_no_effects(spark, sf, tmp_path):
    spark.read.parquet(os.path.join(sf, "fact_production.parquet")).limit(0).write.parquet(str(tmp_path / "fact_production.parquet"))
    assert effects.operator_machine_effects(spark, str(tmp_path)).count() == 0
