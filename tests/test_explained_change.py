"""The explained change against a search of all combinations."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from quarry.plans import explain
from quarry.sources.warehouse import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_steps_equal_a_search_of_all_combinations(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    types = {row["equipment_id"]: row["type_code"] for row in read_table(spark, root, "dim_equipment").collect()}
    rows = [({"mine_id": r["mine_id"], "shift_id": r["shift_id"], "type_code": types.get(r["equipment_id"]), "equipment_id": r["equipment_id"],
              "operator_id": r["operator_id"]}, r["date_id"] > 20240000, r["tons_mined"]) for r in read_table(spark, root, "fact_production").collect()]
    add = lambda some: [sum((tons for _, late, tons in some if late == side), 0) for side in (False, True)]
    whole = add(rows)
    growth, left, expected = float(whole[1]) / float(whole[0]), rows, []
    sets = [chosen for n in (1, 2, 3) for chosen in combinations(explain.ATTRIBUTES, n)]
    for step in range(1, 6):
        sums = defaultdict(lambda: [0, 0])
        for values, late, tons in left:
            for i, chosen in enumerate(sets):
                sums[i, tuple(values[a] for a in chosen)][late] += tons
        (i, picked), (before, after) = min(sums.items(), key=lambda item: (
            -abs(float(item[1][1]) - growth * float(item[1][0])), item[0][0], [(v is not None, v or 0) for v in item[0][1]]))
        expected.append((step, ", ".join(f"{a}={'NULL' if v is None else v}" for a, v in zip(sets[i], picked)), before, after))
        left = [row for row in left if tuple(row[0][a] for a in sets[i]) != picked]
    got = explain.explain_tons_change(spark, root).orderBy("step").collect()
    assert [tuple(row)[:4] for row in got[1:]] == expected
    assert sum(row["tons_change"] for row in got) == whole[1] - whole[0]
    assert got[0]["combination"] == "rest"


CELLS = "a int, b string, c int, tons_before decimal(28,2), tons_after decimal(28,2)"


def _search(rows, names, growth):
    sums = defaultdict(lambda: [0, 0])
    sets = [chosen for n in (1, 2) for chosen in combinations(range(len(names)), n)]
    for row in rows:
        for i, chosen in enumerate(sets):
            for side in (0, 1):
                sums[i, tuple(row[k] for k in chosen)][side] += row[len(names) + side]
    (i, values), (before, after) = min(sums.items(), key=lambda item: (
        -abs(float(item[1][1]) - growth * float(item[1][0])), item[0][0], [(v is not None, v or 0) for v in item[0][1]]))
    return {"values": dict(zip([names[k] for k in sets[i]], values)), "before": before, "after": after}


@pytest.mark.parametrize("listed", [1000, 3])
def test_largest_excess_with_nulls_ties_repeats_and_corrections(spark, monkeypatch, listed):
    """Also if more values can matter than may be listed."""
    monkeypatch.setattr(explain, "LISTED", listed)
    for seed, growth in enumerate((1.0, 0.0, 1.3)):
        rnd = random.Random(seed)
        rows = [(rnd.choice([None, 1, 2, 3]), rnd.choice([None, "x", "y"]), rnd.choice([None, *range(1, 9)]),
                 Decimal(rnd.randint(-2, 9)), Decimal(rnd.randint(-2, 9))) for _ in range(60)]
        rows += rows[:5]
        assert explain.largest_excess(spark.createDataFrame(rows, CELLS), ["a", "b", "c"], 2, growth) == _search(rows, ["a", "b", "c"], growth)
    same = [(a, "x", a, Decimal(5), Decimal(5)) for a in (2, 1)]
    assert explain.largest_excess(spark.createDataFrame(same, CELLS), ["a", "b", "c"], 2, 1.0)["values"] == {"a": 1}
    assert explain.largest_excess(spark.createDataFrame([], CELLS), ["a", "b", "c"], 2, 1.0) is None


def test_only_combinations_that_can_matter_are_summed(spark, monkeypatch):
    summed = []
    totals = explain._totals
    monkeypatch.setattr(explain, "_totals", lambda *args: summed.append(totals(*args)) or summed[-1])
    cells = spark.range(1000).selectExpr("int(id % 2) a", "string(id % 5) b", "int(id) c", "cast(10 as decimal(28,2)) tons_before",
                                         "cast(if(id % 2 = 0, 11, 10) as decimal(28,2)) tons_after")
    assert explain.largest_excess(cells, ["a", "b", "c"], 2, 1.0)["values"] == {"a": 0}
    assert summed[-1].count() == 1
