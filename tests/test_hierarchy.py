"""The location walk ends even when repeated keys put a cycle below a root."""

from __future__ import annotations

from quarry.plans import equipment


def test_walk_ends_on_a_cycle_reachable_through_a_repeated_key(spark, tmp_path):
    # Made-up locations: node 2 is listed twice, once under the root and once
    # under its own child 3, so 2 -> 3 -> 2 is a cycle reachable from root 1.
    rows = [(1, None, "root"), (2, 1, "level"), (2, 3, "level again"), (3, 2, "block")]
    spark.createDataFrame(rows, "location_id bigint, parent_location_id bigint, location_name string").write.parquet(
        str(tmp_path / "dim_location.parquet"))
    got = sorted((r.location_id, r.depth, r.path) for r in equipment.location_hierarchy(spark, str(tmp_path)).collect())
    assert got == [(1, 1, "root"), (2, 2, "root → level"), (3, 3, "root → level → block")]
