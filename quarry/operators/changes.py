"""Table changes as functions from old table states to new ones.

Parquet files are immutable, so an UPDATE, DELETE, MERGE or upsert returns
the next state of the table (and the changed rows where a report needs
them); writing that state is a separate step. Every operator here is a join
or a filter plus a projection -- no row is changed on the driver.

New ids are ``max(id) + offset``: either a source key that is already
unique (no window at all), or a row number over the inserted rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators import store
from quarry.session import fresh_dir


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def update_where(target: DataFrame, predicate: Column, sets: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Set columns where ``predicate`` is true. Returns (new state, changed rows)."""
    hit = F.coalesce(predicate, F.lit(False))
    cols = [F.when(hit, sets[c]).otherwise(F.col(c)).alias(c) if c in sets else F.col(c) for c in target.columns]
    return target.select(*cols), target.filter(hit).select(
        *[sets[c].alias(c) if c in sets else F.col(c) for c in target.columns])


def unique_source(source: DataFrame, keys) -> DataFrame:
    """Fail the job if a key occurs twice in the source of a merge: a row
    cannot be updated from two source rows.

    The check is a grouped count joined back, a partial aggregate, so a
    repeated key is counted map-side instead of being sorted in one task.
    """
    k = _keys(keys)
    counts = source.groupBy(*k).agg(F.count(F.lit(1)).alias("_dups"))
    checked = source.join(counts, k, "left")
    # A filter condition is evaluated for every row, so the error cannot be
    # pruned away the way an unused column would be.
    ok = F.when(F.col("_dups") > 1, F.raise_error(F.lit("duplicate key in merge source"))).otherwise(F.lit(True))
    return checked.filter(ok).select(*source.columns)


def update_from(target: DataFrame, source: DataFrame, key: str, column: str, new_column: str,
                id_col: str) -> tuple[DataFrame, DataFrame]:
    """UPDATE ... FROM: take non-NULL new values of ``column`` from ``source``
    by ``key``. Returns (new state, log of (id, old, new) for rows whose value
    actually changed). The logged old value is the target's previous one."""
    src = unique_source(source.select(key, F.col(new_column).alias("_new")), key)
    j = target.join(src, key, "left")
    new_value = F.coalesce(F.col("_new"), F.col(column))
    state = j.select(*[new_value.alias(c) if c == column else F.col(c) for c in target.columns])
    changed = j.filter(F.col("_new").isNotNull() & ~F.col(column).eqNullSafe(F.col("_new")))
    log = changed.select(id_col, F.col(column).alias("old_status"), F.col("_new").alias("new_status"))
    return state, log


def consecutive_ids(rows: DataFrame, order: Sequence[str], id_col: str, offset: DataFrame) -> DataFrame:
    """Number ``rows`` offset+1, offset+2, ... in ``order`` without moving
    them into one task.

    Rows are range-partitioned on ``order`` and written once with the number
    of their partition: ranges are sampled, so a second evaluation could cut
    them elsewhere. From that copy they are numbered within their partition
    and shifted by the row counts of all earlier ones. Only the per-partition
    counts (one row per partition) meet in one place.
    ``offset`` is a one-row frame with the starting value in ``_offset``.
    """
    path = fresh_dir(rows.sparkSession, "consecutive_ids")
    store.overwrite(rows.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()), path)
    ranged = store.read(rows.sparkSession, path)
    numbered = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_before"))
    return (numbered.join(F.broadcast(starts), "_pid").crossJoin(F.broadcast(offset))
            .withColumn(id_col, (F.col("_offset") + F.col("_before") + F.col("_rn")).cast("bigint"))
            .drop("_pid", "_rn", "_before", "_offset"))


def _with_new_ids(rows: DataFrame, target: DataFrame, id_col: str, order: Sequence[str]) -> DataFrame:
    """Number inserted rows max(id)+1, +2, ... in ``order``."""
    top = target.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_offset"))
    return consecutive_ids(rows, order, id_col, top)


def merge_dimension(target: DataFrame, source: DataFrame, key: str, update_cols: Sequence[str],
                    id_col: str) -> DataFrame:
    """MERGE on ``key``: matching targets take ``update_cols`` from the
    source, unmatched source rows are inserted with fresh consecutive ids in
    key order, target-only rows are kept unchanged."""
    src = unique_source(source, key)
    marked_src = src.select(key, *[F.col(c).alias(f"_s_{c}") for c in update_cols], F.lit(True).alias("_in_s"))
    j = target.withColumn("_in_t", F.lit(True)).join(marked_src, key, "full_outer")
    matched_or_target = j.filter(F.col("_in_t").isNotNull()).select(
        *[F.when(F.col("_in_s").isNotNull(), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) if c in update_cols
          else F.col(c) for c in target.columns])
    new_rows = j.filter(F.col("_in_t").isNull()).select(
        key, *[F.col(f"_s_{c}").alias(c) for c in update_cols])
    inserted = _with_new_ids(new_rows, target, id_col, [key])
    return matched_or_target.unionByName(inserted, allowMissingColumns=True).select(*target.columns)


def upsert(target: DataFrame, source: DataFrame, keys, update_cols: Sequence[str], id_col: str) -> DataFrame:
    """INSERT ... ON CONFLICT (keys) DO UPDATE SET update_cols.

    A conflicting target row keeps its id and every other column and takes
    ``update_cols`` from the source, NULL included (chosen by match marker,
    not by coalesce). New keys are inserted with ids max+1, ... in key order.
    """
    k = _keys(keys)
    src = unique_source(source, k)
    marked = src.select(*k, *[F.col(c).alias(f"_s_{c}") for c in src.columns if c not in k],
                        F.lit(True).alias("_in_s"))
    j = target.withColumn("_in_t", F.lit(True)).join(marked, k, "full_outer")
    kept = j.filter(F.col("_in_t").isNotNull()).select(
        *[F.when(F.col("_in_s").isNotNull(), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) if c in update_cols
          else F.col(c) for c in target.columns])
    new_cols = [c for c in src.columns if c not in k and c != id_col]
    new_rows = j.filter(F.col("_in_t").isNull()).select(*k, *[F.col(f"_s_{c}").alias(c) for c in new_cols])
    inserted = _with_new_ids(new_rows, target, id_col, k)
    return kept.unionByName(inserted, allowMissingColumns=True).select(*target.columns)


def apply_increments(totals: DataFrame, deltas: DataFrame, keys, value: str, status_col: str,
                     done_status: str) -> DataFrame:
    """Add summed deltas to keyed totals and mark touched keys.

    Repeated keys accumulate, unknown keys are ignored, and a NULL delta
    makes the total NULL (sum with NULL propagation). Deltas are summed per
    key first, a partial aggregate, so a hot key is combined map-side.
    """
    k = _keys(keys)
    per_key = deltas.groupBy(*k).agg(
        F.sum(value).alias("_add"), F.count_if(F.col(value).isNull()).alias("_nulls"))
    j = totals.join(per_key, k, "left")
    touched = F.col("_add").isNotNull() | (F.col("_nulls") > 0)
    new_total = (F.when(F.col("_nulls") > 0, F.lit(None))
                 .when(F.col("_add").isNotNull(), F.col(value) + F.col("_add")).otherwise(F.col(value)))
    return j.select(*[new_total.cast("decimal(28,2)").alias(c) if c == value
                      else (F.when(touched, F.lit(done_status)).otherwise(F.col(c)).alias(c) if c == status_col
                            else F.col(c)) for c in totals.columns])


def update_if_version(target: DataFrame, requests: DataFrame, key: str, order: str, version_col: str,
                      sets: dict[str, str], expected_col: str) -> tuple[DataFrame, DataFrame]:
    """Optimistic updates: a request applies when its expected version equals
    the stored one, setting ``sets`` and version + 1; at most the first
    matching request (in ``order``) per key applies.

    Returns (new state, one outcome row per request: OK, stale, not_found).
    """
    t = target.select(key, F.col(version_col).alias("_stored"))
    r = requests.join(t, key, "left")
    match = F.col(expected_col) == F.col("_stored")
    w = Window.partitionBy(key).orderBy(F.when(match, 0).otherwise(1), order)
    ranked = r.withColumn("_first", F.row_number().over(w) == 1)
    applies = F.coalesce(match & F.col("_first"), F.lit(False))
    outcome = (F.when(F.col("_stored").isNull(), "not_found").when(applies, "OK").otherwise("stale"))
    version_after = F.when(applies, F.col("_stored") + 1).otherwise(F.col("_stored"))
    outcomes = ranked.select(key, order, outcome.alias("outcome"), version_after.cast("int").alias("version"))
    winners = ranked.filter(applies).select(key, F.lit(True).alias("_applied"),
                                             *[F.col(src).alias(f"_n_{dst}") for dst, src in sets.items()])
    j = target.join(winners, key, "left")
    hit = F.coalesce(F.col("_applied"), F.lit(False))
    state = j.select(*[F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) if c in sets
                         else (F.when(hit, F.col(c) + 1).otherwise(F.col(c)).alias(c) if c == version_col
                               else F.col(c)) for c in target.columns])
    return state, outcomes


def transfer(balances: DataFrame, moves: DataFrame, key: str, balance: str, src: str, dst: str,
             amount: str) -> DataFrame:
    """Apply a batch of moves between keyed balances all-or-nothing.

    Each move becomes a debit and a credit leg, legs are summed per key and
    applied; if any resulting balance is negative the whole batch is
    refused and every balance stays. The gate is a one-row aggregate, so no
    balance is decided on the driver. Output: key, balance after, applied.
    """
    legs = (moves.select(F.col(src).alias(key), (-F.col(amount)).alias("_d"))
            .unionByName(moves.select(F.col(dst).alias(key), F.col(amount).alias("_d"))))
    net = legs.groupBy(key).agg(F.sum("_d").alias("_net"))
    after = balances.join(net, key, "left").withColumn(
        "_after", F.col(balance) + F.coalesce(F.col("_net"), F.lit(0)))
    gate = after.agg(F.coalesce(F.bool_and(F.col("_after") >= 0), F.lit(True)).alias("applied"))
    return (after.crossJoin(F.broadcast(gate))
            .select(key, F.when(F.col("applied"), F.col("_after")).otherwise(F.col(balance))
                    .cast("decimal(28,2)").alias(balance), "applied"))


def update_if_exists(target: DataFrame, other: DataFrame, key: str, predicate: Column,
                     sets: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """UPDATE ... WHERE predicate AND EXISTS (a matching row in ``other``).

    ``other``'s keys are reduced to distinct values before the join, so a
    key with many matching rows costs one row. Returns (new state, the
    changed rows with their new values).
    """
    keys = other.select(key).distinct().withColumn("_exists", F.lit(True))
    marked = target.join(keys, key, "left")
    hit = F.coalesce(F.col("_exists"), F.lit(False)) & F.coalesce(predicate, F.lit(False))
    state = marked.select(*[F.when(hit, sets[c]).otherwise(F.col(c)).alias(c) if c in sets else F.col(c)
                            for c in target.columns])
    changed = marked.filter(hit).select(*[sets[c].alias(c) if c in sets else F.col(c) for c in target.columns])
    return state, changed


def conform(df: DataFrame, schema, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Shape rows to a declared schema (a StructType or DDL string): columns
    present are cast to the declared type, missing ones take their default
    expression (a constant, the clock, the user, ...) or NULL. An explicit
    NULL in a present column stays NULL."""
    from pyspark.sql.types import StructType

    declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    defaults = defaults or {}
    cols = []
    for field in declared.fields:
        if field.name in df.columns:
            expr = F.col(field.name)
        elif field.name in defaults:
            expr = defaults[field.name]
        else:
            expr = F.lit(None)
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)
