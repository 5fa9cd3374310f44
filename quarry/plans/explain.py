"""Which few combinations of attributes account for a change between two periods."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import store
from quarry.plans.common import dim, production
from quarry.session import fresh_dir
from quarry.sources.warehouse import date_key_between

ATTRIBUTES = ["mine_id", "shift_id", "type_code", "equipment_id", "operator_id"]
# Values that the search for the largest excess lists at most, to bound what reaches the driver and the plan.
LISTED = 1000


def _totals(cells: DataFrame, attributes: list[str], sets: list[tuple], growth: float, wanted: dict[str, Column] | None = None) -> DataFrame:
    """Tons of every combination of the attributes in each of ``sets``, its excess, and its reach.

    The reach is the most excess that any part of the combination's rows can
    have: what its cells above growth have together, or those below it. It is
    rounded up a little, as sums of floats are not exact. ``wanted`` leaves out
    combinations with other values.
    """
    kinds = {a: cells.schema[a].dataType.simpleString() for a in attributes}
    views = []
    for i, chosen in enumerate(sets):
        values = ", ".join(f"{a} as {a}" if a in chosen else f"cast(null as {kinds[a]}) as {a}" for a in attributes)
        views.append(f"if({' and '.join(f'{a}_wanted' for a in chosen)}, struct({i} as set, {values}), null)")
    cells = cells.withColumns({f"{a}_wanted": wanted[a] if wanted else F.lit(True) for a in attributes})
    after, usual = F.col("tons_after").cast("double"), growth * F.col("tons_before").cast("double")
    spare = 1e-9 * (F.abs(after) + F.abs(usual))
    rows = cells.select(F.expr(f"explode(array({', '.join(views)}))").alias("view"), "tons_before", "tons_after")
    sums = rows.filter(F.col("view").isNotNull()).groupBy("view").agg(
        F.sum("tons_before").alias("tons_before"), F.sum("tons_after").alias("tons_after"),
        F.greatest(*[F.sum(F.greatest(part, F.lit(0.0)) + spare) for part in (after - usual, usual - after)]).alias("reach"))
    return sums.select("view.*", "tons_before", "tons_after", F.abs(after - usual).alias("excess"), "reach")


def _wanted(cells: DataFrame, attributes: list[str], growth: float) -> dict[str, Column] | None:
    """For each attribute, which values can be part of the largest excess; None if too many can."""
    widest = _totals(cells, attributes, [(a,) for a in attributes], growth).orderBy(F.desc("reach")).limit(LISTED).collect()
    most = max((row["excess"] for row in widest), default=0.0)
    if len(widest) == LISTED and widest[-1]["reach"] >= most:
        return None
    values = {a: [row[a] for row in widest if row["set"] == i and row["reach"] >= most] for i, a in enumerate(attributes)}
    return {a: F.col(a).isin([v for v in some if v is not None]) | (F.col(a).isNull() & F.lit(None in some)) for a, some in values.items()}


def largest_excess(cells: DataFrame, attributes: list[str], most: int, growth: float) -> dict | None:
    """The combination of at most ``most`` attributes whose rows changed most beyond ``growth``.

    ``cells`` has the attributes, tons_before and tons_after. The single values
    are summed first: one whose rows can't have as much excess as another
    value has is in no combination that matters, so only few combinations have to be
    summed. Ties go to fewer attributes, then to earlier ones, then to lower values, null lowest.
    """
    sets = [chosen for n in range(1, most + 1) for chosen in combinations(attributes, n)]
    first = _totals(cells, attributes, sets, growth, _wanted(cells, attributes, growth)).orderBy(
        F.desc("excess"), "set", *[F.asc_nulls_first(a) for a in attributes]).head()
    return first and {"values": {a: first[a] for a in sets[first["set"]]}, "before": first["tons_before"], "after": first["tons_after"]}


def explain_tons_change(spark: SparkSession, root: str, before: tuple = ("2023-01-01", "2023-12-31"),
                        after: tuple = ("2024-01-01", "2024-12-31"), steps: int = 5, most: int = 3) -> DataFrame:
    """The change in tons between two periods, split among a few combinations and the rest.

    Each step takes the combination of mine, shift, machine type, machine and
    operator whose tons differ most from what the overall growth would make of
    them. Its rows are then used up, so the changes add up to the whole. Production is summed to one row
    for each combination of all attributes first; the steps read only these.
    """
    in_before, in_after = date_key_between(*before), date_key_between(*after)
    tons = lambda period: F.coalesce(F.sum(F.when(period, F.col("tons_mined"))), F.lit(0)).cast("decimal(28,2)")
    machines = dim(spark, root, "equipment", ["equipment_id", "type_code"])
    mined = production(spark, root, ["mine_id", "shift_id", "equipment_id", "operator_id", "date_id", "tons_mined"]).filter(in_before | in_after)
    cells = mined.groupBy("mine_id", "shift_id", "equipment_id", "operator_id").agg(
        tons(in_before).alias("tons_before"), tons(in_after).alias("tons_after")).join(machines, "equipment_id", "left")
    path = fresh_dir(spark, "explain_tons_change")
    store.overwrite(cells, path)
    left = store.read(spark, path)
    sums = lambda rows: rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)") for c in ("tons_before", "tons_after")]).head()
    whole = sums(left)
    growth = float(whole[1]) / float(whole[0]) if whole[0] else 0.0
    found = []
    for step in range(1, steps + 1):
        best = largest_excess(left, ATTRIBUTES, most, growth)
        if best is None:
            break
        name = ", ".join(f"{a}={'NULL' if value is None else value}" for a, value in best["values"].items())
        found.append((step, name, best["before"], best["after"]))
        taken = F.lit(True)
        for attribute, value in best["values"].items():
            taken &= F.col(attribute).eqNullSafe(F.lit(value))
        left = left.filter(~taken)
    found.append((0, "rest", *sums(left)))
    return spark.createDataFrame(found, "step int, combination string, tons_before decimal(28,2), tons_after decimal(28,2)").withColumn(
        "tons_change", (F.col("tons_after") - F.col("tons_before")).cast("decimal(28,2)"))
