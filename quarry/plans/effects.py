"""What operators and machines each add to the hourly output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import store
from quarry.plans.common import production
from quarry.session import fresh_dir


SIDES = {"operator": "operator_id", "machine": "equipment_id"}


def _sums(pairs: DataFrame, **values: dict[str, Column]) -> DataFrame:
    """Sums over the pairs of each operator and of each machine; ``values`` says what to sum on which side."""
    one, other = (pairs.groupBy(F.lit(kind).alias("kind"), F.col(key).alias("id")).agg(
        *[F.sum(value[kind]).alias(name) for name, value in values.items()]) for kind, key in SIDES.items())
    return one.unionByName(other)


def shared_effects(spark: SparkSession, pairs: DataFrame, penalty: float, path: str, steps: int = 500) -> DataFrame:
    """The effects that explain ``pairs`` best while the sum of their squares, times ``penalty``, stays small.

    ``pairs`` has operator_id, equipment_id, ``n`` rows and ``off``, the sum of what
    is to be explained. The equations have one unknown for each operator and
    machine, and conjugate gradients solve them: a step sends every direction
    once over the pairs, and only sums reach the driver. Each step is a table
    under ``path``.
    """
    weight = F.col("n") + F.lit(float(penalty))
    left_over = F.sum(F.col("rest") * F.col("rest") / weight)
    start = _sums(pairs, n=dict.fromkeys(SIDES, F.col("n")), rest=dict.fromkeys(SIDES, F.col("off")))
    store.overwrite(start.select("*", F.lit(0.0).alias("effect"), (F.col("rest") / weight).alias("way")), f"{path}/0")
    state = store.read(spark, f"{path}/0")
    first = left = state.agg(left_over).head()[0] or 0.0
    for step in range(1, steps + 1):
        if left <= 1e-22 * first:
            return state
        met = pairs
        for kind, key in SIDES.items():
            met = met.join(state.filter(F.col("kind") == kind).select(F.col("id").alias(key), F.col("way").alias(kind)), key)
        pull = _sums(met, pull={"operator": F.col("n") * F.col("machine"), "machine": F.col("n") * F.col("operator")})
        store.overwrite(state.join(pull, ["kind", "id"]).withColumn("pull", F.col("pull") + weight * F.col("way")), f"{path}/{step}")
        state = store.read(spark, f"{path}/{step}")
        length = left / state.agg(F.sum(F.col("way") * F.col("pull"))).head()[0]
        state = state.select("kind", "id", "n", (F.col("rest") - length * F.col("pull")).alias("rest"),
                             (F.col("effect") + length * F.col("way")).alias("effect"), "way")
        before, left = left, state.agg(left_over).head()[0]
        state = state.withColumn("way", F.col("rest") / weight + left / before * F.col("way"))
    raise RuntimeError(f"the effects did not settle in {steps} steps")


def operator_machine_effects(spark: SparkSession, root: str, penalty: float = 10) -> DataFrame:
    """Tons per hour that each operator adds whatever the machine, and each machine whoever drives it.

    Production rows need an operator, a machine and operating hours. An effect
    says how far its rows lie above the mean rate after the other side's effects.
    ``penalty`` draws effects towards 0, as if each had so many more rows at the mean.
    """
    rows = production(spark, root, ["operator_id", "equipment_id", "tons_mined", "operating_hours"]).filter(
        "operator_id IS NOT NULL AND equipment_id IS NOT NULL AND tons_mined IS NOT NULL AND operating_hours > 0")
    rate = F.col("tons_mined").cast("double") / F.col("operating_hours").cast("double")
    path = fresh_dir(spark, "operator_machine_effects")
    store.overwrite(rows.groupBy("operator_id", "equipment_id").agg(F.count("*").alias("n"), F.sum(rate).alias("rates")), f"{path}/pairs")
    pairs = store.read(spark, f"{path}/pairs")
    mean = pairs.agg(F.try_divide(F.sum("rates"), F.sum("n"))).head()[0] or 0.0
    pairs = pairs.select("operator_id", "equipment_id", "n", (F.col("rates") - mean * F.col("n")).alias("off"))
    return shared_effects(spark, pairs, penalty, path).select("kind", "id", F.col("n").alias("production_rows"), "effect")
