"""Machine and sensor descriptive reports, and the location hierarchy with its tons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import whole_years
from quarry.functions.text import digits_to_long, split_part, type_label
from quarry.plans.common import dim, production
from quarry.sources.warehouse import as_date

AS_OF = "2025-01-01"


def inventory_decode(spark: SparkSession, root: str) -> DataFrame:
    """Split each inventory number ``INV-<code>-<serial>`` into its type code
    and integer serial, and decode the code to a label."""
    inv = F.col("inventory_number")
    return (dim(spark, root, "equipment", ["equipment_id", "inventory_number"])
            .select("equipment_id", split_part(inv, "-", 2).alias("code"),
                    digits_to_long(split_part(inv, "-", 3)).alias("serial"))
            .withColumn("label", type_label("code")))


INVENTORY_DECODE_SQL = """
SELECT equipment_id, split_part(inventory_number, '-', 2) AS code,
  CASE WHEN regexp_full_match(split_part(inventory_number, '-', 3), '[0-9]{1,18}')
       THEN CAST(split_part(inventory_number, '-', 3) AS BIGINT) END AS serial,
  CASE split_part(inventory_number, '-', 2) WHEN 'CRT' THEN 'mine car' WHEN 'LHD' THEN 'loader'
       WHEN 'SKP' THEN 'skip hoist' WHEN 'TRK' THEN 'truck' ELSE 'unknown' END AS label
FROM dim_equipment
"""


def _yes_no(c) -> F.Column:
    return F.when(c, "yes").when(~c, "no").otherwise("unknown")


def equipment_card(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """One descriptive line per machine: decoded type and serial, name, maker
    and model, mine name, commissioning date, age, status and flags.

    Missing parts are left out of the line rather than blanking it.
    """
    day = F.lit(as_date(as_of))
    machines = dim(spark, root, "equipment", ["equipment_id", "mine_id", "equipment_name", "inventory_number",
                                              "manufacturer", "model", "commissioning_date", "status",
                                              "has_video_recorder", "has_navigation"])
    mines = dim(spark, root, "mine", ["mine_id", "mine_name"])
    j = machines.join(mines, "mine_id", "left")
    inv = F.col("inventory_number")
    card = F.concat_ws(
        "",
        type_label(split_part(inv, "-", 2)), F.lit(" "), F.col("equipment_name"),
        F.concat(F.lit(" ("), F.concat_ws(" ", "manufacturer", "model"), F.lit(")")),
        F.concat(F.lit(", serial "), digits_to_long(split_part(inv, "-", 3)).cast("string")),
        F.concat(F.lit(", mine "), F.trim(F.col("mine_name"))),
        F.concat(F.lit(", in service since "), F.date_format("commissioning_date", "dd.MM.yyyy")),
        F.concat(F.lit(", age "), whole_years("commissioning_date", day).cast("string"), F.lit(" y")),
        F.concat(F.lit(", status "), F.col("status")),
        F.lit(", video "), _yes_no(F.col("has_video_recorder")),
        F.lit(", navigation "), _yes_no(F.col("has_navigation")))
    return j.select("equipment_id", card.alias("card"))


def calibration_due(spark: SparkSession, root: str, as_of: str = AS_OF, every_days: int = 180,
                    warn_days: int = 150) -> DataFrame:
    """Days since each sensor's calibration, next due date and urgency, most
    urgent first."""
    day = F.lit(as_date(as_of))
    since = F.datediff(day, F.col("calibration_date"))
    return (dim(spark, root, "sensor", ["sensor_id", "calibration_date"])
            .filter(F.col("calibration_date").isNotNull())
            .select("sensor_id", "calibration_date", since.alias("days_since"),
                    F.date_add("calibration_date", every_days).alias("next_due"),
                    F.when(since > every_days, "overdue").when(since > warn_days, "soon").otherwise("ok")
                    .alias("state"))
            .orderBy(F.col("days_since").desc(), "sensor_id"))


CALIBRATION_DUE_SQL = """
SELECT sensor_id, calibration_date, CAST(DATE '2025-01-01' - calibration_date AS INTEGER) AS days_since,
  CAST(calibration_date + INTERVAL 180 DAY AS DATE) AS next_due,
  CASE WHEN DATE '2025-01-01' - calibration_date > 180 THEN 'overdue'
       WHEN DATE '2025-01-01' - calibration_date > 150 THEN 'soon' ELSE 'ok' END AS state
FROM dim_sensor WHERE calibration_date IS NOT NULL
"""


def age_band(age) -> F.Column:
    """<2 new, 2-5 working, 6-10 needs attention, above 10 replace, NULL unknown."""
    return (F.when(age.isNull(), "unknown").when(age < 2, "new").when(age <= 5, "working")
            .when(age <= 10, "needs attention").otherwise("replace"))


def equipment_age_bands(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Whole years since commissioning, the age band and the band's size."""
    machines = dim(spark, root, "equipment", ["equipment_id", "commissioning_date"])
    aged = machines.select("equipment_id", whole_years("commissioning_date", F.lit(as_date(as_of))).alias("age")) \
        .withColumn("band", age_band(F.col("age")))
    counts = aged.groupBy("band").agg(F.count(F.lit(1)).alias("band_count"))
    return aged.join(F.broadcast(counts), "band").select("equipment_id", "age", "band", "band_count")


EQUIPMENT_AGE_BANDS_SQL = """
WITH a AS (SELECT equipment_id,
             CAST(date_part('year', DATE '2025-01-01') - date_part('year', commissioning_date)
               - CASE WHEN strftime(commissioning_date, '%m%d') > '0101' THEN 1 ELSE 0 END AS INTEGER) AS age
           FROM dim_equipment),
b AS (SELECT *, CASE WHEN age IS NULL THEN 'unknown' WHEN age < 2 THEN 'new' WHEN age <= 5 THEN 'working'
                     WHEN age <= 10 THEN 'needs attention' ELSE 'replace' END AS band FROM a)
SELECT equipment_id, age, band, COUNT(*) OVER (PARTITION BY band) AS band_count FROM b
"""


def location_walk(spark: SparkSession, root: str) -> DataFrame:
    """Walk the location forest down from its roots: depth from 1, the path of
    names joined with ' → ' and the ids on it (``visited``). Nodes unreachable
    from a root (cycles, missing parents) never enter the walk.

    A recursive CTE; each level is one distributed join, and the walk stops
    when a level adds no rows. Each path carries the ids it has visited and
    never re-enters one, so even a cycle below a root ends the walk instead
    of recursing forever; no depth limit is needed.
    """
    locations = dim(spark, root, "location", ["location_id", "parent_location_id", "location_name"])
    spark.conf.set("spark.sql.cteRecursionLevelLimit", "-1")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    return spark.sql(
        """
        WITH RECURSIVE walk(location_id, parent_location_id, depth, path, visited) AS (
          SELECT location_id, parent_location_id, 1, location_name, array(location_id)
          FROM {loc} WHERE parent_location_id IS NULL
          UNION ALL
          SELECT c.location_id, c.parent_location_id, w.depth + 1, w.path || ' → ' || c.location_name,
                 array_append(w.visited, c.location_id)
          FROM {loc} c JOIN walk w ON c.parent_location_id = w.location_id
          WHERE NOT array_contains(w.visited, c.location_id)
        )
        SELECT location_id, parent_location_id, CAST(depth AS INT) AS depth, path, visited FROM walk
        """, loc=locations)


def location_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Depth and path of names of every location that can be reached from a root."""
    return location_walk(spark, root).drop("visited")


LOCATION_HIERARCHY_SQL = """
WITH RECURSIVE walk(location_id, parent_location_id, depth, path) AS (
  SELECT location_id, parent_location_id, 1, location_name FROM dim_location WHERE parent_location_id IS NULL
  UNION ALL
  SELECT c.location_id, c.parent_location_id, w.depth + 1, w.path || ' → ' || c.location_name
  FROM dim_location c JOIN walk w ON c.parent_location_id = w.location_id)
SELECT location_id, parent_location_id, CAST(depth AS INTEGER) AS depth, path FROM walk
"""


def location_tree_tons(spark: SparkSession, root: str) -> DataFrame:
    """Tons mined at every place of the location tree, alone and with all below it.

    Production is summed up per place and machine before it is handed to the
    places above, so a machine that worked at several of them counts once.
    """
    tons = production(spark, root, ["location_id", "equipment_id", "tons_mined"]).filter(
        "location_id is not null").groupBy("location_id", "equipment_id").agg(F.sum("tons_mined").alias("tons"))
    places = location_walk(spark, root).select("location_id", "depth", "visited")
    counted = places.join(tons, "location_id", "left").withColumn("place", F.explode("visited"))
    own = F.col("place") == F.col("location_id")
    per_machine = counted.groupBy("place", "equipment_id").agg(
        F.max(F.when(own, F.col("depth"))).alias("depth"), F.sum(F.when(own, F.col("tons"))).alias("own"),
        F.sum("tons").alias("total"))

    def tons_of(column):
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,2)")

    # A place has rows of its own even without production, so its depth is always known.
    return per_machine.groupBy(F.col("place").alias("location_id")).agg(
        F.max("depth").alias("depth"), tons_of("own").alias("own_tons"), tons_of("total").alias("total_tons"),
        F.count("equipment_id").alias("machines"))


LOCATION_TREE_TONS_SQL = """
WITH RECURSIVE walk(location_id, depth) AS (
  SELECT location_id, 1 FROM dim_location WHERE parent_location_id IS NULL
  UNION ALL SELECT c.location_id, w.depth + 1 FROM dim_location c JOIN walk w ON c.parent_location_id = w.location_id),
below(top, location_id) AS (
  SELECT location_id, location_id FROM walk
  UNION ALL SELECT b.top, c.location_id FROM dim_location c JOIN below b ON c.parent_location_id = b.location_id)
SELECT w.location_id, CAST(w.depth AS INTEGER) AS depth,
       COALESCE(SUM(p.tons_mined) FILTER (WHERE b.location_id = w.location_id), 0) AS own_tons,
       COALESCE(SUM(p.tons_mined), 0) AS total_tons, COUNT(DISTINCT p.equipment_id) AS machines
FROM walk w JOIN below b ON b.top = w.location_id LEFT JOIN fact_production p ON p.location_id = b.location_id
GROUP BY w.location_id, w.depth
"""
