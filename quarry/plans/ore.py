"""Ore-quality reports over lab samples: bands, percentiles, outliers, trends.

Percentiles are exact and computed from per-value counts (see
``operators.aggregates.exact_percentiles``), so a mine holding most of the
samples never has its rows gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import key_month
from quarry.functions.numeric import half_up
from quarry.operators import store
from quarry.operators.aggregates import exact_percentiles
from quarry.plans.common import dim, production, samples
from quarry.session import fresh_dir



def fe_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day: samples by Fe band and the percent at or above 60% Fe."""
    return (samples(spark, root, ["date_id", "fe_content"]).groupBy("date_id")
            .agg(F.count_if(F.col("fe_content") >= 65).alias("rich"), F.count_if((F.col("fe_content") >= 55) & (F.col("fe_content") < 65)).alias("medium"),
                 F.count_if(F.col("fe_content") < 55).alias("lean"), F.count(F.lit(1)).alias("total"),
                 half_up(F.count_if(F.col("fe_content") >= 60) * 100 / F.count(F.lit(1)), 2).alias("pct_60")))


FE_BAND_COUNTS_SQL = """
SELECT date_id, COUNT(*) FILTER (WHERE fe_content >= 65) AS rich,
  COUNT(*) FILTER (WHERE fe_content >= 55 AND fe_content < 65) AS medium,
  COUNT(*) FILTER (WHERE fe_content < 55) AS lean, COUNT(*) AS total,
  CAST(ROUND(CAST(COUNT(*) FILTER (WHERE fe_content >= 60) * 100.0 / COUNT(*) AS DECIMAL(38,8)), 2) AS DOUBLE)
    AS pct_60
FROM fact_ore_quality GROUP BY date_id
"""


def fe_rmse(spark: SparkSession, root: str, target: float = 60.0) -> DataFrame:
    """Root-mean-square deviation of Fe from the target over all samples."""
    d = F.col("fe_content") - F.lit(target).cast("decimal(18,2)")
    return (samples(spark, root, ["fe_content"])
            .agg(F.count(F.col("fe_content")).alias("samples"), half_up(F.sqrt(F.avg(d * d)), 3).alias("rmse"),
                 half_up(F.avg(F.col("fe_content")), 3).alias("mean_fe")))


FE_RMSE_SQL = """
SELECT COUNT(fe_content) AS samples,
  CAST(ROUND(CAST(SQRT(AVG((fe_content - 60) * (fe_content - 60))) AS DECIMAL(38,8)), 3) AS DOUBLE) AS rmse,
  CAST(ROUND(CAST(AVG(fe_content) AS DECIMAL(38,8)), 3) AS DOUBLE) AS mean_fe
FROM fact_ore_quality
"""


def fe_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per mine: exact interpolated quartiles and median of Fe."""
    return exact_percentiles(samples(spark, root, ["mine_id", "fe_content"]), ["mine_id"], "fe_content",
                             {"p25": 0.25, "p50": 0.5, "p75": 0.75})


FE_PERCENTILES_SQL = """
SELECT mine_id, COUNT(fe_content) AS n,
  quantile_cont(CAST(fe_content AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(fe_content AS DOUBLE), 0.5) AS p50,
  quantile_cont(CAST(fe_content AS DOUBLE), 0.75) AS p75
FROM fact_ore_quality WHERE fe_content IS NOT NULL GROUP BY mine_id
"""


def fe_pivot_months(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Mean Fe per mine with months 1-6 as columns, a row mean and a total row.

    Monthly means are rounded first; the row mean and the total row are
    unweighted means of those rounded means, kept in decimals until output.
    """
    months = list(range(1, 7))
    rows = (samples(spark, root, ["mine_id", "fe_content"], f"{year}-01-01", f"{year}-06-30")
            .withColumn("_m", (F.floor(F.col("date_id") / 100) % 100).cast("int")))
    monthly = rows.groupBy("mine_id", "_m").agg(F.round(F.avg("fe_content"), 2).alias("_v"))
    wide = (monthly.groupBy("mine_id").pivot("_m", months).agg(F.first("_v"))
            .select("mine_id", *[F.col(str(m)).alias(f"m{m}") for m in months]))
    cells = [F.col(f"m{m}") for m in months]
    total = sum((F.coalesce(c, F.lit(0)) for c in cells[1:]), F.coalesce(cells[0], F.lit(0)))
    count = sum((c.isNotNull().cast("int") for c in cells[1:]), cells[0].isNotNull().cast("int"))
    with_avg = wide.withColumn("row_avg", F.round(F.try_divide(total, count), 2))
    grand = with_avg.agg(*[F.round(F.avg(f"m{m}"), 2).alias(f"m{m}") for m in months],
                         F.round(F.avg("row_avg"), 2).alias("row_avg")) \
        .select(F.lit(None).cast("bigint").alias("mine_id"), *[f"m{m}" for m in months], "row_avg")
    out_cols = [F.col("mine_id")] + [F.col(c).cast("double").alias(c) for c in
                                     [f"m{m}" for m in months] + ["row_avg"]]
    return with_avg.select(*out_cols).unionByName(grand.select(*out_cols))


FE_PIVOT_MONTHS_SQL = """
WITH mo AS (SELECT mine_id, (date_id // 100) % 100 AS m, ROUND(CAST(AVG(fe_content) AS DECIMAL(38,8)), 2) AS v
            FROM fact_ore_quality WHERE date_id BETWEEN 20240101 AND 20240630 GROUP BY 1, 2),
w AS (SELECT mine_id, MAX(v) FILTER (WHERE m = 1) AS m1, MAX(v) FILTER (WHERE m = 2) AS m2,
             MAX(v) FILTER (WHERE m = 3) AS m3, MAX(v) FILTER (WHERE m = 4) AS m4,
             MAX(v) FILTER (WHERE m = 5) AS m5, MAX(v) FILTER (WHERE m = 6) AS m6,
             ROUND(CAST(AVG(v) AS DECIMAL(38,8)), 2) AS row_avg FROM mo GROUP BY mine_id)
SELECT mine_id, CAST(m1 AS DOUBLE) AS m1, CAST(m2 AS DOUBLE) AS m2, CAST(m3 AS DOUBLE) AS m3,
       CAST(m4 AS DOUBLE) AS m4, CAST(m5 AS DOUBLE) AS m5, CAST(m6 AS DOUBLE) AS m6,
       CAST(row_avg AS DOUBLE) AS row_avg FROM w
UNION ALL
SELECT NULL, CAST(ROUND(CAST(AVG(m1) AS DECIMAL(38,8)), 2) AS DOUBLE),
       CAST(ROUND(CAST(AVG(m2) AS DECIMAL(38,8)), 2) AS DOUBLE), CAST(ROUND(CAST(AVG(m3) AS DECIMAL(38,8)), 2) AS DOUBLE),
       CAST(ROUND(CAST(AVG(m4) AS DECIMAL(38,8)), 2) AS DOUBLE), CAST(ROUND(CAST(AVG(m5) AS DECIMAL(38,8)), 2) AS DOUBLE),
       CAST(ROUND(CAST(AVG(m6) AS DECIMAL(38,8)), 2) AS DOUBLE),
       CAST(ROUND(CAST(AVG(row_avg) AS DECIMAL(38,8)), 2) AS DOUBLE)
FROM w
"""


def fe_grade(fe) -> F.Column:
    """Ore grade: Fe >= 65 rich, >= 55 medium, >= 45 poor, otherwise (NULL
    too) off-balance."""
    return (F.when(fe >= 65, "rich").when(fe >= 55, "medium").when(fe >= 45, "poor").otherwise("off-balance"))


def quality_detail_grades(spark: SparkSession, root: str) -> DataFrame:
    """Samples of known mines with the mine name and an Fe grade label."""
    rows = samples(spark, root, ["quality_id", "date_id", "mine_id", "sample_number", "fe_content",
                                 "sio2_content", "moisture"])
    mines = dim(spark, root, "mine", ["mine_id", "mine_name"])
    return rows.join(mines, "mine_id").select(
        "quality_id", "date_id", "mine_id", "mine_name", "sample_number", "fe_content", "sio2_content",
        "moisture", fe_grade(F.col("fe_content")).alias("grade"))


QUALITY_DETAIL_GRADES_SQL = """
SELECT q.quality_id, q.date_id, q.mine_id, m.mine_name, q.sample_number, q.fe_content, q.sio2_content, q.moisture,
  CASE WHEN q.fe_content >= 65 THEN 'rich' WHEN q.fe_content >= 55 THEN 'medium'
       WHEN q.fe_content >= 45 THEN 'poor' ELSE 'off-balance' END AS grade
FROM fact_ore_quality q JOIN dim_mine m USING (mine_id)
"""


def iqr_fences(df: DataFrame, group: str, value: str, k: float = 1.5) -> DataFrame:
    """Per group: Q1, Q3 and the fences Q1 - k IQR and Q3 + k IQR."""
    q = exact_percentiles(df, [group], value, {"q1": 0.25, "q3": 0.75}, count_name="samples")
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("_low", F.col("q1") - iqr * k).withColumn("_high", F.col("q3") + iqr * k)


def fe_iqr_outliers(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Samples strictly outside their mine's interquartile fences, labelled."""
    rows = samples(spark, root, ["quality_id", "mine_id", "fe_content"])
    fences = iqr_fences(rows, "mine_id", "fe_content", k)
    fe = F.col("fe_content").cast("double")
    direction = F.when(fe < F.col("_low"), "low").when(fe > F.col("_high"), "high")
    return (rows.filter(F.col("fe_content").isNotNull()).join(fences, "mine_id")
            .select("quality_id", "mine_id", "fe_content", "q1", "q3", direction.alias("direction"))
            .filter(F.col("direction").isNotNull()))


FE_IQR_OUTLIERS_SQL = """
WITH f AS (SELECT mine_id, quantile_cont(CAST(fe_content AS DOUBLE), 0.25) AS q1,
                  quantile_cont(CAST(fe_content AS DOUBLE), 0.75) AS q3
           FROM fact_ore_quality WHERE fe_content IS NOT NULL GROUP BY mine_id)
SELECT * FROM (
  SELECT s.quality_id, s.mine_id, s.fe_content, f.q1, f.q3,
    CASE WHEN CAST(s.fe_content AS DOUBLE) < f.q1 - 1.5 * (f.q3 - f.q1) THEN 'low'
         WHEN CAST(s.fe_content AS DOUBLE) > f.q3 + 1.5 * (f.q3 - f.q1) THEN 'high' END AS direction
  FROM fact_ore_quality s JOIN f USING (mine_id) WHERE s.fe_content IS NOT NULL)
WHERE direction IS NOT NULL
"""


def fe_outlier_counts(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Low, high and total Fe outliers per mine with samples, zeros kept."""
    rows = samples(spark, root, ["mine_id", "fe_content"])
    fences = iqr_fences(rows, "mine_id", "fe_content", k).select("mine_id", "_low", "_high")
    fe = F.col("fe_content").cast("double")
    counts = (rows.join(fences, "mine_id", "left").groupBy("mine_id")
              .agg(F.count_if(fe < F.col("_low")).alias("low"), F.count_if(fe > F.col("_high")).alias("high"),
                   F.count(F.col("fe_content")).alias("samples")))
    return counts.select("mine_id", "low", "high", (F.col("low") + F.col("high")).alias("total"), "samples")


FE_OUTLIER_COUNTS_SQL = """
WITH f AS (SELECT mine_id, quantile_cont(CAST(fe_content AS DOUBLE), 0.25) AS q1,
                  quantile_cont(CAST(fe_content AS DOUBLE), 0.75) AS q3
           FROM fact_ore_quality WHERE fe_content IS NOT NULL GROUP BY mine_id),
c AS (SELECT s.mine_id,
        COUNT(*) FILTER (WHERE CAST(s.fe_content AS DOUBLE) < f.q1 - 1.5 * (f.q3 - f.q1)) AS low,
        COUNT(*) FILTER (WHERE CAST(s.fe_content AS DOUBLE) > f.q3 + 1.5 * (f.q3 - f.q1)) AS high,
        COUNT(s.fe_content) AS samples
      FROM fact_ore_quality s LEFT JOIN f USING (mine_id) GROUP BY s.mine_id)
SELECT mine_id, low, high, low + high AS total, samples FROM c
"""


def quality_trend(spark: SparkSession, root: str, year: int = 2024, mine_id: int | None = None) -> DataFrame:
    """Twelve monthly Fe rows: counts, rounded means, a count-weighted running
    mean of the rounded means and a trend against the last non-empty month.

    The month spine has 12 rows, so its windows are tiny.
    """
    rows = samples(spark, root, ["mine_id", "fe_content"], f"{year}-01-01", f"{year}-12-31")
    if mine_id is not None:
        rows = rows.filter(F.col("mine_id") == mine_id)
    monthly = (rows.filter(F.col("fe_content").isNotNull())
               .groupBy((F.floor(F.col("date_id") / 100) % 100).cast("int").alias("month"))
               .agg(F.count(F.lit(1)).alias("_n"), F.round(F.avg(F.col("fe_content")), 2).alias("_avg"),
                    F.min(F.col("fe_content")).alias("min_fe"), F.max(F.col("fe_content")).alias("max_fe")))
    spine = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    j = spine.join(monthly, "month", "left")
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    samples_n = F.coalesce(F.col("_n"), F.lit(0).cast("bigint"))
    weighted = F.sum(F.col("_avg") * F.col("_n")).over(upto)
    running_avg = F.coalesce(half_up(F.try_divide(weighted, F.sum("_n").over(upto)), 2), F.lit(0.0))
    prev = F.last("_avg", ignorenulls=True).over(before)
    trend = (F.when(prev.isNull(), "—").when(F.col("_avg").isNull(), "stable")
             .when(F.col("_avg") - prev > 0.5, "better").when(prev - F.col("_avg") > 0.5, "worse")
             .otherwise("stable"))
    return j.select("month", samples_n.alias("samples"), F.col("_avg").cast("double").alias("avg_fe"),
                    "min_fe", "max_fe", running_avg.alias("running_avg"), trend.alias("trend"))


QUALITY_TREND_SQL = """
WITH m AS (SELECT ((date_id // 100) % 100) AS month, COUNT(*) AS n,
                  ROUND(CAST(AVG(fe_content) AS DECIMAL(38,8)), 2) AS a,
                  MIN(fe_content) AS mn, MAX(fe_content) AS mx
           FROM fact_ore_quality WHERE fe_content IS NOT NULL AND date_id BETWEEN 20240101 AND 20241231
           GROUP BY 1),
s AS (SELECT CAST(g AS INTEGER) AS month FROM range(1, 13) t(g)),
j AS (SELECT s.month, m.n, m.a, m.mn, m.mx FROM s LEFT JOIN m USING (month)),
w AS (SELECT *, SUM(a * n) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS wsum,
             SUM(n) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS nsum,
             LAST_VALUE(a IGNORE NULLS) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM j)
SELECT month, COALESCE(n, 0) AS samples, CAST(a AS DOUBLE) AS avg_fe, mn AS min_fe, mx AS max_fe,
  COALESCE(CAST(ROUND(CAST(wsum / NULLIF(nsum, 0) AS DECIMAL(38,8)), 2) AS DOUBLE), 0.0) AS running_avg,
  CASE WHEN prev IS NULL THEN '—' WHEN a IS NULL THEN 'stable' WHEN a - prev > 0.5 THEN 'better'
       WHEN prev - a > 0.5 THEN 'worse' ELSE 'stable' END AS trend
FROM w
"""


def materialized_quality_summary(spark: SparkSession, root: str, summary_path: str | None = None) -> DataFrame:
    """Rebuild the stored monthly ore-quality summary per mine (full refresh)
    and return it as stored."""
    rows = samples(spark, root, ["mine_id", "date_id", "fe_content", "sio2_content", "moisture"])
    summary = (rows.groupBy("mine_id", key_month("date_id").alias("month"))
               .agg(F.count(F.lit(1)).alias("samples"), half_up(F.avg(F.col("fe_content")), 2).alias("avg_fe"),
                    F.min(F.col("fe_content")).alias("min_fe"), F.max(F.col("fe_content")).alias("max_fe"),
                    half_up(F.avg("sio2_content"), 2).alias("avg_sio2"),
                    half_up(F.avg("moisture"), 2).alias("avg_moisture"))
               .join(dim(spark, root, "mine", ["mine_id", "mine_name"]), "mine_id", "left")
               .select("mine_id", "mine_name", "month", "samples", "avg_fe", "min_fe", "max_fe", "avg_sio2",
                       "avg_moisture"))
    path = summary_path or fresh_dir(spark, "quality_summary")
    store.overwrite(summary, path)
    return store.read(spark, path)


MATERIALIZED_QUALITY_SUMMARY_SQL = """
SELECT q.mine_id, m.mine_name, printf('%04d-%02d', q.date_id // 10000, (q.date_id // 100) % 100) AS month,
  COUNT(*) AS samples, CAST(ROUND(CAST(AVG(q.fe_content) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_fe,
  MIN(q.fe_content) AS min_fe, MAX(q.fe_content) AS max_fe,
  CAST(ROUND(CAST(AVG(q.sio2_content) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_sio2,
  CAST(ROUND(CAST(AVG(q.moisture) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_moisture
FROM fact_ore_quality q LEFT JOIN dim_mine m USING (mine_id) GROUP BY 1, 2, 3
"""


def lab_day_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Lab sheets to print: the samples of each day numbered from the richest,
    with Fe rounded, SiO2 rounded up and Al2O3 rounded down."""
    rows = samples(spark, root, ["quality_id", "date_id", "time_id", "fe_content", "sio2_content", "al2o3_content"])
    line = F.row_number().over(Window.partitionBy("date_id").orderBy(F.desc_nulls_last("fe_content"), "quality_id"))
    number, clock = line.cast("string"), F.lpad(F.col("time_id").cast("string"), 4, "0")
    return rows.select(
        "quality_id", "date_id", F.lpad(number, F.greatest(F.length(number), F.lit(3)), F.lit("0")).alias("line_no"),
        F.concat(F.left(clock, F.lit(2)), F.lit(":"), F.right(clock, F.lit(2))).alias("taken_at"),
        F.round("fe_content", 1).cast("decimal(18,1)").alias("fe_rounded"),
        F.ceil("sio2_content").cast("bigint").alias("sio2_up"), F.floor("al2o3_content").cast("bigint").alias("al2o3_down"))


LAB_DAY_SHEETS_SQL = """
WITH n AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY date_id ORDER BY fe_content DESC NULLS LAST, quality_id) AS VARCHAR) AS line
           FROM fact_ore_quality)
SELECT quality_id, date_id, CASE WHEN length(line) < 3 THEN lpad(line, 3, '0') ELSE line END AS line_no,
       lpad(CAST(time_id // 100 AS VARCHAR), 2, '0') || ':' || lpad(CAST(time_id % 100 AS VARCHAR), 2, '0') AS taken_at,
       CAST(ROUND(fe_content, 1) AS DECIMAL(18,1)) AS fe_rounded, CAST(CEIL(sio2_content) AS BIGINT) AS sio2_up,
       CAST(FLOOR(al2o3_content) AS BIGINT) AS al2o3_down
FROM n
"""


def iron_content(spark: SparkSession, root: str) -> DataFrame:
    """Tons of iron in each mine's ore per month, every day at its latest lab grade.

    A production day without samples takes the grade of the mine's latest
    earlier day that has some. Samples without an Fe value from 0 to 100 don't
    count. Both facts are summed up per mine and day first, so the windows
    hold a mine's calendar days.
    """
    tons = production(spark, root, ["mine_id", "date_id", "tons_mined"]).groupBy("mine_id", "date_id").agg(
        F.sum("tons_mined").alias("tons"))
    grades = (samples(spark, root, ["mine_id", "date_id", "fe_content"]).filter("fe_content between 0 and 100")
              .groupBy("mine_id", "date_id")
              .agg((F.sum("fe_content").cast("double") / F.count("*")).alias("own_grade")))
    so_far = Window.partitionBy("mine_id").orderBy("date_id")
    days = (tons.join(grades, ["mine_id", "date_id"], "full")
            .withColumn("grade", F.last("own_grade", ignorenulls=True).over(so_far)).filter("tons is not null"))
    graded = F.col("grade").isNotNull()
    return days.groupBy("mine_id", key_month("date_id").alias("month")).agg(
        F.sum("tons").cast("decimal(28,2)").alias("tons"),
        F.sum(F.when(graded, F.col("tons")).otherwise(0)).cast("decimal(28,2)").alias("graded_tons"),
        F.coalesce(F.sum(F.col("tons").cast("double") * F.col("grade") / 100), F.lit(0.0)).alias("iron_tons"),
        F.count_if(graded & F.col("own_grade").isNull()).alias("borrowed_days"))


IRON_CONTENT_SQL = """
WITH t AS (SELECT mine_id, date_id, SUM(tons_mined) AS tons FROM fact_production GROUP BY 1, 2),
g AS (SELECT mine_id, date_id, AVG(CAST(fe_content AS DOUBLE)) AS grade FROM fact_ore_quality
      WHERE fe_content BETWEEN 0 AND 100 GROUP BY 1, 2)
SELECT t.mine_id, printf('%04d-%02d', t.date_id // 10000, t.date_id // 100 % 100) AS month, SUM(t.tons) AS tons,
       COALESCE(SUM(t.tons) FILTER (WHERE g.grade IS NOT NULL), 0) AS graded_tons,
       COALESCE(SUM(CAST(t.tons AS DOUBLE) * g.grade / 100), 0) AS iron_tons,
       COUNT(*) FILTER (WHERE g.date_id < t.date_id) AS borrowed_days
FROM t ASOF LEFT JOIN g ON t.mine_id = g.mine_id AND t.date_id >= g.date_id GROUP BY 1, 2
"""
