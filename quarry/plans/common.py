"""Table readers with the column lists the jobs need, so scans stay narrow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.warehouse import date_key_between, read_table


def production(spark: SparkSession, root: str, columns: list[str], start=None, end=None) -> DataFrame:
    cols = list(dict.fromkeys(columns + (["date_id"] if start else [])))
    df = read_table(spark, root, "fact_production", cols)
    return df.filter(date_key_between(start, end)) if start else df


def downtime(spark: SparkSession, root: str, columns: list[str], start=None, end=None) -> DataFrame:
    cols = list(dict.fromkeys(columns + (["date_id"] if start else [])))
    df = read_table(spark, root, "fact_equipment_downtime", cols)
    return df.filter(date_key_between(start, end)) if start else df


def samples(spark: SparkSession, root: str, columns: list[str], start=None, end=None) -> DataFrame:
    cols = list(dict.fromkeys(columns + (["date_id"] if start else [])))
    df = read_table(spark, root, "fact_ore_quality", cols)
    return df.filter(date_key_between(start, end)) if start else df


def telemetry(spark: SparkSession, root: str, columns: list[str], start=None, end=None) -> DataFrame:
    cols = list(dict.fromkeys(columns + (["date_id"] if start else [])))
    df = read_table(spark, root, "fact_equipment_telemetry", cols)
    return df.filter(date_key_between(start, end)) if start else df


def dim(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, f"dim_{name}", columns)
