"""Visit-log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbeam.plans import visits as plans
from reelbeam.sources.tables import read_visits


def visit_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.visit_counter(read_visits(spark, tables_dir))


def visit_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.visit_sequence(read_visits(spark, tables_dir))


def visit_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.visit_daily(read_visits(spark, tables_dir))


def visit_top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.visit_top_clients(read_visits(spark, tables_dir), 10)


def visit_unique_clients_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.unique_clients(read_visits(spark, tables_dir))


def replica_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.replica_load(read_visits(spark, tables_dir))


def replica_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.replica_hourly_load(read_visits(spark, tables_dir))


def visit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.visit_sessions(read_visits(spark, tables_dir))
