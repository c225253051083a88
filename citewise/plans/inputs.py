"""Shared derived inputs of the jobs, built lazily from the tables under one path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citewise import tables as t
from citewise.operators import conform, court, history, overrides, roster


def exports(spark: SparkSession, path: str) -> DataFrame:
    return t.read_table(spark, path, t.TICKET_EXPORTS)


def tickets(spark: SparkSession, path: str) -> DataFrame:
    """Conformed export rows with their raw columns."""
    return conform.tickets(exports(spark, path))


def roster_table(spark: SparkSession, path: str) -> DataFrame:
    return t.read_table(spark, path, t.ROSTER)


def roster_dim(spark: SparkSession, path: str) -> DataFrame:
    return roster.load_roster(roster_table(spark, path))


def enriched(spark: SparkSession, path: str) -> DataFrame:
    return roster.enrich(tickets(spark, path), roster_dim(spark, path))


def overridden(spark: SparkSession, path: str) -> DataFrame:
    """Attributed tickets after static overrides."""
    return overrides.apply_static_overrides(enriched(spark, path), t.read_table(spark, path, t.STATIC_OVERRIDES))


def dated(spark: SparkSession, path: str) -> DataFrame:
    """Attributed tickets after static and then dated overrides."""
    return overrides.apply_dated_overrides(overridden(spark, path), t.read_table(spark, path, t.DATED_OVERRIDES))


def aggregates(spark: SparkSession, path: str) -> DataFrame:
    return history.load_monthly_aggregates(t.read_table(spark, path, t.MONTHLY_TOTALS))


def fact(spark: SparkSession, path: str) -> DataFrame:
    """The mixed-grain fact: ticket detail plus aggregate rows for months without detail."""
    return history.fill_missing_months(tickets(spark, path), aggregates(spark, path))


def court_cells(spark: SparkSession, path: str) -> DataFrame:
    return t.read_table(spark, path, t.COURT_REPORT_CELLS)


def court_rows(spark: SparkSession, path: str) -> DataFrame:
    return court.read_court_report(court_cells(spark, path))


def court_filled(spark: SparkSession, path: str) -> DataFrame:
    return roster.fill_from_roster(court_rows(spark, path), roster_dim(spark, path))
