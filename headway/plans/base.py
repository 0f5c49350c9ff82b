"""Shared inputs of the position jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators.dedupe import dedupe_positions
from headway.operators.enrich import enrich_positions, with_service_delay
from headway.operators.positions import drop_in_transit, valid_positions
from headway.sources.tables import Tables


def positions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid vehicle positions with their message metadata."""
    return valid_positions(Tables(spark, folder).vehicle_messages)


def kept_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid positions after removing republished copies."""
    return dedupe_positions(positions(spark, folder))


def enriched(spark: SparkSession, folder: str, dedupe: bool = False) -> DataFrame:
    """Silver rows before projection, with helper columns and ``service_delay``.

    ``dedupe`` enriches only the first copy of each report.
    """
    t = Tables(spark, folder)
    pos = kept_positions(spark, folder) if dedupe else positions(spark, folder)
    rows = enrich_positions(drop_in_transit(pos), t.stop_times, t.stops, t.routes)
    return with_service_delay(rows)
