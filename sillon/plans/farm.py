"""The shared lazy plan of one farm dataset.

``Farm`` builds each derived table once per instance (as a lazy DataFrame):
current cycles, plots and quotes, cleaned weather, enriched cycles. Report
functions take these frames, so every report over the same ``Farm`` shares one
plan prefix instead of re-deriving it.

The enrichment job saves cleaned weather and enriched cycles under a key made
from the input folder, its files (name, length, modification time) and the
settings. A ``Farm`` with the same key reads them instead of computing the
enrichment again; other inputs or settings have another key.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.config import AGRONOMY, Agronomy
from sillon.functions.calendar import parse_iso_date
from sillon.operators import cleaning, enrich
from sillon.session import local_path, workspace
from sillon.sources import payloads
from sillon.sources.schemas import RAW_TABLES, WEATHER_MEASURES
from sillon.sources.storage import Versions, WorkTables, fingerprint
from sillon.sources.tables import FarmTables, table_path

# Part of every key; raise it when a change of the code changes saved results.
SAVED_FORMAT = 4


def _digest(*parts) -> str:
    return hashlib.sha1(repr(parts).encode()).hexdigest()[:16]


def farm_folder(spark: SparkSession, root: str, *parts: str) -> str:
    """Workspace folder of what jobs write for the tables under ``root``."""
    root = local_path(root)
    return workspace(spark, "farms", _digest(root if "://" in root else os.path.abspath(root)), *parts)


def inputs_key(spark: SparkSession, root: str, tables: Iterable[str], *settings) -> str:
    """Changes with the folder, any file of the named tables, and the settings."""
    files = [fingerprint(spark, table_path(spark, root, name)) for name in sorted(tables)]
    return _digest(SAVED_FORMAT, farm_folder(spark, root), files, settings)


class Farm:
    """Derived tables of the raw tables under ``root``.

    With ``merged``, payload days are upserted into the daily weather first.
    Without ``reuse``, everything is computed from the raw tables.
    """

    def __init__(self, spark: SparkSession, root: str, cfg: Agronomy = AGRONOMY, reuse: bool = True,
                 merged: bool = False):
        self.spark = spark
        self.root = root
        self.cfg = cfg
        self.reuse = reuse
        self.merged = merged
        self.tables = FarmTables(spark, root)

    @cached_property
    def key(self) -> str:
        return inputs_key(self.spark, self.root, RAW_TABLES, self.cfg, self.merged)

    @property
    def enrichment_folder(self) -> str:
        """Where the enrichment job saves its tables for these inputs and settings."""
        return farm_folder(self.spark, self.root, "enriched", self.key)

    def _saved(self, name: str) -> DataFrame | None:
        path = Versions(self.spark, self.enrichment_folder).current() if self.reuse else None
        return None if path is None else self.spark.read.parquet(f"{path}/{name}")

    @cached_property
    def max_window_days(self) -> int | None:
        """Longest sowing-to-harvest span over all raw cycle rows (a bound for range lookups)."""
        c = self.tables.crop_cycles
        span = F.datediff(parse_iso_date(F.col("harvest_date")), parse_iso_date(F.col("sow_date"))) + 1
        return c.agg(F.max(span)).first()[0]

    @cached_property
    def latest_plots(self) -> DataFrame:
        return cleaning.latest_plots(self.tables.plots)

    @cached_property
    def latest_cycles(self) -> DataFrame:
        return cleaning.latest_cycles(self.tables.crop_cycles)

    @cached_property
    def latest_quotes(self) -> DataFrame:
        return cleaning.latest_market_quotes(self.tables.market_quotes)

    @cached_property
    def merged_weather(self) -> DataFrame:
        """Daily history with payload days upserted, newest delivery winning."""
        updates, _ = payloads.ingest(self.tables.weather_payloads)
        return cleaning.merged_weather(cleaning.dedup_weather(self.tables.weather_daily), updates)

    @cached_property
    def weather_dedup(self) -> DataFrame:
        if self.merged:
            return self.merged_weather.select("station_id", "date", *WEATHER_MEASURES,
                                              F.col("updated_at").alias("loaded_at"))
        return cleaning.dedup_weather(self.tables.weather_daily)

    @cached_property
    def weather_clean(self) -> DataFrame:
        saved = self._saved("clean_weather")
        return cleaning.clean_weather(self.weather_dedup, self.cfg) if saved is None else saved

    @cached_property
    def crop_prices(self) -> DataFrame:
        return enrich.yearly_crop_price(self.latest_quotes)

    @cached_property
    def enriched(self) -> DataFrame:
        saved = self._saved("cycles")
        if saved is not None:
            return saved.select(*enrich.ENRICHED_COLUMNS)
        return enrich.enrich_cycles(self.latest_cycles, self.latest_plots, self.weather_clean,
                                    self.crop_prices, self.cfg)

    def kept(self, *columns: str) -> DataFrame:
        """These columns of the enriched cycles for several passes: written once, unless they lie in a table already."""
        rows = self.enriched.select(*columns)
        # Merged weather is only ever enriched into a published table.
        if self.merged or self._saved("cycles") is not None:
            return rows
        return WorkTables(self.spark, "enriched").save(rows, "cycles")
