"""Readers for the raw farm tables.

Tables live in one folder as ``<name>.parquet`` (or CSV/JSON written by other
producers). Whatever the format, columns are bound to the declared schema by
name and cast to the declared type; a declared column that is absent becomes
NULL, and undeclared columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from sillon.sources.schemas import RAW_TABLES
from sillon.sources.storage import exists


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, cast to their declared types."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if present[field.name] != field.dataType:
                c = c.try_cast(field.dataType) if _needs_try(present[field.name]) else c.cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _needs_try(source: T.DataType) -> bool:
    # Text from CSV may hold anything; a failed cast must give NULL, not abort the job.
    return isinstance(source, T.StringType)


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Where a table lies under ``root``: Parquet before CSV before JSON."""
    paths = [f"{root.rstrip('/')}/{name}.{ext}" for ext in ("parquet", "csv", "json")]
    return next((p for p in paths if exists(spark, p)), paths[0])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headed CSV bound by header name: every column read as text, then cast by name."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return conform(raw, schema)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw farm table from ``root`` with its declared schema."""
    schema = RAW_TABLES[name]
    path = table_path(spark, root, name)
    if path.endswith(".csv"):
        return read_csv(spark, path, schema)
    if path.endswith(".json"):
        return conform(spark.read.json(path), schema)
    return conform(spark.read.parquet(path), schema)


def read_table(spark: SparkSession, name: str, where: str | None = None,
               args: dict | None = None) -> DataFrame:
    """A catalog table or view, optionally filtered by a condition with named parameters.

    ``where`` is a SQL condition using ``:name`` markers bound from ``args``
    (values are passed as parameters, never pasted into the text).
    """
    if where is None:
        return spark.table(name)
    return spark.sql(f"SELECT * FROM IDENTIFIER(:_table) WHERE {where}", args={"_table": name, **(args or {})})


def read_with_fallback(readers, source_col: str = "source") -> DataFrame:
    """Try ``(label, thunk)`` readers in order; return the first that resolves, tagged.

    A reader fails when its table or file is missing (an ``AnalysisException``);
    the next one is then tried. Raises the last error when none resolves.
    """
    last: Exception | None = None
    for label, thunk in readers:
        try:
            df = thunk()
            df.schema  # resolve now so a missing source fails here
            return df.withColumn(source_col, F.lit(label))
        except AnalysisException as exc:
            last = exc
    raise last if last else ValueError("no reader given")


class FarmTables:
    """Lazy access to the raw tables of one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.root, name)
        return self._cache[name]

    @property
    def stations(self) -> DataFrame:
        return self.raw("stations")

    @property
    def plots(self) -> DataFrame:
        return self.raw("plots")

    @property
    def weather_daily(self) -> DataFrame:
        return self.raw("weather_daily")

    @property
    def weather_payloads(self) -> DataFrame:
        return self.raw("weather_payloads")

    @property
    def crop_cycles(self) -> DataFrame:
        return self.raw("crop_cycles")

    @property
    def market_quotes(self) -> DataFrame:
        return self.raw("market_quotes")

    @property
    def scenarios(self) -> DataFrame:
        return self.raw("scenarios")
