"""Named extract sources and the staging of their tables.

An :class:`ExtractSource` is a folder holding one file (or folder of part files) per
extract, in Parquet or CSV, all columns text.  Staging writes each extract as a Parquet
snapshot with blank text turned into NULL, and counts its rows in the same pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart.functions.parsing import blank_to_null
from starmart.schemas import EXTRACT_COLUMNS, text_schema
from starmart.sources.csv_reader import ExtractError, observed_csv

# File names of the marketplace extracts, by extract.
MARKETPLACE_FILES = {
    "customers": "shoppers",
    "orders": "purchases",
    "order_items": "order_lines",
    "payments": "payments",
    "products": "products",
    "sellers": "sellers",
    "category_translation": "category_translation",
    "customer_delta": "address_changes",
    "order_updates": "purchase_updates",
}


@dataclass
class ExtractSource:
    """Where one night's extracts live."""

    folder: str
    fmt: str = "parquet"
    files: dict[str, str] = field(default_factory=lambda: dict(MARKETPLACE_FILES))
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def path(self, extract: str) -> str:
        base = self.files.get(extract, extract)
        return f"{self.folder.rstrip('/')}/{base}.{self.fmt}"


def _parquet_extract(spark: SparkSession, path: str, extract: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        raise ExtractError(f"extract {extract} is missing: {path}")
    try:
        df = spark.read.schema(text_schema(extract)).parquet(path)
        df.schema  # resolve now so that a missing file fails here
        return df
    except AnalysisException as exc:
        raise ExtractError(f"extract {extract} is missing or unreadable at {path}") from exc


def read_extract(spark: SparkSession, source: ExtractSource, extract: str) -> tuple[DataFrame, Observation | None]:
    """Text rows of one extract, blank values as NULL, and an optional observation.

    For CSV the observation counts rows and malformed records while the rows are first
    consumed; check it with :func:`check_observation` after that action.
    """
    names = [n for n, _ in EXTRACT_COLUMNS[extract]]
    if extract in source.overrides:
        df, obs = source.overrides[extract].select(*names), None
    elif source.fmt == "csv":
        df, obs = observed_csv(spark, source.path(extract), extract)
    else:
        df, obs = _parquet_extract(spark, source.path(extract), extract), None
    return df.select(*[blank_to_null(F.col(n)).alias(n) for n in names]), obs


def check_observation(obs: Observation | None, extract: str, path: str) -> None:
    if obs is None:
        return
    metrics = obs.get
    if (metrics.get("bad") or 0) > 0:
        raise ExtractError(f"malformed record in extract {extract} at {path}")
