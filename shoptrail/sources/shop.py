"""The shop's source tables, each stored as a Parquet file or directory under one data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.sources.folders import Folder


@dataclass(frozen=True)
class Shop:
    """Typed readers for ``<folder>/<table>.parquet``."""

    spark: SparkSession
    folder: str

    def has(self, name: str) -> bool:
        """Return whether the named table exists in the data directory."""
        return Folder(self.spark, self.folder).has(f"{name}.parquet")

    def events(self) -> DataFrame:
        """Read typed staging events. There is no primary key; identical rows are separate events."""
        return self._read("shop_events", schemas.STAGING)

    def csv_lines(self) -> DataFrame:
        """Read the archived CSV exports, one row per line. Line 1 of each file is its header."""
        return self._read("csv_lines", schemas.CSV_LINES)

    def feed(self) -> DataFrame:
        """Read the recorded live feed. Rows with the same ``event_id`` are redeliveries."""
        return self._read("event_feed", schemas.FEED)

    def keyed_events(self) -> DataFrame:
        """Read events with foreign keys to the stored dimension tables."""
        return self._read("keyed_events", schemas.KEYED_EVENTS)

    def brands(self) -> DataFrame:
        """Read stored brands. IDs are unique, but a name may map to multiple IDs."""
        return self._read("stored_brands", schemas.BRANDS)

    def categories(self) -> DataFrame:
        """Read stored categories. A row with a null code represents events with no category code."""
        return self._read("stored_categories", schemas.CATEGORIES)

    def products(self, repeats: bool = False) -> DataFrame:
        """Read stored products, dropping duplicates from batch retries unless ``repeats`` is true."""
        return self._read("stored_products", schemas.PRODUCTS, repeats)

    def users(self, repeats: bool = False) -> DataFrame:
        """Read stored users, dropping duplicate rows unless ``repeats`` is true."""
        return self._read("stored_users", schemas.USERS, repeats)

    def sessions(self, repeats: bool = False) -> DataFrame:
        """Read stored sessions, dropping duplicate rows unless ``repeats`` is true."""
        return self._read("stored_sessions", schemas.SESSIONS, repeats)

    def _read(self, name: str, schema: StructType, repeats: bool = True) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
        return df if repeats else df.distinct()
