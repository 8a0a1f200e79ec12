"""Source-independent access to the raw input tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridtally import schemas
from gridtally.functions.clock import timestamp_ntz_lit
from gridtally.schemas import Table, to_ddl
from gridtally.sources.binding import rename_company
from gridtally.sources.csv_files import (
    SPREADSHEET_DIALECT,
    CsvDialect,
    csv_path,
    read_csv,
)
from gridtally.sources.filesystem import Folder


def parquet_path(folder: str, table: Table) -> str:
    """Return a source table's path in a data folder: a single file or a folder of files."""
    return f"{folder}/{table.name}.parquet"


def read_source_table(
    spark: SparkSession, table: Table, path: str, files: Sequence[str] = ()
) -> DataFrame:
    """Read a source Parquet table, or a subset of its files, keeping the source column names.

    The table may be partitioned. An explicit schema avoids reading footers for schema inference.
    """
    reader = spark.read.schema(to_ddl(table.delivered_columns))
    if files and not Folder(spark, path).is_file():
        df = reader.option("basePath", path).parquet(*files)
    else:
        df = reader.parquet(path)
    column_names = list(table.delivered_columns)
    return df if df.columns == column_names else df.select(column_names)


def _table(table: Table, description: str) -> property:
    return property(lambda feeds: feeds[table], doc=description)


class Feeds:
    """Raw tables with their declared schemas, loaded lazily on first access.

    ``load_table`` may read from any source, such as a catalog. Parquet and CSV are built in.
    """

    feeders = _table(schemas.FEEDERS, "The asset register, one row per feeder.")
    customers = _table(schemas.CUSTOMERS, "A sample of each feeder's customers.")
    events = _table(schemas.EVENTS, "Every delivery of every telemetry (SCADA) event.")
    reports = _table(schemas.REPORTS, "Every delivery of every outage (OMS) report.")
    energy = _table(schemas.ENERGY, "Monthly energy balance submissions.")
    billing = _table(schemas.BILLING, "Monthly billing and collection submissions.")
    meter = _table(schemas.METER, "Monthly meter reading submissions.")
    uploads = _table(schemas.UPLOADS, "CSV files uploaded by hand, one row per file.")
    rates = _table(schemas.RATES, "Planning assumptions, one row per company.")
    targets = _table(schemas.TARGETS, "Every delivery of the regulator's yearly terms.")

    def __init__(
        self, spark: SparkSession, load_table: Callable[[Table], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = load_table
        self._opened: dict[Table, DataFrame] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open_table(table)
        return self._opened[table]

    @property
    def monthly(self) -> dict[str, DataFrame]:
        """The three monthly feeds, keyed by name."""
        return {"energy": self.energy, "billing": self.billing, "meter": self.meter}

    @staticmethod
    def from_parquet(spark: SparkSession, folder: str) -> FeedFolder:
        """Load feeds from a folder containing one ``<table>.parquet`` per table."""
        return FeedFolder(spark, folder)

    @staticmethod
    def from_csv(
        spark: SparkSession, folder: str, dialect: CsvDialect = SPREADSHEET_DIALECT
    ) -> FeedFolder:
        """Load feeds from a CSV exchange folder."""
        return FeedFolder(spark, folder, dialect)

    def received_before(self, cutoff: datetime) -> Feeds:
        """Filter the feeds to rows received before ``cutoff``."""
        return self.narrowed(
            lambda table, df: df.filter(df["received_at"] < timestamp_ntz_lit(cutoff))
        )

    def narrowed(self, filter_fn: Callable[[Table, DataFrame], DataFrame]) -> Feeds:
        """Return a copy with ``filter_fn`` applied to the five feeds and master data unchanged."""
        return Feeds(
            self.spark,
            lambda table: (
                filter_fn(table, self[table]) if table in schemas.FEEDS else self[table]
            ),
        )


class FeedFolder(Feeds):
    """File-backed feeds, read as Parquet, or as CSV if a dialect is given."""

    def __init__(
        self, spark: SparkSession, folder: str, dialect: CsvDialect | None = None
    ) -> None:
        super().__init__(spark, self.read)
        self._folder = folder
        self._dialect = dialect

    def files(self, table: Table) -> DataFrame:
        """List a table's files (``path``, ``length``, ``modified``) without opening them."""
        files_df = self.spark.read.format("binaryFile").load(self._path(table))
        return files_df.selectExpr(
            "path", "length", "unix_micros(modificationTime) AS modified"
        )

    def read(self, table: Table, files: Sequence[str] = ()) -> DataFrame:
        """Read a table, optionally restricted to the given files."""
        path = self._path(table)
        if self._dialect is None:
            return rename_company(read_source_table(self.spark, table, path, files))
        optional_columns = schemas.DESCRIPTIVE_COLUMNS
        return read_csv(
            self.spark, table, list(files) or path, self._dialect, optional_columns
        )

    def _path(self, table: Table) -> str:
        return (parquet_path if self._dialect is None else csv_path)(
            self._folder, table
        )
