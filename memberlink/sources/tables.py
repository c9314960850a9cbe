"""Readers for tenant and person-index tables.

Each tenant database contributes rows tagged with ``source_id``. Tables are read
with their declared schemas (never inferred), and tenant scans select databases
by a name pattern on ``source_id``, which prunes whole folders of tables that are
partitioned by ``source_id``.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlink.schemas import TABLE_SCHEMAS

DEFAULT_SOURCE_PATTERN = r"%\_ODS"


def table_path(root: str, table: str) -> str:
    """Location of ``table`` under a folder of Parquet tables."""
    return os.path.join(root, f"{table}.parquet")


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table from a folder of Parquet tables with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(root, table))


def read_source_table(spark: SparkSession, root: str, table: str, source: str) -> DataFrame:
    """Rows of ``table`` stored by one source database, exactly as stored."""
    return read_table(spark, root, table).filter(F.col("source_id") == F.lit(source))


def select_sources(df: DataFrame, pattern: str = DEFAULT_SOURCE_PATTERN) -> DataFrame:
    """Keep rows whose ``source_id`` matches a case-sensitive SQL LIKE pattern."""
    return df.filter(F.col("source_id").like(pattern))


def scan_tenants(spark: SparkSession, root: str, table: str,
                 pattern: str = DEFAULT_SOURCE_PATTERN) -> DataFrame:
    """Stack ``table`` over every source whose name matches ``pattern``."""
    return select_sources(read_table(spark, root, table), pattern)


def read_jdbc_source(spark: SparkSession, url: str, table: str, source_id: str,
                     properties: Mapping[str, str] | None = None,
                     partition_column: str | None = None, lower_bound: int | None = None,
                     upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read one table of one tenant database over JDBC and tag it with its source.

    Large tables should name an integer ``partition_column`` with bounds so the
    read is split into parallel range queries. The result has the declared
    column order and types.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    df = reader.load().withColumn("source_id", F.lit(source_id))
    schema = TABLE_SCHEMAS[table]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: Mapping[str, str] | None = None) -> tuple[int, int] | None:
    """The smallest and largest key of a database table, found by the database; None for a table without any."""
    quoted = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(column)
    query = f"select min({quoted}) as low, max({quoted}) as high from {table}"
    low, high = spark.read.format("jdbc").options(**{**(properties or {}), "url": url, "query": query}).load().first()
    return None if low is None else (int(low), int(high))


def range_column(table: str) -> str:
    """The key whose ranges split a table: its own, else that of the rows it belongs to."""
    keys = [name for name in TABLE_SCHEMAS[table].fieldNames() if name.endswith("_sk")]
    return f"{table}_sk" if f"{table}_sk" in keys else keys[0]


def scan_jdbc_tenants(spark: SparkSession, sources: Mapping[str, str], table: str,
                      properties: Mapping[str, str] | None = None, ranges: int = 8) -> DataFrame:
    """Stack one table read over JDBC from each named source database, each in parallel ``ranges`` of its key."""
    column, stacked = range_column(table), spark.createDataFrame([], TABLE_SCHEMAS[table])
    for source_id, url in sorted(sources.items()):
        bounds = key_bounds(spark, url, table, column, properties)
        split = (column, *bounds, ranges) if bounds else ()
        stacked = stacked.unionByName(read_jdbc_source(spark, url, table, source_id, properties, *split))
    return stacked


#: Tables that onboarded databases bring as such; all others are lists of their members.
ONBOARDED_TABLES = ("provider", "claim_line", "candidate_pair")
#: Columns that tell when a row reached the extract, of the tables that have one.
ARRIVED_AT = {"member_archive": "archived_at", "claim": "loaded_at", "candidate_pair": "queued_at"}


class Tables:
    """Lazily read tables of one folder, with tenant tables limited to matching sources.

    With ``known_at``, rows that arrived later are left out, as a run at that time would not have seen them.
    """

    def __init__(self, spark: SparkSession, root: str, pattern: str = DEFAULT_SOURCE_PATTERN, known_at: dt.datetime | None = None):
        self.spark = spark
        self.root = root
        self.pattern = pattern
        self.known_at = known_at

    def _stored(self, table: str) -> DataFrame:
        return read_table(self.spark, self.root, table)

    def __getattr__(self, table: str) -> DataFrame:
        if table not in TABLE_SCHEMAS:
            raise AttributeError(table)
        df = self._stored(table)
        if "source_id" in df.columns:
            df = select_sources(df, self.pattern)
        if self.known_at and table in ARRIVED_AT:
            df = df.filter(F.col(ARRIVED_AT[table]) <= F.lit(str(self.known_at)).cast("timestamp"))
        return df.select(*TABLE_SCHEMAS[table].fieldNames())


class AllTables(Tables):
    """The tables of a folder, each stacked with its part in the databases onboarded last.

    Onboarded data come either as a table of their own, ``onboard_<table>``, or as lists in ``onboard_member``, which has a row
    for each member and source. Elements of a list take the source and the member from their row. Only the list in question
    is read.
    """

    def _stored(self, table: str) -> DataFrame:
        fields = TABLE_SCHEMAS[table].fields
        stored = super()._stored(table)
        if table in ONBOARDED_TABLES:
            onboarded = self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(self.root, f"onboard_{table}"))
        else:
            keys = ["source_id", "tenant_id", "member_sk"]
            onboarded = self.spark.read.parquet(table_path(self.root, "onboard_member")).select(*keys, F.explode(table).alias("row"))
            onboarded = onboarded.select(*(F.col(f.name if f.name in keys else f"row.{f.name}").cast(f.dataType).alias(f.name) for f in fields))
        return stored.unionByName(onboarded)


class PartlyWrittenTables(Tables):
    """The tables of a folder for one of several runs, which share the ``written`` ones.

    These hold every row that any of the runs needs, so that a large table is read once for all of them. Columns
    that no run reads may be missing and count as null.
    """

    def __init__(self, spark: SparkSession, root: str, written: Mapping[str, DataFrame], pattern: str = DEFAULT_SOURCE_PATTERN,
                 known_at: dt.datetime | None = None):
        super().__init__(spark, root, pattern, known_at)
        self.written = written

    def _stored(self, table: str) -> DataFrame:
        if table not in self.written:
            return super()._stored(table)
        df = self.written[table]
        return df.select(*(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS[table].fields))


class TenantDatabases(Tables):
    """Tenant tables read over JDBC from the databases themselves; the person index and its queue come from the folder.

    ``databases`` maps the names of sources to their JDBC addresses; those that do not match the pattern are not asked.
    """

    def __init__(self, spark: SparkSession, root: str, databases: Mapping[str, str], pattern: str = DEFAULT_SOURCE_PATTERN,
                 known_at: dt.datetime | None = None, properties: Mapping[str, str] | None = None, ranges: int = 8):
        super().__init__(spark, root, pattern, known_at)
        names = select_sources(spark.createDataFrame([(name,) for name in databases], "source_id string"), pattern)
        self.databases = {name: databases[name] for name, in names.collect()}
        self.properties = properties
        self.ranges = ranges

    def _stored(self, table: str) -> DataFrame:
        if "source_id" not in TABLE_SCHEMAS[table].fieldNames():
            return super()._stored(table)
        return scan_jdbc_tenants(self.spark, self.databases, table, self.properties, self.ranges)
