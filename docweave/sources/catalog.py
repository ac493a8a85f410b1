"""Declared-schema access to the catalogue tables.

A :class:`Catalog` maps table names to storage paths (one Parquet file or folder per
table by default) and always reads with the declared schema, so a changed source type
fails loudly instead of being inferred into something else.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType

from docweave.schemas import CATALOG_TABLES, TABLES
from docweave.sources.state import ts_literal


#: Keys by which jobs look up rows of the link tables.
LINK_KEYS = (("persons_filmworks", "person_id"), ("persons_filmworks", "filmwork_id"),
             ("genres_filmworks", "genre_id"), ("genres_filmworks", "filmwork_id"))


def keyed_path(base: str, name: str, column: str) -> str:
    """Where a copy of a link table lies that is divided by one of its keys."""
    return f"{base}/{name}.by_{column}"


def _bucket(column: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(buckets)).alias("bucket")


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with a type that does not fit."""


def _fits(stored: DataType, declared: DataType) -> bool:
    if stored == declared:
        return True
    # Integer ids widen safely to bigint, and a zoned timestamp converts to the declared
    # zone-less one (read in the session time zone, UTC); nothing else is converted.
    if declared.typeName() == "long" and stored.typeName() in ("integer", "short", "byte"):
        return True
    return declared.typeName() == "timestamp_ntz" and stored.typeName() == "timestamp"


def check_schema(stored: StructType, declared: StructType, table: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is stored with a fitting type."""
    by_name = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in by_name:
            raise SchemaMismatch(f"{table}: missing column {field.name}")
        if not _fits(by_name[field.name], field.dataType):
            raise SchemaMismatch(
                f"{table}: column {field.name} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def read_declared(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                  validate: bool = False, table: str = "") -> DataFrame:
    """Read ``path`` with ``schema``; with ``validate`` first compare the stored file schema.

    Validation reads only the file footers, not the data.
    """
    if not validate:
        return spark.read.format(fmt).schema(schema).load(path)
    stored = spark.read.format(fmt).load(path).schema
    check_schema(stored, schema, table or path)
    by_name = {f.name: f.dataType for f in stored.fields}
    # Read each declared column with its stored type, then cast to the declared one.
    read_as = StructType([StructField(f.name, by_name[f.name], f.nullable) for f in schema.fields])
    df = spark.read.format(fmt).schema(read_as).load(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Catalog:
    """Named tables under one base folder, or at explicit paths, read with declared schemas.

    ``readers`` maps a table name to a function returning its DataFrame, for tables
    that live elsewhere, for example ``lambda: read_jdbc(spark, url, "content.filmwork",
    FILMWORK, "id_bucket", 0, 63)``; their columns are cast to the declared schema.

    ``key_buckets`` says that the base folder was landed with that many buckets a key (see
    :func:`land_sources`), so that looking up a few keys in a link table reads few of its files.
    """

    def __init__(self, spark: SparkSession, base: str | None = None,
                 paths: Mapping[str, str] | None = None, fmt: str = "parquet",
                 validate: bool = False,
                 readers: Mapping[str, Callable[[], DataFrame]] | None = None,
                 key_buckets: int | None = None):
        self.spark = spark
        self.base = base.rstrip("/") if base else None
        self.paths = dict(paths or {})
        self.fmt = fmt
        self.validate = validate
        self.readers = dict(readers or {})
        self.key_buckets = key_buckets

    @classmethod
    def of(cls, spark: SparkSession, base: str | Catalog) -> Catalog:
        """``base`` itself if it is a catalog already, else the tables of that folder."""
        return base if isinstance(base, cls) else cls(spark, base)

    def replacing(self, **tables: DataFrame) -> Catalog:
        """This catalogue with the given frames in place of its own tables."""
        readers = {name: lambda df=df: df for name, df in tables.items()}
        return Catalog(self.spark, self.base, self.paths, self.fmt, self.validate,
                       {**self.readers, **readers}, self.key_buckets)

    def path(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name]
        if self.base is None:
            raise KeyError(f"no path for table {name}")
        return f"{self.base}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        if name in self.readers:
            df = self.readers[name]()
            check_schema(df.schema, TABLES[name], name)
            return df.select(*[F.col(f.name).cast(f.dataType) for f in TABLES[name].fields])
        return read_declared(self.spark, self.path(name), TABLES[name], self.fmt,
                             self.validate, name)

    def changed(self, name: str, offset: dt.datetime) -> DataFrame:
        """``(id, updated_at)`` of rows changed at or after ``offset``; NULL stamps never match."""
        return self.table(name).where(F.col("updated_at") >= ts_literal(offset)).select("id", "updated_at")

    def having(self, name: str, column: str, ids: DataFrame) -> DataFrame:
        """The rows of a table whose ``column`` is among the one column of ``ids``, each as often as stored."""
        rows, ids = self.table(name), ids.toDF(column)
        if self.key_buckets and (name, column) in LINK_KEYS and name not in self.readers:
            # At most one number a bucket is gathered; as literals, they prune the folders to read.
            hit = [r[0] for r in ids.select(_bucket(column, self.key_buckets)).distinct().collect()]
            stored = StructType([*TABLES[name].fields, StructField("bucket", LongType())])
            rows = (self.spark.read.schema(stored).parquet(keyed_path(self.base, name, column))
                    .where(F.col("bucket").isin(hit)).drop("bucket"))
        return rows.join(ids, column, "left_semi")

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)


def land_sources(catalog: Catalog, snapshot_dir: str | None = None,
                 tables=CATALOG_TABLES, key_buckets: int | None = None) -> DataFrame:
    """Land the catalogue tables unchanged and report ``(table, rows, columns)``.

    Each table is read with its declared schema after its stored schema is checked.
    With ``snapshot_dir`` every table is first written there as one consistent copy,
    and the counts are taken from that copy, so later change detection and watermarks
    can be derived from the same landed rows: ``snapshot_dir`` is a folder that every job
    takes as its base. With ``key_buckets``, a copy of each link table is written for each of its
    keys, divided into so many folders by a hash of the key.
    """
    spark = catalog.spark
    parts = []
    for name in tables:
        df = (catalog.table(name) if name in catalog.readers
              else read_declared(spark, catalog.path(name), TABLES[name], catalog.fmt, True, name))
        if snapshot_dir:
            target = f"{snapshot_dir.rstrip('/')}/{name}.parquet"
            df.write.mode("errorifexists").parquet(target)
            df = spark.read.schema(TABLES[name]).parquet(target)
            for column in [key for table, key in LINK_KEYS if table == name and key_buckets]:
                # Rebalanced: a bucket is few files, and one that holds a frequent key is split.
                (df.withColumn("bucket", _bucket(column, key_buckets)).hint("rebalance", "bucket")
                 .write.partitionBy("bucket").parquet(keyed_path(snapshot_dir.rstrip("/"), name, column)))
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table"), "rows",
                             F.lit(len(TABLES[name].fields)).alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_jdbc(spark: SparkSession, url: str, table: str, schema: StructType,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int = 8, fetch_size: int = 10_000,
              properties: Mapping[str, str] | None = None,
              predicates: list[str] | None = None) -> DataFrame:
    """Read a relational table over JDBC in parallel ranges, keeping the declared schema.

    Ranges run over a numeric or date ``partition_column``, or else are given as
    ``predicates``, one task each: see :func:`range_predicates` for text keys and
    :func:`key_predicates` for looking up a small set of keys.

    Filters applied afterwards (for example the change watermark) are pushed into the
    database query by Spark's JDBC source.
    """
    if predicates:
        custom = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        df = spark.read.jdbc(url, table, predicates=predicates, properties={
            **(properties or {}), "fetchsize": str(fetch_size), "customSchema": custom})
        return df.select(*[F.col(f.name) for f in schema.fields])
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size))
              .option("customSchema", ", ".join(
                  f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)))
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*[F.col(f.name) for f in schema.fields])


def _quoted(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def range_predicates(column: str, bounds: list[str]) -> list[str]:
    """Conditions that divide a table at ``bounds`` (ascending text keys), each row in one.

    The first range has no lower bound and takes NULL keys; the last has no upper bound.
    The database must compare the column in the same order as the bounds.
    """
    if not bounds:
        return ["1 = 1"]
    middle = [f"{column} >= {_quoted(a)} AND {column} < {_quoted(b)}"
              for a, b in zip(bounds, bounds[1:], strict=False)]
    return [f"{column} < {_quoted(bounds[0])} OR {column} IS NULL", *middle,
            f"{column} >= {_quoted(bounds[-1])}"]


def key_predicates(column: str, keys: list[str], per_query: int = 1000) -> list[str]:
    """Conditions that look up distinct ``keys`` in the database, ``per_query`` at a time.

    For small sets of changed keys, so that an incremental run doesn't read whole tables.
    """
    own = sorted(set(keys))
    return [f"{column} IN ({', '.join(map(_quoted, own[i:i + per_query]))})"
            for i in range(0, len(own), per_query)] or ["1 = 0"]
