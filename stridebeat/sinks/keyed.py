"""Tables with one row per primary key, laid out for efficient key lookups.

A keyed table is a view of the latest row per key in two Parquet tables. `<name>_base` is
partitioned by a hash bucket of the partition key, and within a bucket files hold disjoint, sorted
key ranges. A lookup therefore prunes to one bucket, and Parquet statistics skip most of its data.
An upsert only appends its batch to `<name>_recent`, which is compacted into the base table once
it exceeds a size threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from stridebeat import schemas, storage
from stridebeat.functions.sql_text import identifier
from stridebeat.operators.joins import null_safe_anti_join
from stridebeat.operators.ranking import latest_by_key
from stridebeat.scratch import materialize, temporary_results
from stridebeat.sinks import tables

MIN_BUCKETS = 8
MAX_BUCKETS = 16_384
BYTES_PER_BUCKET = 2**30

# Recent loads are compacted into the base table above this fraction of its size, capping write
# amplification at about 6x. Until then, their small files are merged every LOADS_PER_MERGE loads.
MAX_RECENT_SHARE = 0.25
LOADS_PER_MERGE = 16

# The partition column name encodes the bucket count, as in `bucket_of_8=3`. Storing the count in
# the file paths ensures that readers hash keys the same way as the writer.
_BUCKET_PREFIX = "bucket_of_"


@dataclass(frozen=True)
class KeyedTableSpec:
    """A keyed table's schema and primary key.

    Lookups use `partition_key`; `clustering` completes the primary key and orders the rows within
    a partition. With `version` columns, the row with the highest version is kept regardless of
    arrival order. Otherwise, last-write-wins semantics apply.
    """

    name: str
    schema: StructType
    partition_key: tuple[str, ...]
    clustering: tuple[str, ...] = ()
    version: tuple[str, ...] = ()

    @property
    def key(self) -> tuple[str, ...]:
        """The full primary key: partition key followed by clustering columns."""
        return self.partition_key + self.clustering

    @property
    def values(self) -> tuple[str, ...]:
        """The non-key columns."""
        return tuple(name for name in self.schema.names if name not in self.key)


def estimate_bucket_count(n_bytes: int) -> int:
    """Estimate the bucket count for a table loaded from `n_bytes` of input."""
    return min(max(n_bytes // BYTES_PER_BUCKET, MIN_BUCKETS), MAX_BUCKETS)


def _get_stored_bucket_count(
    spark: SparkSession, database: str, name: str
) -> int | None:
    """Return a table's bucket count from the catalog or else its folder, or None if it is new."""
    table = identifier(database, name)
    if spark.catalog.tableExists(table):
        return int(spark.table(table).columns[-1].removeprefix(_BUCKET_PREFIX))
    entry = storage.first_entry(
        spark, storage.join(tables.database_folder(spark, database), name)
    )
    return int(entry.rpartition(_BUCKET_PREFIX)[2].partition("=")[0]) if entry else None


class KeyedTable:
    """A keyed table in the catalog, created if missing. `buckets` applies only to new tables."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        spec: KeyedTableSpec,
        buckets: int = MIN_BUCKETS,
    ):
        self.spark = spark
        self.database = database
        self.spec = spec
        self.buckets = _get_stored_bucket_count(spark, database, spec.name) or buckets
        self._bucket = f"{_BUCKET_PREFIX}{self.buckets}"
        base_schema = schemas.merge_schemas(
            spec.schema, schemas.columns(**{self._bucket: schemas.INT})
        )
        recent_schema = schemas.merge_schemas(
            base_schema, schemas.columns(load_no=schemas.BIGINT)
        )
        base_spec = tables.TableSpec(
            f"{spec.name}_base", base_schema, partition_by=self._bucket
        )
        recent_spec = tables.TableSpec(f"{spec.name}_recent", recent_schema)
        folder = storage.join(tables.database_folder(spark, database), spec.name)
        self._base = tables.create_table(spark, database, base_spec, folder)
        self._recent = tables.create_table(spark, database, recent_spec)
        self.name = identifier(database, spec.name)
        if not spark.catalog.tableExists(self.name):
            backing_tables = [base_spec.name, recent_spec.name]
            tables.create_view(
                spark, database, spec.name, self._latest_rows_sql(), backing_tables
            )

    @classmethod
    def existing(
        cls, spark: SparkSession, database: str, spec: KeyedTableSpec
    ) -> "KeyedTable":
        """Open an existing table, raising FileNotFoundError if it does not exist."""
        if _get_stored_bucket_count(spark, database, spec.name) is None:
            raise FileNotFoundError(f"the database {database} has no table {spec.name}")
        return cls(spark, database, spec)

    def read(self) -> DataFrame:
        """Return the latest row for every key."""
        return self._current().drop(self._bucket)

    def lookup(self, **key: object) -> DataFrame:
        """Return one partition's rows in clustering order, filtered by any clustering values."""
        if not set(self.spec.partition_key) <= set(key) <= set(self.spec.key):
            raise ValueError(
                f"a lookup in {self.spec.name} needs {self.spec.partition_key}"
                f" and may add {self.spec.clustering}"
            )
        # Hashes depend on the data type, so cast the values to the table's column types.
        key_values = {
            name: lit(value).cast(self.spec.schema[name].dataType)
            for name, value in key.items()
        }
        bucket = self._bucket_of([key_values[name] for name in self.spec.partition_key])
        df = self._current().filter(col(self._bucket) == bucket)
        for name, value in key_values.items():
            df = df.filter(col(name) == value)
        return df.drop(self._bucket).orderBy(*self.spec.key)

    def upsert(self, batch: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Upsert a batch. This is idempotent, and existing rows are preserved on failure.

        For a table without version columns, `order_by` names the batch columns that determine
        the latest row per key, and batch rows fully replace existing rows with the same key.
        """
        spec = self.spec
        order_cols = spec.version or tuple(order_by)
        extra_fields = StructType(
            [batch.schema[name] for name in order_cols if name not in spec.schema.names]
        )
        input_schema = schemas.merge_schemas(spec.schema, extra_fields)
        latest_df = (
            latest_by_key(
                batch.select(input_schema.names).to(input_schema), spec.key, order_cols
            )
            .select(spec.schema.names)
            .withColumn(self._bucket, self._bucket_of(spec.partition_key))
        )
        if not tables.has_files(self.spark, self._base):
            tables.replace_partitions(self._in_key_ranges(latest_df), self._base)
            return
        load_no = (self._fresh(self._recent).agg(F.max("load_no")).first()[0] or 0) + 1
        load_df = self._in_key_ranges(latest_df).withColumn("load_no", lit(load_no))
        tables.append_rows(load_df, self._recent)
        if self._bytes(self._recent) > MAX_RECENT_SHARE * self._bytes(self._base):
            self.compact()
        elif load_no % LOADS_PER_MERGE == 0:
            tables.replace_rows(
                self._in_key_ranges(self._fresh(self._recent)), self._recent
            )

    def compact(self) -> None:
        """Merge recent loads into their base buckets so that a full read needs no shuffle.

        Safe to interrupt: any recent rows left behind are deduplicated against their base copies.
        """
        bucket_filter = self._in_buckets_of(self._fresh(self._recent))
        tables.replace_partitions(
            self._in_key_ranges(self._current().filter(bucket_filter)), self._base
        )
        tables.truncate_table(self.spark, self._recent)

    def preview(self, batch: DataFrame) -> DataFrame:
        """Dry-run an upsert, returning each batch key with its `outcome`: inserted or replaced."""
        key_cols = self.spec.key
        with temporary_results(self.spark) as keep_result:
            batch_keys = materialize(
                batch.to(schemas.select_fields(self.spec.schema, *key_cols)).distinct()
            )
            existing_df = self._fresh(self._base).union(
                self._fresh(self._recent).drop("load_no")
            )
            new_keys = null_safe_anti_join(
                batch_keys,
                existing_df.filter(self._in_buckets_of(batch_keys)),
                key_cols,
            )
            outcome = when(count("*") > 1, "inserted").otherwise("replaced")
            return keep_result(
                batch_keys.unionByName(new_keys)
                .groupBy(*key_cols)
                .agg(outcome.alias("outcome"))
            )

    def drop(self) -> None:
        """Truncate the table and drop it from the catalog."""
        tables.drop_tables(self.spark, self.database, [self.spec.name])

    def _latest_rows_sql(self) -> str:
        spec = self.spec
        order_cols = dict.fromkeys([*(spec.version or ["load_no"]), *spec.values])
        latest_expr = f"max(struct({', '.join(map(identifier, order_cols))}))"
        quoted_names = {
            name: identifier(name) for name in (*spec.schema.names, self._bucket)
        }
        select_exprs = [
            f"{latest_expr}.{column} AS {column}" if name in spec.values else column
            for name, column in quoted_names.items()
        ]
        union_sql = f"SELECT *, 0L AS load_no FROM {self._base} UNION ALL SELECT * FROM {self._recent}"
        return f"SELECT {', '.join(select_exprs)} FROM ({union_sql}) GROUP BY ALL"

    def _current(self) -> DataFrame:
        self.spark.catalog.refreshTable(self._recent)
        base_df = self._fresh(self._base)
        return (
            self.spark.table(self.name)
            if tables.has_files(self.spark, self._recent)
            else base_df
        )

    def _fresh(self, table: str) -> DataFrame:
        """Refresh and read a table to pick up writes from other sessions, such as a stream's."""
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table)

    def _bytes(self, table: str) -> int:
        return storage.folder_bytes(
            self.spark, tables.Layout.of(self.spark, table).location
        )

    def _bucket_of(self, partition_key: Sequence[Column | str]) -> Column:
        return pmod(xxhash64(*partition_key), lit(self.buckets)).cast("int")

    def _in_buckets_of(self, df: DataFrame) -> Column:
        # The collect is bounded: at most one row per bucket.
        affected_buckets = (
            df.select(self._bucket_of(self.spec.partition_key)).distinct().collect()
        )
        return col(self._bucket).isin([bucket for (bucket,) in affected_buckets])

    def _in_key_ranges(self, df: DataFrame) -> DataFrame:
        # Range partitioning on the full key balances tasks even when the partition key is skewed.
        sort_cols = [self._bucket, *self.spec.key]
        return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
