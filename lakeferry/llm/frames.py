"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.bloom import bloom_filter_candidates, bloom_anti_join
from lakeferry.operators.joins import lookup_join
from lakeferry.runtime import materialize, ship_package

# Row count threshold for broadcasting narrow tables (a few numeric columns).
MAX_BROADCAST_ROWS = 500_000

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the workers and cap Arrow batches at 4 MB unless already configured.

    Spark's default of 10,000 rows means tens of megabytes of text per batch, and the JVM and the
    Python worker each hold several off-heap copies. The setting is not restored afterwards because
    DataFrames are evaluated lazily.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 4_000_000)


def row_key() -> Column:
    """Return a null-safe join key of ``doc_id`` and text hash, to disambiguate duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("hash")
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it is within the row threshold."""
    rows = materialize(rows)
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def filter_by_keys(docs: DataFrame, keys: DataFrame, keep: bool) -> DataFrame:
    """Keep or drop the rows whose ``row_key`` appears in the distinct ``keys``.

    If there are too many keys to broadcast, a Bloom filter avoids shuffling non-matching rows.
    """
    keyed_df = docs.select(row_key().alias("key"), struct("*").alias("row"))
    lookup_df = materialize(keys.select("key"))
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        keyed_df = keyed_df.join(
            broadcast(lookup_df), "key", "left_semi" if keep else "left_anti"
        )
    elif keep:
        keyed_df = bloom_filter_candidates(keyed_df, lookup_df, ["key"]).join(
            lookup_df, "key", "left_semi"
        )
    else:
        keyed_df = bloom_anti_join(keyed_df, lookup_df, ["key"])
    return keyed_df.select("row.*")


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and its 0/1 ``label`` from ``label_col``, dropping ids with conflicts."""
    return broadcast_if_small(
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .drop("highest")
    )


def hash_sample(rows: DataFrame, max_rows: int, *tie_breakers: str) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest ``doc_id`` hashes, ordered by hash.

    Rows are prefiltered by a hash threshold, since every task would otherwise emit ``max_rows``.
    """
    id_hash = xxhash64("doc_id")
    fraction = (1.1 * max_rows + 100) / max(rows.count(), 1)
    return (
        rows.where(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, *tie_breakers)
        .limit(max_rows)
    )


def add_salted_part(
    rows: DataFrame,
    keys: Sequence[str],
    salt: Column,
    rows_per_part: int,
    distinct: bool = False,
) -> DataFrame:
    """Add a ``part`` column that splits each group into parts of about ``rows_per_part`` rows.

    Parts are assigned by hashing ``salt``. With ``distinct``, rows with the same salt count once.
    """
    group_size = count_distinct(xxhash64(salt)) if distinct else count("*")
    part_counts = rows.groupBy(*keys).agg(
        ceil(group_size / rows_per_part).alias("part")
    )
    joined_df = lookup_join(rows, materialize(part_counts.where("part > 1")), *keys)
    return joined_df.withColumn("part", coalesce(pmod(xxhash64(salt), "part"), lit(0)))


def flatten_row_struct(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or overwriting ``new_columns`` by name."""
    row = col("row")
    for name, column in new_columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield dicts of columns by name."""
    prepare_workers(rows.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(map_partition, schema)
