"""Skew-aware window functions over ordered groups, some of which may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, spark_partition_id

from lakeferry.runtime import materialize

MAX_GROUP_ROWS = "spark.lakeferry.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 100_000


@dataclass(frozen=True)
class OrderedGroups:
    """A table grouped by non-null ``keys`` and ordered by ``order``, whose last column is an id.

    Non-skewed groups are kept in ``whole`` and use a regular window. Skewed groups are
    range-partitioned by sort order into ``sliced``. The window then runs within each slice, and
    the other slices' contribution is carried over as one value per slice. Both paths produce the
    same result.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Deduplicate by id and slice the groups larger than ``spark.lakeferry.maxGroupRows``."""
        sliced = None
        if is_skewed := _build_skew_condition(df, keys):
            partitioned = (
                df.where(is_skewed)
                .distinct()
                .repartitionByRange(_get_shuffle_partitions(df), *keys, *order)
            )
            # Range bounds differ between evaluations, so the slice ids must be materialized.
            materialized = materialize(
                partitioned.withColumn("_slice", spark_partition_id())
            )
            sliced = materialized.repartitionById(_get_shuffle_partitions(df), "_slice")
            df = df.where(f"NOT {is_skewed}")
        # Unlike distinct(), deduplicating with lag() shares a shuffle and sort with later windows.
        is_duplicate = expr(
            f"lag({order[-1]}) {_build_over_clause(keys, order)} <=> {order[-1]}"
        )
        whole = df.withColumn("_copy", is_duplicate).where("NOT _copy").drop("_copy")
        return cls(keys, order, whole, sliced)

    @property
    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop("_slice"))

    def with_previous(self, name: str, value: str) -> OrderedGroups:
        """Add the nearest non-null result of the SQL expression ``value`` among preceding rows."""
        return self._with_nearest(name, value, "lag", "max_by")

    def with_next(self, name: str, value: str) -> OrderedGroups:
        """Add the nearest non-null result of the SQL expression ``value`` among following rows."""
        return self._with_nearest(name, value, "lead", "min_by")

    def with_running_count(self, name: str, condition: str = "true") -> OrderedGroups:
        """Add a running count, including the current row, of rows meeting the SQL ``condition``."""
        return self._with(
            name,
            within=f"count_if({condition})",
            summary=f"count_if({condition})",
            carried=f"nullif(sum(_summary) {_build_over_clause(self.keys, ['_slice'])} - _summary, 0)",
            combined=f"{name} + coalesce(_carried, 0)",
        )

    def _with_nearest(
        self, name: str, value: str, offset_func: str, agg_func: str
    ) -> OrderedGroups:
        sort_key = f"if(({value}) IS NULL, NULL, struct({', '.join(self.order)}))"
        return self._with(
            name,
            within=f"{offset_func}({value}) IGNORE NULLS",
            summary=f"{agg_func}({value}, {sort_key})",
            carried=f"{offset_func}(_summary) IGNORE NULLS {_build_over_clause(self.keys, ['_slice'])}",
            combined=f"coalesce({name}, _carried)",
        )

    def _with(
        self, name: str, within: str, summary: str, carried: str, combined: str
    ) -> OrderedGroups:
        """Add column ``name``, computed by the window function ``within``.

        For skewed groups, ``summary`` aggregates each slice, ``carried`` derives each slice's
        carry-over from those aggregates, and ``combined`` merges it with the per-slice result.
        """
        whole = self.whole.withColumn(
            name, expr(f"{within} {_build_over_clause(self.keys, self.order)}")
        )
        if self.sliced is None:
            return replace(self, whole=whole)

        slice_keys = [*self.keys, "_slice"]
        carry_overs = (
            self.sliced.groupBy(*slice_keys)
            .agg(expr(f"{summary} AS _summary"))
            .selectExpr(*slice_keys, f"{carried} AS _carried")
            .where("_carried IS NOT NULL")
        )
        # Safe to broadcast: only one group continues into each slice, so there is at most one row
        # per shuffle partition.
        sliced = (
            self.sliced.withColumn(
                name, expr(f"{within} {_build_over_clause(slice_keys, self.order)}")
            )
            .join(broadcast(carry_overs), slice_keys, "left")
            .withColumn(name, expr(combined))
            .drop("_carried")
        )
        return replace(self, whole=whole, sliced=sliced)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _build_over_clause(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    return (
        f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)})"
    )


def _build_skew_condition(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Count rows per group and return a SQL predicate matching the skewed groups, if any.

    It covers at most the 2n largest groups, for n shuffle partitions. Any remaining group is
    smaller than half of an average partition, so it does not need to be split.
    """
    max_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS, str(_DEFAULT_MAX_GROUP_ROWS))
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    large_groups = df.groupBy(expr(key_hash)).count().where(f"count > {max_rows}")
    skewed_hashes = [
        str(row[0])
        for row in large_groups.orderBy(desc("count")).take(
            2 * _get_shuffle_partitions(df)
        )
    ]
    return f"{key_hash} IN ({', '.join(skewed_hashes)})" if skewed_hashes else None
