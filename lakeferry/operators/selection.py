"""Select and order the files for each publish configuration, and decide which to upload."""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from lakeferry.functions.globs import is_selected
from lakeferry.functions.paths import content_type, key_lead, path_order
from lakeferry.operators.ordering import OrderedGroups
from lakeferry.runtime import materialize, union_all

CONFIGS_PER_SCAN = 64


def match_configs(
    rows: DataFrame, configs: DataFrame, predicate: Callable[[Row], Column]
) -> DataFrame:
    """Return each row once for every configuration whose predicate it matches.

    Adds ``config_id``, ``key_lead`` and ``overwrite``. To avoid a cross join, configurations are
    read on the driver and compiled into literal predicates, ``CONFIGS_PER_SCAN`` for each scan
    of ``rows``.
    """

    def build_match_struct(config: Row) -> Column:
        values = (
            config.config_id,
            key_lead(config.key_prefix),
            bool(config.overwrite_all),
        )
        return when(predicate(config), struct(*map(lit, values)))

    def explode_matches(candidates: Column) -> DataFrame:
        array_type = (
            "array<struct<config_id: bigint, key_lead: string, overwrite: boolean>>"
        )
        return rows.select("*", inline(candidates.cast(array_type))).where(
            "config_id IS NOT NULL"
        )

    batches = batched(configs.toLocalIterator(), CONFIGS_PER_SCAN)
    scans = [
        explode_matches(array(*map(build_match_struct, batch))) for batch in batches
    ]
    return union_all(scans or [explode_matches(lit(None))])


def select_files(files: DataFrame, configs: DataFrame) -> DataFrame:
    """Return one row per configuration and file selected by its globs."""
    path = col("rel_path")
    return match_configs(
        files,
        configs,
        lambda config: is_selected(path, config.include_globs, config.exclude_globs),
    )


def build_work_lists(files: DataFrame, configs: DataFrame) -> DataFrame:
    """Return each configuration's files with their 1-based ``position`` in path order."""
    selected = materialize(select_files(files, configs).select("config_id", "rel_path"))
    with_sort_key = selected.withColumn("path_order", path_order(col("rel_path")))
    groups = OrderedGroups.of(with_sort_key, ["config_id"], ["path_order"])
    return groups.with_running_count("position").rows.drop("path_order")


def with_publish_record(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``recorded`` and ``recorded_checksum`` from a ledger with one row per ``rel_path``."""
    records = ledger.selectExpr(
        "rel_path", "true AS recorded", "checksum AS recorded_checksum"
    )
    return files.join(records, "rel_path", "left").fillna(False, ["recorded"])


def publish_decision(overwrite: Column) -> Column:
    """Return ``skip`` or the upload reason, based on a file's ``checksum`` and publish record."""
    return when(overwrite, "overwrite").otherwise(
        expr("""CASE WHEN NOT recorded THEN 'new'
                    WHEN checksum = recorded_checksum THEN 'skip'
                    ELSE 'changed' END""")
    )


def plan_publish(files: DataFrame, ledger: DataFrame, configs: DataFrame) -> DataFrame:
    """Dry-run every configuration against files with a ``rel_path`` and a ``checksum``."""
    return select_files(with_publish_record(files, ledger), configs).select(
        "config_id",
        "rel_path",
        expr("concat(key_lead, rel_path) AS object_key"),
        content_type(col("rel_path")).alias("content_type"),
        publish_decision(col("overwrite")).alias("decision"),
    )


def listing_prefix(config: Row) -> str:
    return key_lead(config.key_prefix) + (config.list_prefix or "")


def match_objects_to_configs(objects: DataFrame, configs: DataFrame) -> DataFrame:
    """Return one row per configuration and object whose key starts with its listing prefix."""

    def has_listing_prefix(config: Row) -> Column:
        return col("object_key").startswith(listing_prefix(config))

    return match_configs(objects, configs, has_listing_prefix).select(
        "config_id", *objects.columns
    )
