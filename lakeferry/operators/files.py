"""List, write, move and remove files in a folder using DataFrames of paths."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from lakeferry.functions.partitions import is_partition_path, parse_partition_path
from lakeferry.functions.paths import BACKUP_SUFFIX, TEMPORARY_SUFFIX, strip_suffix
from lakeferry.functions.storage import DIGEST_FIELDS, Place, compute_file_digest
from lakeferry.runtime import execute, materialize, call_udf_per_row, repartition_work
from lakeferry.sources.file_source import find_files
from lakeferry.sources.folder import Folder, Location, NotOwned
from lakeferry.sources.listing import list_files

_KIND_SUFFIXES = {
    "partition": "",
    "backup": BACKUP_SUFFIX,
    "temporary": TEMPORARY_SUFFIX,
}


def build_file_inventory(
    spark: SparkSession, root: Location, where: Column | str | None = None
) -> DataFrame:
    """Return the ``rel_path``, ``size_bytes`` and ``checksum`` of every file under a folder.

    A ``where`` predicate on ``rel_path`` is pushed down to prune subfolders from the listing.
    """
    root = Folder.of(root)
    files = list_files(spark, root) if where is None else find_files(spark, root, where)
    return with_digest(files.select("rel_path"), root, "rel_path")


def with_digest(df: DataFrame, location: Place, path_col: str) -> DataFrame:
    """Add ``size_bytes`` and ``checksum`` for each file in ``path_col``; null if it is missing."""
    digested = repartition_work(df, path_col).withColumn(
        "digest", compute_file_digest(location, path_col)
    )
    return digested.select("*", "digest.*").drop("digest")


def digest_contents(files: DataFrame) -> DataFrame:
    """Replace a binary ``content`` column with its ``size_bytes`` and ``checksum``."""
    return files.selectExpr(
        "* EXCEPT (content)",
        "bigint(octet_length(content)) AS size_bytes",
        "sha2(content, 256) AS checksum",
    )


def filter_partition_files(df: DataFrame, rel_path: Column) -> DataFrame:
    """Keep rows whose ``rel_path`` exactly matches a partition path and add the partition key."""
    return df.where(is_partition_path(rel_path)).withColumns(
        parse_partition_path(rel_path)
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Add each file's ``kind`` and its partition key, if any.

    The kinds are partition, backup, temporary and other.
    """
    path = col("rel_path")
    match = coalesce(
        *(
            when(
                is_partition_path(path, suffix),
                struct(
                    lit(kind).alias("kind"), strip_suffix(path, suffix).alias("path")
                ),
            )
            for kind, suffix in _KIND_SUFFIXES.items()
        )
    )
    return (
        files.withColumn("match", match)
        .withColumn("kind", expr("coalesce(match.kind, 'other')"))
        .withColumns(parse_partition_path(col("match.path")))
        .drop("match")
    )


def write_files(files: DataFrame, folder: Folder) -> None:
    """Write each row's ``content`` to its ``rel_path`` under ``folder``."""

    def write_file(rel_path: str, content: bytes) -> tuple:
        return folder.write(rel_path, [content])

    write_result = call_udf_per_row(write_file, DIGEST_FIELDS, "rel_path", "content")
    execute(repartition_work(files, "rel_path").select(write_result))


def move_files(moves: DataFrame, source: Folder, target: Folder) -> None:
    """Rename each ``rel_path`` to its ``target_path`` in a folder on the same filesystem.

    ``moves`` must not depend on the source folder's current state, so that a retried task receives
    the same rows and can resume.
    """

    def move_file(rel_path: str, target_path: str) -> None:
        if source.size(rel_path) is not None:
            source.move(rel_path, target, target_path)

    move_result = call_udf_per_row(move_file, "string", "rel_path", "target_path")
    execute(repartition_work(moves, "rel_path").select(move_result))


def remove_files(files: DataFrame, folder: Folder) -> DataFrame:
    """Remove the listed files that this run created and add a ``removal`` status column.

    A file counts as created by this run if its folder is owned, or if it is flagged in the optional
    ``made_by_run`` column. All other files are kept and reported as ``retained``.
    """

    def remove_file(rel_path: str, made_by_run: bool) -> str:
        return attempt_removal(lambda: folder.remove(rel_path, made_by_run))

    made_by_run = col("made_by_run") if "made_by_run" in files.columns else lit(False)
    removal_status = call_udf_per_row(remove_file, "string", "rel_path", made_by_run)
    return materialize(
        repartition_work(files, "rel_path").withColumn("removal", removal_status)
    )


def attempt_removal(remove: Callable[[], None]) -> str:
    """Call ``remove`` and return the status: removed, retained or failed."""
    try:
        remove()
    except NotOwned:
        return "retained"
    except OSError:
        return "failed"
    return "removed"
