"""Read state files of any size as documents, split into parts that Spark parses in parallel."""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.operators.joins import lookup_join
from lakeferry.operators.state_documents import (
    CHECKSUMS,
    DOWNLOAD_STATE,
    MISSING_LIST,
    classify_documents,
)
from lakeferry.runtime import materialize, ship_package, repartition_work
from lakeferry.sources.document_parts import (
    PART_CHARS,
    JsonMemberSplitter,
    cut_lines,
    split_stream,
)
from lakeferry.sources.folder import Folder

DOCUMENT_PART_CHARS = "spark.lakeferry.documentPartChars"

_DOCUMENT_KEY = ["state_id", "data_dir", "file_name"]
_PART_FIELDS = "state_id bigint, data_dir string, file_name string, part int, body string, restarts boolean"


def read_state_files(files: DataFrame, root: Folder | None = None) -> DataFrame:
    """Read the files given by ``data_dir``, ``file_name`` and ``stored_as`` into document parts.

    ``stored_as`` is the file's path relative to ``root``, which defaults to its ``data_dir``. A
    missing file produces no rows, and an invalid or unreadable file only the part with the error.
    """

    def read_text(row: dict) -> Iterable[str] | None:
        folder = root or Folder(row["data_dir"])
        rel_path = row["stored_as"]
        exists = folder.size(rel_path) is not None
        return codecs.iterdecode(folder.chunks(rel_path), "utf-8") if exists else None

    with_ids = files.withColumn("state_id", xxhash64("data_dir", "file_name"))
    return _split_into_parts(
        repartition_work(with_ids, "data_dir", "file_name"), read_text
    )


def split_long_bodies(documents: DataFrame) -> DataFrame:
    """Add a ``part`` number to documents, splitting each long ``body`` the same way as a file."""
    is_long = expr(f"(octet_length(body) > {_get_part_chars(documents)}) IS TRUE")
    short_docs = documents.where(~is_long).withColumn("part", lit(0))
    long_docs = documents.where(is_long)
    if long_docs.isEmpty():
        return short_docs
    parts = _split_into_parts(
        long_docs.select(*_DOCUMENT_KEY, "body"), lambda row: [row["body"]]
    )
    return parts.unionByName(short_docs.select(parts.columns))


def _get_part_chars(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(DOCUMENT_PART_CHARS, str(PART_CHARS)))


def _split_into_parts(
    df: DataFrame, read_text: Callable[[dict], Iterable[str] | None]
) -> DataFrame:
    ship_package(df.sparkSession)
    part_chars = _get_part_chars(df)
    schema = to_arrow_schema(StructType.fromDDL(_PART_FIELDS))

    def iter_parts(row: dict) -> Iterator[dict]:
        file_name, part_number = row["file_name"], 0
        nested_key = CHECKSUMS if file_name == DOWNLOAD_STATE else None
        splitter = (
            cut_lines if file_name == MISSING_LIST else JsonMemberSplitter(nested_key)
        )
        try:
            if (text := read_text(row)) is not None:
                for part in split_stream(text, splitter, part_chars):
                    yield row | part._asdict() | {"part": part_number}
                    part_number += 1
        except (OSError, UnicodeDecodeError):
            yield row | {"body": None, "part": part_number}

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for part in (
            p for batch in batches for row in batch.to_pylist() for p in iter_parts(row)
        ):
            buffer.append(part)
            if (
                buffered_chars := buffered_chars + 100 + len(part["body"] or "")
            ) >= PART_CHARS:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    observation = Observation()
    raw_parts = df.mapInArrow(split_documents, _PART_FIELDS)
    parts = materialize(raw_parts.observe(observation, F.max("part").alias("last")))
    return (_filter_effective_parts(parts) if observation.get["last"] else parts).drop(
        "restarts"
    )


def _filter_effective_parts(parts: DataFrame) -> DataFrame:
    """Keep each valid document's parts from its last restart onward.

    For an invalid document, keep only the part with the most severe error.
    """
    # Repartition for parallelism: each file's parts were written by a single task.
    parts = repartition_work(parts, "state_id", "part")
    summaries = (
        classify_documents(parts)
        .groupBy("state_id")
        .agg(
            expr("max(if(restarts, part, 0)) AS first"),
            expr("""max(struct(body IS NULL, verdict = 'invalid_json', part))
               FILTER (WHERE verdict <> 'ok').part AS worst"""),
        )
    )
    joined = lookup_join(parts, materialize(summaries), "state_id")
    return joined.where("nvl2(worst, part = worst, part >= first)").select(
        parts.columns
    )
