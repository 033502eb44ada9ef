"""Validate and parse the state files written by single-machine installations.

A document has ``state_id``, ``data_dir`` (the installation's folder), ``file_name`` and ``body``,
which is null if the file could not be read. A large document may be split into several rows with
a ``part`` number; see ``state_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    split,
    when,
)

from lakeferry.functions import strict_json
from lakeferry.operators.joins import add_membership_flags

# The names of the four state files.
DOWNLOAD_STATE = ".download_state.json"
UPLOAD_STATE = ".upload_state.json"
MANIFEST = ".push_manifest.json"
MISSING_LIST = "known_missing.txt"

# The JSON key under which the download state stores its entries.
CHECKSUMS = "checksums"

LEDGER_KINDS = {
    DOWNLOAD_STATE: "landing",
    UPLOAD_STATE: "publish",
    MANIFEST: "manifest",
    MISSING_LIST: "missing",
}

_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def classify_documents(documents: DataFrame) -> DataFrame:
    """Add each document's validation ``verdict`` and the ``action`` that a run takes on it.

    Corrupt state is treated as empty, which only causes redundant transfers. A corrupt manifest,
    or download state that exists but cannot be read, must abort the run.
    """
    json_body = expr(
        f"if(file_name IN {(DOWNLOAD_STATE, UPLOAD_STATE, MANIFEST)}, body, NULL)"
    )
    verdict = (
        when(~col("file_name").isin(*LEDGER_KINDS), "unknown_file")
        .when(isnull("body"), "unreadable")
        .when(col("file_name") == MISSING_LIST, "ok")
        .when(isnull("json"), "invalid_json")
        .when(strict_json.is_object(col("json")), "ok")
        .otherwise("not_object")
    )
    action = expr(f"""CASE WHEN verdict = 'ok' THEN 'load'
                 WHEN verdict = 'unknown_file' THEN 'ignore'
                 WHEN file_name = '{MANIFEST}' THEN 'abort'
                 WHEN file_name = '{DOWNLOAD_STATE}' AND verdict = 'unreadable' THEN 'abort'
                 ELSE 'treat_as_empty' END""")
    # The generator blocks predicate pushdown, so each body is parsed only once.
    parsed = documents.withColumn(
        "json", explode(array(strict_json.parse_value(json_body)))
    )
    return parsed.withColumn("verdict", verdict).withColumn("action", action)


def validate_documents(documents: DataFrame) -> DataFrame:
    """Return each document's verdict and action, and whether its installation is blocked."""
    abort_candidates = documents.where(f"file_name = '{MANIFEST}' OR body IS NULL")
    blocking = classify_documents(abort_candidates).where("action = 'abort'")
    classified = classify_documents(documents).select(
        "state_id", "data_dir", "verdict", "action"
    )
    return add_membership_flags(classified, "data_dir", dir_blocked=blocking)


def extract_document_entries(documents: DataFrame) -> DataFrame:
    """Extract deduplicated entries from the valid documents.

    Returns ``state_id``, ``ledger`` (the ledger kind), ``entry_key`` (a URL or relative path),
    ``object_key`` and ``checksum``. Duplicate keys keep their last occurrence, and non-string
    values become null.
    """
    is_missing_list = col("file_name") == MISSING_LIST
    return _parse_json_entries(documents.where(~is_missing_list)).unionByName(
        _parse_missing_entries(documents.where(is_missing_list)),
        allowMissingColumns=True,
    )


def _parse_json_entries(documents: DataFrame) -> DataFrame:
    ledger_kinds = create_map(
        *(lit(text) for pair in LEDGER_KINDS.items() for text in pair)
    )
    json = col("json")
    value = col("value")
    is_landing = expr("ledger = 'landing'")
    entries = when(
        is_landing, strict_json.select_members(json, [CHECKSUMS])[CHECKSUMS]
    ).otherwise(json)
    entry_key = expr("""if(ledger = 'publish' AND startswith(name, data_dir || '/'),
              substr(name, length(data_dir) + 2), name)""")
    checksum = when(is_landing, value).otherwise(col("upload.checksum"))
    part = (col("part") if "part" in documents.columns else lit(0)).alias("part")
    members = posexplode(strict_json.get_object_members(entries))
    return (
        classify_documents(documents)
        .where("verdict = 'ok'")
        .withColumn("ledger", ledger_kinds[col("file_name")])
        .select("state_id", "data_dir", "ledger", part, members)
        .withColumn("name", strict_json.as_string(col("key")))
        .groupBy("state_id", "ledger", entry_key.alias("entry_key"))
        .agg(expr("max_by(value, shiftleft(bigint(part), 32) + pos) AS value"))
        .withColumn(
            "upload",
            strict_json.select_members(
                when(~is_landing, value), ["s3_key", "checksum"]
            ),
        )
        .select(
            "state_id",
            "ledger",
            "entry_key",
            strict_json.as_string(col("upload.s3_key")).alias("object_key"),
            strict_json.as_string(checksum).alias("checksum"),
        )
    )


def _parse_missing_entries(documents: DataFrame) -> DataFrame:
    lines = split(btrim("body", lit(_WHITESPACE)), r"\r\n|\r|\n")
    exploded = documents.select("state_id", explode(lines).alias("line"))
    return parse_missing_urls(exploded).selectExpr(
        "state_id", "'missing' AS ledger", "url AS entry_key"
    )


def parse_missing_urls(lines: DataFrame) -> DataFrame:
    """Return the distinct ``url`` values from the lines of a hand-edited missing list."""
    return (
        lines.where("startswith(line, 'http')")
        .withColumnRenamed("line", "url")
        .distinct()
    )
