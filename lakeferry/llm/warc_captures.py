"""Assemble WARC records into one nested row per capture.

A capture is a response record (of type response, revisit or resource) plus its auxiliary records
(requests and metadata). Records are linked only by ``WARC-Concurrent-To``, so they may appear in any
order and in different archives. Crawlers differ on which record references which, so links are
treated as undirected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    rtrim,
    sort_array,
    struct,
    when,
)

from lakeferry.llm.components import connected_components
from lakeferry.llm.frames import add_salted_part
from lakeferry.operators.joins import lookup_join
from lakeferry.runtime import materialize

RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")
AUXILIARY_RECORD_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame, max_nested: int = 10_000) -> DataFrame:
    """Group records into ``capture_id``, ``part``, ``answer``, ``requests`` and ``metadata``.

    ``records`` is the output of ``read_records``, and nested records keep its schema. ``answer``
    holds the response record; ``requests`` and ``metadata`` are arrays. An auxiliary record linked
    directly to a response is assigned to it. The remaining auxiliary records form connected
    components, each assigned to the response of an auxiliary record it links to (for example, when
    metadata references only the request). If several responses match, the smallest id is used. A
    component with no response becomes its own capture, keyed by its smallest id, with a null
    ``answer``.

    Records are deduplicated by id, keeping the first; a missing id falls back to the archive and
    position. Other record types and error rows are dropped, and empty input returns no rows.
    Captures with more than ``max_nested`` records span multiple rows, with ``answer`` in ``part`` 0.
    """
    fallback_id = concat_ws("#", "archive", "position")
    records = materialize(
        records.where(
            col("record_type").isin(*RESPONSE_RECORD_TYPES, *AUXILIARY_RECORD_TYPES)
        ).select(
            coalesce("record_id", fallback_id).alias("id"),
            col("record_type").isin(*RESPONSE_RECORD_TYPES).alias("is_answer"),
            struct("*").alias("record"),
        )
    )
    assigned_records = materialize(
        lookup_join(records, _resolve_auxiliary_capture_ids(records), "id").withColumn(
            "capture_id", coalesce("capture_id", "id")
        )
    )
    salted_records = add_salted_part(
        assigned_records, ["capture_id"], col("id"), max_nested
    ).withColumn("part", when(col("is_answer"), 0).otherwise(col("part")))
    first_record = min_by("record", struct("record.archive", "record.position"))
    captures = (
        salted_records.groupBy("capture_id", "part", "id")
        .agg(first_record.alias("record"))
        .groupBy("capture_id", "part")
        .agg(sort_array(collect_list("record")).alias("records"))
    )

    def filter_by_type(*record_types: str) -> Column:
        return F.filter(
            "records", lambda record: record["record_type"].isin(*record_types)
        )

    return captures.select(
        "capture_id",
        "part",
        get(filter_by_type(*RESPONSE_RECORD_TYPES), 0).alias("answer"),
        filter_by_type("request").alias("requests"),
        filter_by_type("metadata").alias("metadata"),
    )


def metadata_field(name: str) -> Column:
    """Return the first value of a field in a row's metadata records, or null if there is none."""
    lines = array_join("metadata.head", "\n")
    value = regexp_extract(lines, rf"(?im)^\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return nullif(rtrim(value), lit(""))


def extract_capture_fields(captures: DataFrame, *field_names: str) -> DataFrame:
    """Return one row per ``capture_id`` with each metadata field's first value across all parts."""
    field_values = {name: metadata_field(name) for name in field_names}
    first_values = (
        min_by(value, when(value.isNotNull(), col("part"))).alias(name)
        for name, value in field_values.items()
    )
    return captures.groupBy("capture_id").agg(*first_values)


def resolve_revisits(captures: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given ``columns`` of the capture a revisit refers to.

    The struct is null for non-revisits and when the referenced capture is missing from the input.
    """
    captures = materialize(captures)
    originals = captures.where("part = 0").select(
        col("capture_id").alias("referred"), struct(*columns).alias("original")
    )
    is_revisit = expr(
        "answer.record_type <=> 'revisit' AND answer.refers_to IS NOT NULL"
    )
    revisits = captures.where(is_revisit).withColumn(
        "referred", col("answer.refers_to")
    )
    resolved = lookup_join(revisits, originals, "referred").drop("referred")
    return resolved.unionByName(captures.where(~is_revisit), allowMissingColumns=True)


def _resolve_auxiliary_capture_ids(records: DataFrame) -> DataFrame:
    """Return the ``id`` and ``capture_id`` of each auxiliary record."""
    links = records.select(
        "id", "is_answer", explode("record.concurrent_to").alias("named")
    )
    auxiliary_links = links.where("NOT is_answer").drop("is_answer")
    responses = (
        records.where("is_answer")
        .selectExpr("id AS named", "id AS capture_id")
        .distinct()
    )
    links_to_responses = lookup_join(auxiliary_links, responses, "named").select(
        "id", "capture_id"
    )
    links_from_responses = links.where("is_answer").selectExpr(
        "named AS id", "id AS capture_id"
    )
    auxiliary_records = materialize(
        records.select("id", "is_answer")
        .unionByName(
            links_to_responses.union(links_from_responses), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(
            F.max("is_answer").alias("is_answer"),
            F.min("capture_id").alias("capture_id"),
        )
        .where("NOT is_answer")
        .select("id", "capture_id", monotonically_increasing_id().alias("node"))
    )
    direct_matches = auxiliary_records.where("capture_id IS NOT NULL").drop("node")
    if auxiliary_records.where("capture_id IS NULL").isEmpty():
        return direct_matches
    return direct_matches.union(
        _resolve_indirect_capture_ids(auxiliary_records, auxiliary_links)
    )


def _resolve_indirect_capture_ids(
    auxiliary_records: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``id`` and ``capture_id`` for auxiliary records with no direct link to a response."""
    for join_key, endpoint in (("id", "one"), ("named", "other")):
        lookup = auxiliary_records.selectExpr(
            f"id AS {join_key}", f"struct(node, capture_id) AS {endpoint}"
        )
        links = lookup_join(links, lookup, join_key).where(f"{endpoint} IS NOT NULL")
    bidirectional_expr = (
        "inline(array(struct(one, other), struct(other AS one, one AS other)))"
    )
    links = materialize(
        links.selectExpr(bidirectional_expr).where("one.capture_id IS NULL")
    )

    unmatched_links = links.where("other.capture_id IS NULL AND one.node > other.node")
    roots = connected_components(
        unmatched_links.selectExpr("one.node", "other.node AS parent")
    )
    candidates = links.groupBy("one.node").agg(
        F.min("other.capture_id").alias("reached")
    )
    unmatched = lookup_join(
        lookup_join(auxiliary_records.where("capture_id IS NULL"), roots, "node"),
        candidates,
        "node",
    )
    unmatched = materialize(unmatched.withColumn("root", coalesce("root", "node")))
    capture_ids = unmatched.groupBy("root").agg(
        coalesce(F.min("reached"), F.min("id")).alias("name")
    )
    return lookup_join(unmatched, capture_ids, "root").selectExpr(
        "id", "name AS capture_id"
    )
