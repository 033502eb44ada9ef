"""The ingest stage: fetch the monthly files that are still needed and record every outcome.

A run has three steps. ``plan_run`` builds a plan using joins, ``start_run`` writes it to a journal
and lands the files, and ``save_run`` updates ledgers and logs. If the process crashes in between,
the next run recovers the in-flight downloads from the journal.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from lakeferry.functions.partitions import PARTITION_KEY
from lakeferry.functions.storage import try_compute_file_checksum, file_exists
from lakeferry.operators.catalog import (
    FULL,
    INCREMENTAL,
    get_requested_partitions,
    create_request_df,
)
from lakeferry.operators.landing import land_partitions
from lakeferry.operators.ledgers import with_write_seq
from lakeferry.operators.planning import classify_content_change, ingest_decision
from lakeferry.plans.migration import find_manifests, load_manifest
from lakeferry.plans.mirror import Mirror, Run, UncommittedRun, exclusive, next_run_id
from lakeferry.runtime import run_concurrently, repartition_work
from lakeferry.sources.origin import Origin

MAX_INGEST_ATTEMPTS = 5

IS_RETRYABLE = "status = 'failed' AND reason <> 'missing_file'"


def ingest(
    mirror: Mirror,
    origin: Origin,
    datasets: Iterable[str] | None = None,
    from_year: int | None = None,
    to_year: int | None = None,
    mode: str = INCREMENTAL,
    max_entries: int | None = None,
    manifest: DataFrame | str | None = None,
    conditional: bool = False,
) -> Run:
    """Ingest all months of the given datasets and years, by default everything to date.

    ``max_entries`` limits the run to the first N partitions, counted before any are skipped.
    """
    request_df = create_request_df(
        mirror.spark, datasets, from_year, to_year, max_entries
    )
    partitions = get_requested_partitions(request_df, base_url=origin.base_url)
    return ingest_partitions(mirror, origin, partitions, mode, manifest, conditional)


@exclusive
def ingest_partitions(
    mirror: Mirror,
    origin: Origin,
    partitions: DataFrame,
    mode: str = INCREMENTAL,
    manifest: DataFrame | str | None = None,
    conditional: bool = False,
) -> Run:
    """Fetch each of the distinct ``partitions`` once, unless known missing, landed or published.

    Full mode resets the entire landing ledger, so landed files are fetched and compared again.
    ``manifest`` lists the published files, as a DataFrame with a ``rel_path`` column or the location
    of a JSON manifest. It defaults to the mirror's publish ledger plus the manifests found in the
    landing folder. An invalid manifest fails the run before anything is fetched.

    Every run stores the cache validator tags returned by the origin. A ``conditional`` run sends
    them for files that are landed or published with a matching checksum. Unchanged months then
    transfer no response body and are skipped as not_modified.
    """
    plan_df = plan_run(mirror, partitions, mode, manifest)
    run = start_run(mirror, origin, plan_df, conditional)
    save_run(mirror, run, mode)
    return run.finish()


@exclusive
def ingest_until_settled(
    mirror: Mirror,
    origin: Origin,
    partitions: DataFrame,
    max_runs: int = MAX_INGEST_ATTEMPTS,
) -> list[Run]:
    """Ingest partitions, retrying non-404 failures until none remain or ``max_runs`` is reached."""
    runs = []
    while len(runs) < max_runs:
        runs.append(ingest_partitions(mirror, origin, partitions))
        partitions = runs[-1].outcomes.where(IS_RETRYABLE)
        if partitions.isEmpty():
            break
    return runs


def plan_run(
    mirror: Mirror,
    partitions: DataFrame,
    mode: str = INCREMENTAL,
    manifest: DataFrame | str | None = None,
) -> DataFrame:
    """Return a ``decision`` per partition and per download of an unfinished run. Read-only.

    Existence is checked only for paths where it affects the plan, so the cost is independent of the
    landing folder's size. A file is hashed only if it will be compared with a download.
    """
    flagged_df = _with_state_flags(mirror, partitions, mode, manifest)
    expected_path = expr("if(recorded AND NOT known_missing, rel_path, NULL)")
    path_to_hash = expr("if(known_missing OR recorded OR published, NULL, rel_path)")
    probe_cols = {
        "present": file_exists(mirror.landing, expected_path),
        "prior_checksum": try_compute_file_checksum(mirror.landing, path_to_hash),
    }
    decision_cols = {
        "decision": ingest_decision(),
        "vanished": expr("has_checksum AND NOT present AND NOT known_missing"),
    }
    journal = mirror.ingest_journal
    decisions_df = (
        repartition_work(flagged_df, "rel_path")
        .withColumns(probe_cols)
        .withColumns(decision_cols)
    )
    plan_df = decisions_df.select(*journal.columns)
    if journal.has_batch(next_run_id(mirror.ingest_log)):
        # Files landed by the unfinished run would otherwise be treated as already recorded.
        in_flight_df = journal.read().where("decision = 'fetch'")
        remaining_df = plan_df.join(in_flight_df, "rel_path", "left_anti")
        if mirror.lease.fence.took_over:
            # Another run landed these files, so report changes against their current checksums.
            current_checksum = try_compute_file_checksum(mirror.landing, "rel_path")
            in_flight_df = repartition_work(in_flight_df, "rel_path").withColumn(
                "prior_checksum", current_checksum
            )
        return in_flight_df.unionByName(remaining_df)
    return plan_df


def start_run(
    mirror: Mirror, origin: Origin, plan_df: DataFrame, conditional: bool = False
) -> UncommittedRun:
    """Write the plan to the journal and download its files to the landing folder."""
    run_id = next_run_id(mirror.ingest_log)
    mirror.ingest_journal.overwrite(plan_df, batch=run_id)
    plan_df = mirror.ingest_journal.read()
    work_df = plan_df.where("decision = 'fetch'")
    work_df = _with_held_version(mirror, work_df) if conditional else work_df

    with mirror.staging_area(f"run-{run_id}") as staging:
        attempts_df = land_partitions(
            work_df, origin, mirror.landing, staging, run_id, mirror.lease.fence
        )
        run = UncommittedRun.execute(
            mirror.ingest_log, "ingest", _build_outcomes(plan_df, attempts_df)
        )
    mirror.before_save(run)
    return run


def save_run(mirror: Mirror, run: UncommittedRun, mode: str = INCREMENTAL) -> None:
    """Save checksums, tags, missing URLs and errors, and clear checksums of lost local files."""
    ledger = mirror.landing_ledger
    entries_df = run.outcomes.where("checksum IS NOT NULL OR vanished").selectExpr(
        "url", "coalesce(checksum, '') AS checksum"
    )
    save_ledger = ledger.overwrite if mode == FULL else ledger.upsert
    run_concurrently(
        mirror.spark,
        lambda: save_ledger(with_write_seq(entries_df)),
        lambda: _save_response_state(mirror, run),
    )


def _save_response_state(mirror: Mirror, run: UncommittedRun) -> None:
    """Update the validators, missing list and error log, skipping empty writes."""
    writers = {
        "tag IS NOT NULL AND reason <> 'not_modified'": mirror.validators.upsert,
        "reason = 'missing_file'": mirror.missing_list.upsert,
        "status = 'failed'": partial(
            mirror.error_log.append, label=f"ingest-{run.run_id:08d}"
        ),
    }
    outcomes_df = run.outcomes.withColumn("error_type", col("reason"))
    has_rows = outcomes_df.selectExpr(
        *(f"any({predicate})" for predicate in writers)
    ).first()
    writes = [
        partial(writers[predicate], outcomes_df.where(predicate))
        for predicate in compress(writers, has_rows)
    ]
    if writes:
        run_concurrently(mirror.spark, *writes)


def _with_held_version(mirror: Mirror, work_df: DataFrame) -> DataFrame:
    validators_df = mirror.validators.read(near=work_df)
    uploads_df = mirror.publish_ledger.read(near=work_df).selectExpr(
        "rel_path", "checksum AS uploaded"
    )
    version_expr = "nvl2(tag, struct(tag, checksum, checksum <=> lower(uploaded) AS published), NULL)"
    joined_df = work_df.join(validators_df, "url", "left").join(
        uploads_df, "rel_path", "left"
    )
    return joined_df.selectExpr(*work_df.columns, f"{version_expr} AS held")


def _with_state_flags(
    mirror: Mirror, partitions: DataFrame, mode: str, manifest: DataFrame | str | None
) -> DataFrame:
    """Add flags from the saved state to each partition. Join keys are unique on all sides."""
    if manifest is None:
        manifest = mirror.publish_ledger.read(near=partitions).select("rel_path")
        if mirror.find_manifests:
            discovered_df = find_manifests(mirror.landing, partitions).select(
                "rel_path"
            )
            manifest = manifest.union(discovered_df).distinct()
    elif isinstance(manifest, DataFrame):
        manifest = manifest.select("rel_path").distinct()
    else:
        manifest = load_manifest(mirror.spark, manifest)
    ledger_df = mirror.landing_ledger.read(near=partitions).where(lit(mode != FULL))
    recorded_df = ledger_df.selectExpr(
        "url", "true AS recorded", "checksum <> '' AS has_checksum"
    )
    missing_df = mirror.missing_list.read(near=partitions).selectExpr(
        "url", "true AS known_missing"
    )
    return (
        partitions.select(*PARTITION_KEY, "rel_path", "url")
        .join(recorded_df, "url", "left")
        .join(missing_df, "url", "left")
        .join(manifest.selectExpr("rel_path", "true AS published"), "rel_path", "left")
        .fillna(False)
    )


def _build_outcomes(plan_df: DataFrame, attempts_df: DataFrame) -> DataFrame:
    content_change = classify_content_change(col("checksum"), col("prior_checksum"))
    change_reason = when(isnull("size_bytes"), "not_modified").otherwise(content_change)
    status = expr("""CASE WHEN error_type IS NOT NULL THEN 'failed'
                WHEN checksum = prior_checksum OR size_bytes IS NULL THEN 'skipped'
                ELSE 'downloaded' END""")
    skipped_df = plan_df.where("decision <> 'fetch'").selectExpr(
        "*", "'skipped' AS status", "decision AS reason"
    )
    results_df = attempts_df.withColumns(
        {"status": status, "reason": coalesce("error_type", change_reason)}
    )
    return results_df.unionByName(skipped_df, allowMissingColumns=True)
