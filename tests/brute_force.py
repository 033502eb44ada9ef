"""Pure Python reference checks for queries whose results cannot be expressed in SQL.

Each check takes the query's result rows and a DuckDB connection to the snapshot.
"""

import io
import json
import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from lakeferry.functions.failures import NETWORK_ERRORS
from lakeferry.queries import get_equivalent_sql
from lakeferry.queries.common import CUTOFF
from tests.helpers import assert_same_rows, sha256

TRIP_COLUMNS = (
    "pickup_at",
    "dropoff_at",
    "pickup_zone",
    "distance",
    "fare",
    "surcharge",
)
REJECTION_RULES = (
    "missing_pickup",
    "outside_month",
    "ends_before_start",
    "amount_not_finite",
    "negative_amount",
)


def manifest_export(rows, db):
    expected = defaultdict(dict)
    for row in _query_rows(db, "FROM publish_ledger ORDER BY seq"):
        folder = row["rel_path"].split("/")[0] if "/" in row["rel_path"] else ""
        entry = {"s3_key": row["object_key"], "checksum": row["checksum"]}
        expected[folder][row["rel_path"]] = entry
    assert len(rows) == len(expected)
    for folder, entry_count, body in rows:
        assert json.loads(body) == expected[folder]
        assert (
            len(json.loads(body, object_pairs_hook=list))
            == entry_count
            == len(expected[folder])
        )


def approx_frequent_failures(rows, db):
    records = _query_rows(
        db, f"FROM ({get_equivalent_sql('error_log_load')}) WHERE problem IS NULL"
    )
    totals = Counter(record["error_type"] for record in records)
    counts = Counter((record["error_type"], record["url"]) for record in records)
    actual_keys = {(row.error_type, row.url) for row in rows}
    assert len(actual_keys) == len(rows)
    assert actual_keys >= {
        key for key, count in counts.items() if count >= 0.002 * totals[key[0]]
    }
    for error_type, url, estimate, total in rows:
        assert total == totals[error_type]
        assert counts[error_type, url] >= 0.001 * total
        assert abs(estimate - counts[error_type, url]) <= 0.0005 * total


def approx_active_files(rows, db):
    daily_events = _group_by(
        _read_events(db), lambda event: (event["stage"], event["event_at"].date())
    )
    assert sorted(row[:2] for row in rows) == sorted(daily_events)
    for stage, day, *estimates in rows:
        for window_days, estimate in zip((1, 7), estimates):
            window = (
                daily_events.get((stage, day - timedelta(lag)), ())
                for lag in range(window_days)
            )
            exact = len({event["rel_path"] for events in window for event in events})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def approx_transfer_quantiles(rows, db):
    transfers = [
        event for event in _successful_transfers(db) if event["duration_ms"] is not None
    ]
    daily_events = _group_by(
        transfers, lambda event: (event["stage"], event["event_at"].date())
    )
    assert sorted(row[:2] for row in rows) == sorted(daily_events)
    for stage, day, count, *quantiles, max_duration in rows:
        durations = [event["duration_ms"] for event in daily_events[stage, day]]
        assert (count, max_duration) == (len(durations), max(durations))
        assert quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in durations
            assert sum(d <= value for d in durations) >= math.floor((q - 0.005) * count)
            assert sum(d < value for d in durations) <= math.ceil((q + 0.005) * count)


def repeat_failure_model(rows, db):
    """Check that the holdout Brier score is not much worse than a per-reason failure rate baseline."""
    events = [event for event in _read_events(db) if event["stage"] == "ingest"]
    training, holdout = defaultdict(list), {}
    for file_events in _group_by(events, lambda event: event["rel_path"]).values():
        for event, next_event in zip(file_events, [*file_events[1:], None]):
            label = next_event and next_event["status"] == "failed"
            if event["status"] == "failed" and event["event_at"] >= CUTOFF:
                holdout[event["event_id"]] = (event["reason"], label)
            elif (
                event["status"] == "failed"
                and next_event
                and next_event["event_at"] < CUTOFF
            ):
                training[event["reason"]].append(label)
    assert_same_rows(
        [(row.event_id, row.failed_again) for row in rows],
        [(event_id, label) for event_id, (_, label) in holdout.items()],
    )
    assert all(0 <= row.probability <= 1 for row in rows)

    overall_rate = fmean(
        [label for labels in training.values() for label in labels] or [0.5]
    )
    rate_by_reason = {reason: fmean(labels) for reason, labels in training.items()}
    errors = [
        (
            (row.probability - row.failed_again) ** 2,
            (
                rate_by_reason.get(holdout[row.event_id][0], overall_rate)
                - row.failed_again
            )
            ** 2,
        )
        for row in rows
        if row.failed_again is not None
    ]
    model_brier, baseline_brier = np.mean(errors or [(0, 0)], axis=0)
    assert model_brier <= baseline_brier + 0.01


def transfer_time_model(rows, db):
    """Check that the holdout MAE is not much worse than a per-stage linear regression baseline."""
    transfers = [
        event for event in _successful_transfers(db) if event["size_bytes"] is not None
    ]
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (
                event["event_id"],
                event["stage"],
                event["size_bytes"],
                event["duration_ms"],
            )
            for event in transfers
            if event["event_at"] >= CUTOFF
        ],
    )
    assert all(0 <= row.predicted_ms < math.inf for row in rows)

    training = [
        e for e in transfers if e["event_at"] < CUTOFF and e["duration_ms"] is not None
    ]
    coeffs = {}
    for stage, events in _group_by(training, lambda event: event["stage"]).items():
        sizes = [float(event["size_bytes"]) for event in events]
        degree = min(1, len(set(sizes)) - 1)
        coeffs[stage] = np.polyfit(
            sizes, [event["duration_ms"] for event in events], degree
        )
    errors = [
        (
            abs(row.predicted_ms - row.duration_ms),
            abs(
                max(np.polyval(coeffs.get(row.stage, [0]), row.size_bytes), 0)
                - row.duration_ms
            ),
        )
        for row in rows
        if row.duration_ms is not None
    ]
    model_mae, baseline_mae = np.mean(errors or [(0, 0)], axis=0)
    assert model_mae <= 1.1 * baseline_mae + 1


def trip_file_validate(rows, db):
    files = db.execute("FROM landing_files").fetchall()
    assert_same_rows(
        rows,
        [
            (name, *_inspect_parquet(body))
            for name, body in files
            if _parse_partition(name)
        ],
    )


def ledger_rebuild(rows, db):
    def get_state_and_checksum(content):
        if content is None:
            return "absent", None
        return (
            ("adopted", sha256(content))
            if _validation_status(content) == "ok"
            else ("corrupt", None)
        )

    landed = _landed_partitions(db)
    published = _published_partitions(db)
    expected = []
    for key in {*landed, *published}:
        states, (local_sha, store_sha) = zip(
            get_state_and_checksum(landed.get(key)),
            get_state_and_checksum(published.get(key)),
        )
        decision = (
            "already_landed"
            if local_sha
            else "already_published" if store_sha else "fetch"
        )
        rel_path = "{0}/{0}_tripdata_{1:04d}-{2:02d}.parquet".format(*key)
        expected.append((rel_path, *states, local_sha, store_sha, decision))
    assert_same_rows(rows, expected)


def trip_table_load(rows, db):
    def summarize_load(trips):
        status, trips = ("quarantined", []) if trips is None else ("loaded", trips)
        zone_count = len(set(_known(trips, 2)))
        first_pickup = min(_known(trips, 0), default=None)
        return (
            status,
            len(trips),
            zone_count,
            first_pickup,
            _sum_non_null(trips, 4),
            _sum_non_null(trips, 5),
        )

    expected = [
        (*key, *summarize_load(_read_trips(body)))
        for key, body in _published_partitions(db).items()
    ]
    assert_same_rows(rows, expected)


def trip_table_refresh(rows, db):
    published = _published_partitions(db)
    ingested = _ingested_files(db)

    def build_expected_row(key):
        old = _read_trips(published.get(key, b""))
        new = _read_trips(ingested.get(key, b""))
        if new is None:
            action = "rejected" if key in ingested else "kept"
            trips = old or []
        elif old is None:
            action, trips = "inserted", new
        else:
            action = "kept" if published[key] == ingested[key] else "replaced"
            trips = new
        return *key, action, len(trips), _sum_non_null(trips, 4)

    assert_same_rows(rows, map(build_expected_row, published | ingested))


def trip_revision_diff(rows, db):
    files = dict(db.execute("FROM landing_files").fetchall())

    def diff_revisions(name):
        old = _read_trips(files[name + ".old"])
        new = _read_trips(files[name])
        if old is None or new is None:
            return name, False, None, None, None
        old, new = Counter(old), Counter(new)
        return name, True, (old & new).total(), (new - old).total(), (old - new).total()

    revised_files = [
        name for name in files if _parse_partition(name) and name + ".old" in files
    ]
    assert_same_rows(rows, map(diff_revisions, revised_files))


def trip_rows_clean(rows, db):
    expected = []
    for key, body in _landed_partitions(db).items():
        if (status := _validation_status(body)) != "ok":
            expected.append((*key, *[None] * len(TRIP_COLUMNS), 0, None, None, status))
        for trip, count in _count_valid_trips(key, body).items():
            expected.append((*key, *trip, count, *_duration_and_charge(trip), status))
    assert_same_rows(rows, expected)


def trip_quality_report(rows, db):
    def build_expected_row(key, body):
        rule_counts = Counter(
            _first_violated_rule(key, trip) for trip in _read_trips(body) or ()
        )
        status = _validation_status(body)
        clean_count = len(_count_valid_trips(key, body))
        counts = (
            rule_counts.total(),
            clean_count,
            rule_counts[None] - clean_count,
            *(rule_counts[rule] for rule in REJECTION_RULES),
        )
        return *key, status, status == "ok", *counts

    assert_same_rows(
        rows,
        [build_expected_row(key, body) for key, body in _landed_partitions(db).items()],
    )


def trip_dashboard_aggregates(rows, db):
    groups = defaultdict(list)
    unreadable_counts = Counter()
    for key, body in _published_partitions(db).items():
        file_group_keys = [
            ("overall", None, None, None, None, None, None),
            ("dataset", key[0], None, None, None, None, None),
            ("month", *key, None, None, None),
        ]
        unreadable_counts.update(
            dict.fromkeys(file_group_keys, int(_validation_status(body) != "ok"))
        )
        for trip in _read_trips(body) or ():
            pickup_at, _, zone, *_ = trip
            weekday_hour = (
                (pickup_at.isoweekday(), pickup_at.hour) if pickup_at else (None, None)
            )
            zone_key = ("zone", key[0], None, None, zone, None, None)
            for group_key in (
                *file_group_keys,
                zone_key,
                ("hour_of_week", None, None, None, None, *weekday_hour),
            ):
                groups[group_key].append((key, trip))

    def compute_metrics(raw):
        valid = [
            (key, trip) for key, trip in raw if not _first_violated_rule(key, trip)
        ]
        clean = [
            (*_duration_and_charge(trip), trip[3], trip[0]) for _, trip in set(valid)
        ]
        avg_seconds, avg_charge, avg_distance = (
            fmean(values) if (values := _known(clean, index)) else None
            for index in range(3)
        )
        revenue = _sum_non_null(clean, 1)
        pickups = _known(clean, 3) or [None]
        return (
            *(len(raw), len(raw) - len(valid), len(valid) - len(clean), len(clean)),
            *(len(_known(clean, 1)), revenue and round(revenue, 2)),
            *(
                avg_charge,
                avg_distance,
                avg_seconds and avg_seconds / 60,
                min(pickups),
                max(pickups),
            ),
        )

    group_keys = {*groups, *unreadable_counts}
    assert_same_rows(
        rows,
        [
            (*k, unreadable_counts.get(k), *compute_metrics(groups[k]))
            for k in group_keys
        ],
    )


def trip_etl_run(rows, db):
    denied_keys = {
        row["object_key"]
        for row in _query_rows(db, "FROM store_faults WHERE refused = 'put'")
    }
    responses = _first_run_responses(db)

    def build_expected_row(partition):
        key = partition["data_type"], partition["year"], partition["month"]
        error_type, content = responses.get(partition["url"], ("missing_file", None))
        if error_type or f"data/{partition['rel_path']}" in denied_keys:
            return *key, error_type or "upload_failed", None, None, 0, None
        checksum = sha256(content)
        clean = list(_count_valid_trips(key, content))
        if _validation_status(content) != "ok":
            return *key, "corrupt_file", checksum, None, 0, None
        if f"clean/{partition['rel_path']}" in denied_keys:
            return *key, "upload_failed", checksum, None, 0, None
        return *key, "loaded", checksum, len(clean), len(clean), _sum_non_null(clean, 4)

    assert_same_rows(
        rows,
        map(
            build_expected_row, _query_rows(db, get_equivalent_sql("partition_locate"))
        ),
    )


def _query_rows(db, sql):
    result = db.execute(sql)
    columns = [field[0] for field in result.description]
    return [dict(zip(columns, row)) for row in result.fetchall()]


def _read_events(db):
    return _query_rows(
        db, "SELECT DISTINCT * FROM transfer_log ORDER BY event_at, event_id"
    )


def _successful_transfers(db):
    return [
        event
        for event in _read_events(db)
        if event["status"] in ("downloaded", "uploaded")
    ]


def _group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def _parse_partition(name, prefix=""):
    match = re.fullmatch(
        prefix + r"([^/]+)/\1_tripdata_(\d{4})-(0[1-9]|1[0-2])\.parquet", name
    )
    return match and (match[1], int(match[2]), int(match[3]))


def _landed_partitions(db):
    files = db.execute("FROM landing_files").fetchall()
    return {key: body for name, body in files if (key := _parse_partition(name))}


def _published_partitions(db):
    objects = db.execute("FROM store_objects").fetchall()
    return {
        key: body
        for name, body, _ in objects
        if (key := _parse_partition(name, "data/"))
    }


def _first_run_responses(db):
    """Map each URL to the error type (or None) and content of its response in the first run."""

    def classify_error(http_status, error_class, **_):
        if 400 <= (http_status or 0) < 600:
            return "missing_file" if http_status == 404 else "http_error"
        if error_class is not None:
            return "network_error" if error_class in NETWORK_ERRORS else "unknown"
        return None

    responses = _query_rows(
        db, "FROM origin_responses WHERE from_run <= 1 ORDER BY from_run"
    )
    return {
        row["url"]: (classify_error(**row), row["content"] or b"") for row in responses
    }


def _ingested_files(db):
    ingested = {}
    for url, (error_type, content) in _first_run_responses(db).items():
        filename = url.removeprefix("https://origin.example/trip-data/")
        if not error_type and (key := _parse_partition(f"{filename[:-25]}/{filename}")):
            ingested[key] = content
    return ingested


def _inspect_parquet(content):
    if not content:
        return "empty", None, None
    if not content.startswith(b"PAR1"):
        return "not_parquet", None, None
    if len(content) < 12 or not content.endswith(b"PAR1"):
        return "truncated", None, None
    try:
        metadata = pq.read_metadata(io.BytesIO(content))
    except (pa.ArrowException, OSError):
        return "bad_footer", None, None
    return "ok", metadata.num_rows, ",".join(metadata.schema.to_arrow_schema().names)


def _validation_status(content):
    status = _inspect_parquet(content)[0]
    return "bad_pages" if status == "ok" and _read_trips(content) is None else status


def _read_trips(content):
    try:
        parquet = pq.ParquetFile(io.BytesIO(content))
        trips = parquet.read(
            [
                name
                for name in parquet.schema_arrow.names
                if name.lower() in TRIP_COLUMNS
            ]
        )
    except (pa.ArrowException, OSError):
        return None
    trips = trips.rename_columns([name.lower() for name in trips.column_names])
    return [
        tuple(trip.get(name) for name in TRIP_COLUMNS) for trip in trips.to_pylist()
    ]


def _known(trips, index):
    return [trip[index] for trip in trips if trip[index] is not None]


def _sum_non_null(trips, index):
    return math.fsum(values) if (values := _known(trips, index)) else None


def _first_violated_rule(partition_key, trip):
    pickup_at, dropoff_at, _, *amounts = trip
    if pickup_at is None:
        return "missing_pickup"
    amounts = [amount for amount in amounts if amount is not None]
    violations = (
        (pickup_at.year, pickup_at.month) != partition_key[1:],
        dropoff_at is not None and dropoff_at < pickup_at,
        not all(map(math.isfinite, amounts)),
        any(amount < 0 for amount in amounts),
    )
    return next(
        (rule for rule, violated in zip(REJECTION_RULES[1:], violations) if violated),
        None,
    )


def _count_valid_trips(partition_key, content):
    """Count the occurrences of each valid trip. Adding 0.0 normalizes -0.0 to 0.0."""
    return Counter(
        tuple(value + 0.0 if isinstance(value, float) else value for value in trip)
        for trip in _read_trips(content) or ()
        if not _first_violated_rule(partition_key, trip)
    )


def _duration_and_charge(trip):
    pickup_at, dropoff_at, _, _, fare, surcharge = trip
    charge = None if fare is None else fare + (surcharge or 0)
    return dropoff_at and int((dropoff_at - pickup_at).total_seconds()), charge
