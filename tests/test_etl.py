import io
from datetime import datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest

from lakeferry import run_etl
from lakeferry.operators.catalog import get_requested_partitions, create_request_df
from lakeferry.plans.etl import CleanedFileTables
from lakeferry.runtime import settings
from tests.helpers import answer, as_dict, make_recorded_origin, path, table
from tests.odd_snapshot import parquet_bytes

JANUARY = datetime(2024, 1, 5)
RAW_FIELDS = "data_type string, year int, month int, source string, raw_checksum string"


def test_refresh_atomically_replaces_rejected_trips_for_revised_files_only(
    spark, mirror, store
):
    def write_and_refresh(**fares):
        for data_type, fare in fares.items():
            store.put(
                data_type,
                [parquet_bytes({"pickup_at": [JANUARY], "fare": [fare]})],
                None,
            )
        raw_files = [
            (data_type, 2024, 1, data_type, str(fare))
            for data_type, fare in fares.items()
        ]
        cleaned_tables.refresh(table(spark, RAW_FIELDS, raw_files), store)

    def collect_rejected():
        return sorted(cleaned_tables.rejected().select("data_type", "fare").collect())

    def get_rejected_files(data_type):
        input_files = cleaned_tables.rejected(f"data_type = '{data_type}'").inputFiles()
        return {file for file in input_files if "/cleaning=" in file}

    cleaned_tables = CleanedFileTables(mirror)
    assert collect_rejected() == []
    write_and_refresh(green=-1.0, red=-2.0, yellow=-3.0)
    initial_files = get_rejected_files("green")

    with mock.patch.object(
        cleaned_tables.files, "commit", side_effect=OSError
    ), pytest.raises(OSError):
        write_and_refresh(red=2.0, yellow=-4.0)
    assert collect_rejected() == [("green", -1.0), ("red", -2.0), ("yellow", -3.0)]

    write_and_refresh(red=2.0, yellow=-4.0)
    assert collect_rejected() == [("green", -1.0), ("yellow", -4.0)]
    assert initial_files and get_rejected_files("green") == initial_files
    assert get_rejected_files("yellow").isdisjoint(initial_files)


def test_outcomes_are_computed_without_scanning_publish_ledger(
    spark, mirror, store, scratch
):
    origin = make_recorded_origin(
        spark, answer(1, parquet_bytes({"pickup_at": [JANUARY]}))
    )
    partitions_df = get_requested_partitions(
        create_request_df(spark, "yellow", 2024, 2024, 2)
    )
    outcomes_df = run_etl(mirror, origin, store, partitions_df, scratch / "warehouse")
    assert not [
        file
        for file in outcomes_df.inputFiles()
        if mirror.publish_ledger.folder.path in file
    ]
    assert as_dict(outcomes_df, "month", "outcome") == {1: "loaded", 2: "missing_file"}
