"""Mirror monthly data files from an HTTP origin into an object store using Spark."""

from lakeferry.plans.etl import run_etl
from lakeferry.plans.ingest import ingest, ingest_partitions, ingest_until_settled
from lakeferry.plans.mirror import Mirror, Run
from lakeferry.plans.publish import PublishRun, publish
from lakeferry.plans.recovery import rebuild_ledgers, restore_landing
from lakeferry.plans.replication import replicate
from lakeferry.plans.watch import OriginWatch
from lakeferry.sources.destinations import open_store
from lakeferry.sources.lease import LeaseHeld, LeaseLost
from lakeferry.sources.origin import HttpOrigin, RecordedOrigin
from lakeferry.sources.s3 import S3Store

__all__ = [
    "HttpOrigin",
    "LeaseHeld",
    "LeaseLost",
    "Mirror",
    "OriginWatch",
    "PublishRun",
    "RecordedOrigin",
    "Run",
    "S3Store",
    "ingest",
    "ingest_partitions",
    "ingest_until_settled",
    "open_store",
    "publish",
    "rebuild_ledgers",
    "replicate",
    "restore_landing",
    "run_etl",
]
