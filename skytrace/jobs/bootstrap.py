"""Initial warehouse setup."""

from pyspark.sql import DataFrame

from skytrace.jobs.loads import backfill, load_csv
from skytrace.operators.csv_records import REGISTRY_CSV, TYPES_CSV
from skytrace.sources.warehouse import Warehouse
from skytrace.streaming.ingest import ingest_flat
from skytrace.streaming.runner import StreamJob, StreamOptions


def bootstrap(
    namespace: str,
    root: str,
    *,
    type_records: DataFrame,
    registry_records: DataFrame,
    archives: DataFrame,
    feed: DataFrame,
    options: StreamOptions,
) -> tuple[Warehouse, StreamJob]:
    """Create the tables, load both lookups, backfill history and start streaming ingestion.

    The loads append and are not idempotent, so run this only once. To resume the stream later,
    call ``ingest_flat`` with the warehouse's flat table and the same ``options``.
    """
    warehouse = Warehouse.create(feed.sparkSession, namespace, root)
    load_csv(type_records, TYPES_CSV, warehouse.types)
    load_csv(registry_records, REGISTRY_CSV, warehouse.registry)
    backfill(archives, warehouse.transponder)
    return warehouse, ingest_flat(feed, warehouse.transponder, options)
