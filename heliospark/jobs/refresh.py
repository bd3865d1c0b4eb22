"""The daily pipeline: load, transform, publish."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliospark.jobs.load import LoadReport, write_load
from heliospark.jobs.publish import PublishReport, prepare_snapshot, publish_snapshot
from heliospark.jobs.transform import update_marts
from heliospark.schemas import RAW_TABLES, RawTable
from heliospark.storage.site import SiteManifest, Site
from heliospark.storage.warehouse import Warehouse

CHANGE_LOG = "change_log"

_LAST_RUN = "last_refresh"


@dataclass(frozen=True)
class RefreshReport:
    """The load and publish reports for a refresh run."""

    loaded: LoadReport
    published: PublishReport


def refresh(
    warehouse: Warehouse,
    responses: DataFrame,
    site: Site,
    run_time: datetime,
    *,
    earlier: DataFrame | None = None,
    tables: Sequence[RawTable] = RAW_TABLES,
    strict: bool = False,
) -> RefreshReport:
    """Load the responses, update the views and marts, publish them, and append to the change log.

    All writes are staged and take effect in a single warehouse commit. A run that fails before the
    commit changes nothing, and its responses stay unprocessed. If a run fails just after the
    commit, the next run publishes the prepared snapshot.

    Args:
        earlier: Entries to import from another archive, in addition to the site's own.
        strict: Fail on malformed timestamps, before anything is committed.
    """
    run_no = _recover_last_run(warehouse, site) + 1

    def log_changes(changes: DataFrame) -> None:
        warehouse.append(CHANGE_LOG, changes.select(F.lit(run_no).alias("run_no"), "*"))

    load_report = write_load(warehouse, responses, tables)
    update_marts(warehouse, run_time, tables, strict=strict)
    manifest = prepare_snapshot(warehouse, site, earlier, log_changes)
    run_columns = F.lit(run_no).alias("run_no"), F.lit(manifest.to_json()).alias(
        "edition"
    )
    warehouse.write(
        _LAST_RUN, warehouse.spark.range(1, numPartitions=1).select(*run_columns)
    )
    warehouse.commit()
    return RefreshReport(load_report, publish_snapshot(warehouse, site, manifest))


def _recover_last_run(warehouse: Warehouse, site: Site) -> int:
    """Publish the last run's snapshot if it is still pending, and return that run's number."""
    if _LAST_RUN not in warehouse:
        return 0
    run_no, manifest_json = warehouse.read(_LAST_RUN).first()
    if site.is_next(manifest := SiteManifest.from_json(manifest_json)):
        site.publish(manifest)
    return run_no
