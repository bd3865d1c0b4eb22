"""Reconcile the stored tables against a refetch of historical dates, without modifying them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from heliospark.concurrency import run_concurrently
from heliospark.jobs.load import judged_once, quarantine_rejected, report_verdicts
from heliospark.plans.flatten import flatten
from heliospark.plans.loading import latest_versions
from heliospark.plans.reconciliation import Tables, get_covered_days, find_discrepancies
from heliospark.storage.scratch import materialize
from heliospark.storage.table_store import TableStore

FINDINGS = "findings"


def reconcile(stored: Tables, responses: DataFrame, store: TableStore) -> None:
    """Write discrepancies for all seven raw tables, and the rejected responses, in one commit."""
    with judged_once(responses) as validated:
        report_verdicts(validated)
        latest_dfs = [
            latest_versions(flatten(validated, table), table) for table in stored
        ]
        # Materializing gives Spark size statistics, so a small fetch is broadcast in history joins.
        writes = [
            partial(materialize, df)
            for df in (get_covered_days(validated), *latest_dfs)
        ]
        covered_days, *fetched = run_concurrently(store.spark, *writes)
        quarantine_rejected(store, validated)
    store.write(
        FINDINGS, find_discrepancies(stored, dict(zip(stored, fetched)), covered_days)
    )
    store.commit()
