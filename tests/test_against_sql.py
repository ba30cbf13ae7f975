"""Every job with reference SQL returns the same rows as that SQL, on the
regular tables and on the small tables with nulls, repeats and orphans."""

from __future__ import annotations

import pytest

from callwise.plans import (
    accounts_jobs, analysis, generation, ledger_jobs, outreach, pipeline, reference_sql as ref, reports, streams,
)
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CASES = {
    "table_counts": (reports.table_counts, ref.TABLE_COUNTS_SQL),
    "product_mix": (reports.product_mix, ref.PRODUCT_MIX_SQL),
    "late_arrivals": (reports.late_arrivals, ref.LATE_ARRIVALS_SQL),
    "label_blind_check": (reports.label_blind_check, ref.LABEL_BLIND_CHECK_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    got = job(spark, path)
    expected = duck_for(path).execute(sql)
    cols = [d[0] for d in expected.description]
    assert got.columns == cols
    assert_same_rows(got.collect(), expected.fetchall(), cols)


MORE_CASES = {
    "bernoulli_sample": (ledger_jobs.bernoulli_sample, ref.BERNOULLI_SAMPLE_SQL),
    "input_checks": (ledger_jobs.input_checks, ref.INPUT_CHECKS_SQL),
    "ingest_txns": (ledger_jobs.ingest_txns, ref.INGEST_TXNS_SQL),
    "weighted_assign": (generation.weighted_assign, ref.WEIGHTED_ASSIGN_SQL),
    "day_spine": (generation.day_spine, ref.DAY_SPINE_SQL),
    "ordered_ids": (generation.ordered_ids, ref.ORDERED_IDS_SQL),
    "apply_account_updates": (accounts_jobs.apply_account_updates, ref.APPLY_ACCOUNT_UPDATES_SQL),
    "account_history": (accounts_jobs.account_history, ref.ACCOUNT_HISTORY_SQL),
}
CASES.update(MORE_CASES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(MORE_CASES))
def test_more_jobs_match_reference_sql(spark, name, folder):
    test_job_matches_reference_sql(spark, name, folder)


PLAN_CASES = {
    "stream_txn_ingest": (streams.stream_txn_ingest, ref.STREAM_TXN_INGEST_SQL),
}
CASES.update(PLAN_CASES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PLAN_CASES))
def test_runs_and_streams_match_reference_sql(spark, name, folder):
    test_job_matches_reference_sql(spark, name, folder)
