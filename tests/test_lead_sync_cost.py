"""Test that a batch of leads is read once and looks up only referenced calls, not whole shards."""

from __future__ import annotations

import pytest

from pledgeline.sources.tables import Tables
from pledgeline.streaming.report import LeadSync
from pledgeline.streaming.shards import (
    KEYS_PER_SHARD_SETTING,
    NUM_SHARDS,
    ShardedLookup,
    shard_by_key,
)
from tests.support import configured, counted_work, frame, tuples, write_tables
from tests.test_report import LEAD
from tests.test_report import BASE_TABLES as ONE_DONOR

NUM_CALLS = 5_000


def test_batch_does_not_shuffle_unrelated_calls(spark, tmp_path):
    calls = [*ONE_DONOR["calls"], *({"call_pk": 10_000 + n} for n in range(NUM_CALLS))]
    tables = Tables.from_folder(
        spark, write_tables(tmp_path / "in", ONE_DONOR | {"calls": calls})
    )
    job = LeadSync(tables, str(tmp_path / "stream"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        (first_row,) = job.report_for(tables["leads"], 0).collect()
        with counted_work(spark) as metrics:
            (second_row,) = job.report_for(tables["leads"], 1).collect()
    assert first_row.agent_name and second_row.agent_name == first_row.agent_name
    assert metrics["shuffled"] < NUM_CALLS / 10


def test_batch_reads_leads_once_and_avoids_full_shard_scan(spark, tmp_path):
    calls = [*({"call_pk": n} for n in range(200_000, 10, -1)), *ONE_DONOR["calls"]]
    leads = [LEAD, *({"lead_pk": -n} for n in range(30_000))]
    folder = write_tables(tmp_path / "in", ONE_DONOR | {"calls": calls, "leads": leads})
    tables = Tables.from_folder(spark, folder)
    job = LeadSync(tables, str(tmp_path / "stream"))
    job.report_for(tables["leads"], 0)
    with counted_work(spark) as metrics:
        (row,) = job.report_for(tables["leads"], 1).collect()
    assert row.agent_name
    assert metrics["read"] < 2 * len(leads)


@pytest.mark.parametrize(
    "wanted",
    [[], [None], [None, -1, 3, 3, 7, 10 * NUM_SHARDS + 5, 2**63 - 1], range(0, 500, 7)],
    ids=["empty", "null", "odd", "many shards"],
)
def test_sharded_lookup_returns_all_rows_for_requested_keys(spark, wanted):
    stored_keys = [None, 3, 10 * NUM_SHARDS + 5, 2**63 - 1, *range(-20, 400)]
    source_df, keys_df = (
        frame(spark, "key bigint", zip(values)) for values in (stored_keys, wanted)
    )
    with configured(spark, {KEYS_PER_SHARD_SETTING: 10}):
        lookup = ShardedLookup(source_df, "key", shard_by_key(spark, "key"), "keys")
    assert tuples(lookup.around(keys_df).join(keys_df, "key")) == tuples(
        source_df.join(keys_df, "key")
    )
