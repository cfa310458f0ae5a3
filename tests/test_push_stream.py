"""The push event stream takes many small files together and goes on where it stopped."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timedelta

from treeline.sources.tables import SCHEMAS
from treeline.streaming.push_events import run_event_state

START = datetime(2024, 1, 1)


def deliver(spark, folder: str, events: range, delay: int) -> None:
    """Write each made-up push event to a file of its own."""
    rows = [(i, 1, "refs/heads/main", "a", f"{i}-{delay}", "ann", START, START + timedelta(minutes=delay)) for i in events]
    spark.createDataFrame(rows, SCHEMAS["ref_updates"]).repartition(len(rows), "event_id").write.mode("append").parquet(folder)


def test_files_that_wait_are_read_in_one_batch_and_a_restart_adds_to_them(spark, tmp_path):
    source, work = str(tmp_path / "events"), str(tmp_path / "work")
    deliver(spark, source, range(12), delay=5)
    assert len(glob.glob(f"{source}/*.parquet")) > 3
    first = {r["event_id"]: (r["new_commit_id"], r["deliveries"]) for r in run_event_state(spark, source, work).collect()}
    assert first == {i: (f"{i}-5", 1) for i in range(12)}
    assert len(os.listdir(f"{work}/state_updates")) == 1

    # Events 8 to 11 come again with an earlier time of arrival, and four new ones with them.
    deliver(spark, source, range(8, 16), delay=1)
    second = {r["event_id"]: (r["new_commit_id"], r["deliveries"]) for r in run_event_state(spark, source, work).collect()}
    assert second == {i: (f"{i}-{1 if i >= 8 else 5}", 2 if 8 <= i < 12 else 1) for i in range(16)}
    assert len(os.listdir(f"{work}/state_updates")) == 2
