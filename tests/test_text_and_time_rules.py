"""Rules at the edges: one trailing newline, exact object ids, and times that no session zone shifts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from treeline.functions.columns import OID_PATTERN, content_lines
from treeline.plans.refs import branch_staleness
from treeline.streaming.push_events import push_rates_from_events


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_object_id_has_no_trailing_newline(spark):
    # Made-up ids.
    rows = spark.createDataFrame([("a" * 40,), ("a" * 40 + "\n",), ("a" * 39,)], "id string")
    assert [r[0] for r in rows.select(F.col("id").rlike(OID_PATTERN)).collect()] == [True, False, False]


def test_only_one_carriage_return_is_dropped(spark):
    row = spark.createDataFrame([("a\r\r\nb\r\n",)], "c string").select(content_lines("c", strip_cr=True)).first()
    assert row[0] == ["a\r", "b"]


def test_staleness_does_not_depend_on_the_session_zone(spark, sf001):
    rows = lambda: sorted(map(tuple, branch_staleness(spark, sf001).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    here = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows() == here
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_hour_of_a_push_is_as_stored(spark, new_york):
    # 02:30 does not exist in New York on this day.
    at = dt.datetime(2024, 3, 10, 2, 30, 12, 345678)
    events = spark.createDataFrame([(1, "r", "x", "c", at)], "repo_id long, ref_name string, pusher string, new_commit_id string, pushed_at timestamp_ntz")
    assert push_rates_from_events(events).first()["window_start"] == dt.datetime(2024, 3, 10, 2)
