"""Push event stream jobs: current ref heads, hourly push rates, pusher sessions and late arrivals.

An event id names one event. Every job keeps one streaming state row per
event id: the event's first delivery (earliest ``received_at``, ties broken
by the remaining fields) and its number of deliveries. A redelivered event,
even one whose payload differs, updates that row instead of counting twice,
and a late event updates it whenever it arrives. State and source offsets
live in the checkpoint folder, so a stopped job resumes without losing or
repeating events. The final tables are batch roll-ups of that state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.columns import ZERO_OID
from treeline.operators.ordered import session_starts
from treeline.session import run_folder
from treeline.sources.store import write_version
from treeline.sources.tables import SCHEMAS, table_path
from treeline.streaming.updates import read_update_log, run_update_stream


def event_stream(spark: SparkSession, source: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """Push events read as a stream from parquet files at ``source``: a folder, a glob or one file.

    A batch takes files, in order of their age, up to ``batch_bytes``. Each batch opens the state of
    all events, so batches follow the size of what has arrived, not its number of files.
    """
    if source.endswith(".parquet"):
        # The file source watches folders or glob patterns; a pattern that
        # matches only this file reads a single-file table as a stream.
        source = f"{source[:-1]}[{source[-1]}]"
    return spark.readStream.schema(SCHEMAS["ref_updates"]).option("maxBytesPerTrigger", batch_bytes).parquet(source)


# ---------------------------------------------------------------- event state
EVENT_FIELDS = ["received_at", "pushed_at", "repo_id", "ref_name", "new_commit_id", "old_commit_id", "pusher"]


def first_delivery_state(events: DataFrame) -> DataFrame:
    """Streaming state: the first delivery of each event id and how often it was delivered."""
    return events.groupBy("event_id").agg(
        F.min(F.struct(*EVENT_FIELDS)).alias("e"), F.count(F.lit(1)).alias("deliveries")
    )


def events_from_state(state: DataFrame) -> DataFrame:
    """One row per distinct event, with the fields of its first delivery."""
    return state.select("event_id", *[F.col(f"e.{c}").alias(c) for c in EVENT_FIELDS], "deliveries")


def run_event_state(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Run the event-state stream over ``source`` and return the distinct events it holds."""
    agg = first_delivery_state(event_stream(spark, source))
    run_update_stream(agg, f"{work}/state_updates", f"{work}/checkpoint")
    return events_from_state(read_update_log(spark, f"{work}/state_updates", ["event_id"], agg.schema))


# ---------------------------------------------------------------- ref heads
def ref_heads_from_events(events: DataFrame) -> DataFrame:
    """Current head of every ref that is not deleted."""
    agg = events.groupBy("repo_id", "ref_name").agg(
        F.max(F.struct("pushed_at", "event_id", "new_commit_id")).alias("e"), F.count(F.lit(1)).alias("n_updates")
    )
    return agg.filter(F.col("e.new_commit_id") != ZERO_OID).select(
        "repo_id",
        "ref_name",
        F.col("e.new_commit_id").alias("head_commit_id"),
        F.col("e.pushed_at").alias("updated_at"),
        "n_updates",
    )


def run_ref_heads(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Bring the state up to date and write the current ref table, ``ref_heads`` in ``work``."""
    heads = ref_heads_from_events(run_event_state(spark, source, work))
    return spark.read.schema(heads.schema).parquet(write_version(heads, f"{work}/ref_heads"))


def ref_heads_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Current head commit of every branch and tag, maintained from the push event stream."""
    work = work or run_folder(spark, "ref_heads_stream")
    return run_ref_heads(spark, table_path(root, "ref_updates"), work)


# ---------------------------------------------------------------- push rates
def push_rates_from_events(events: DataFrame) -> DataFrame:
    # Cut off minutes and seconds as stored; truncating would pass through the session's time zone.
    past_hour = F.make_dt_interval(mins=F.minute("pushed_at"), secs=F.extract(F.lit("SECOND"), "pushed_at"))
    return events.groupBy("repo_id", (F.col("pushed_at") - past_hour).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("ref_name").alias("n_refs"),
        F.countDistinct(F.lower(F.trim(F.col("pusher")))).alias("n_pushers"),
        F.count(F.when(F.col("new_commit_id") == ZERO_OID, 1)).alias("n_deletes"),
    )


def run_push_rates(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Bring the state up to date and write the window table, ``push_rates`` in ``work``."""
    rates = push_rates_from_events(run_event_state(spark, source, work))
    return spark.read.schema(rates.schema).parquet(write_version(rates, f"{work}/push_rates"))


def push_rate_windows(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Pushes per repository and hour from the event stream; redeliveries count once, late events count."""
    work = work or run_folder(spark, "push_rate_windows")
    return run_push_rates(spark, table_path(root, "ref_updates"), work)


# ---------------------------------------------------------------- sessions
SESSION_GAP_SECONDS = 30 * 60


def sessions_from_events(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    keyed = events.select("event_id", "repo_id", "pushed_at", F.lower(F.trim(F.col("pusher"))).alias("pusher"))
    marked = session_starts(keyed, ["pusher"], "pushed_at", "event_id", gap_seconds, F.to_date("pushed_at"))
    return marked.groupBy("pusher", "session_start").agg(
        F.max("pushed_at").alias("session_end"),
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("repo_id").alias("n_repos"),
    )


def run_pusher_sessions(spark: SparkSession, source: str, work: str) -> DataFrame:
    return sessions_from_events(run_event_state(spark, source, work))


def pusher_sessions(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Activity sessions of each pusher, split by more than thirty idle minutes."""
    work = work or run_folder(spark, "pusher_sessions")
    return run_pusher_sessions(spark, table_path(root, "ref_updates"), work)


# ---------------------------------------------------------------- late arrivals
LATE_SECONDS = 3600


def late_events_from_events(events: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    lag = F.timestamp_diff("SECOND", F.col("pushed_at"), F.col("received_at"))
    return events.select(
        "event_id",
        "repo_id",
        "ref_name",
        "pushed_at",
        "received_at",
        lag.alias("lag_seconds"),
        (F.col("deliveries") - 1).alias("redeliveries"),
    ).filter(F.col("lag_seconds") > late_seconds)


def run_late_events(spark: SparkSession, source: str, work: str) -> DataFrame:
    return late_events_from_events(run_event_state(spark, source, work))


def late_push_events(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Push events that arrived more than an hour after they happened, with their delay."""
    work = work or run_folder(spark, "late_push_events")
    return run_late_events(spark, table_path(root, "ref_updates"), work)
