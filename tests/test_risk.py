"""Commit measures and scored commits against plain Python, and the model against held-out commits."""

from __future__ import annotations

import os
import re

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.replay import Replay
from treeline.operators.graph import materialize
from treeline.plans.risk import MEASURES, commit_measures, commit_risk_model, labelled_measures, learn_risk, with_risk
from treeline.sources.tables import Tables


def test_measures_count_earlier_days_only(spark):
    r = Replay("sf0.01")
    day = {c: x["committed_at"].date() for c, x in r.commits.items()}
    fix = {c: int("fix" in (x["message"] or "").lower()) for c, x in r.commits.items()}
    author = {c: (x["author_email"] or "").strip().lower() or "name:" + x["author_name"].strip().lower() for c, x in r.commits.items()}
    by_author, by_file = {}, {}
    for c in r.commits:
        by_author.setdefault(author[c], []).append(c)
        for path, x in r.changes.get(c, {}).items():
            by_file.setdefault((x["repo_id"], path), []).append(c)
    got = {x.commit_id: tuple(x[m] for m in MEASURES) for x in commit_measures(Tables(spark, r.root)).collect()}
    assert got.keys() == r.commits.keys()
    for c, x in r.commits.items():
        rows = r.changes.get(c, {})
        earlier = [o for p, row in rows.items() for o in by_file[row["repo_id"], p] if day[o] < day[c]]
        assert got[c] == (
            len(rows),
            len({os.path.dirname(p) for p in rows}),
            sum(row["lines_added"] or 0 for row in rows.values()),
            sum(row["lines_deleted"] or 0 for row in rows.values()),
            len(earlier),
            sum(fix[o] for o in earlier),
            sum(day[o] < day[c] for o in by_author[author[c]]),
            fix[c],
            int(len(x["parent_ids"]) > 1),
        )


def test_every_own_commit_of_open_requests_is_scored(spark):
    r = Replay("sf0.01")
    want = set()
    for m in r.rows("merge_requests"):
        if m["state"] == "open":
            held = r.held.get(m["repo_id"], set())
            own = r.ancestry(m["source_commit_id"], held) - r.ancestry(m["target_commit_id"], held)
            want |= {(m["mr_id"], c) for c in own}
    rows = commit_risk_model(spark, r.root).collect()
    assert want and len(rows) == len(want) and {(x.mr_id, x.commit_id) for x in rows} == want
    assert all((x.risk is None) == (x.commit_id not in r.commits) and 0 <= (x.risk or 0) <= 1 for x in rows)


def test_model_ranks_held_out_commits(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    labelled = materialize(labelled_measures(t, materialize(commit_measures(t))))
    held_out = F.crc32(F.col("commit_id").cast("binary")) % 4 == 0
    scored = with_risk(labelled.filter(held_out), learn_risk(labelled.filter(~held_out)))
    assert BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="is_risky").evaluate(scored) > 0.7


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], ", ".join(f"{m} long" for m in MEASURES) + ", is_risky double")
    assert learn_risk(none) is None and with_risk(none, None).columns == [*none.columns, "risk"]


def test_changes_are_not_joined_to_totals_of_their_files(spark, sf001):
    plan = commit_measures(Tables(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and not re.search(r"Join [^\n]*path#", plan)
