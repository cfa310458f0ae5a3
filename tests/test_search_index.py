"""How the search index is put together."""

from __future__ import annotations

import re

from treeline.plans import trees


def test_words_are_counted_where_their_text_is(spark, sf001, monkeypatch, capsys):
    plans = []
    monkeypatch.setattr(trees, "write_version", lambda df, table, write=trees.write_version: plans.append(df) or write(df, table))
    assert not trees.code_search_index(spark, sf001).isEmpty()
    plans[0].explain()
    assert not re.search(r"hashpartitioning\(blob_id#\d+, \D", capsys.readouterr().out)
