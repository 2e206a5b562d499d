"""Ranked search against its reference SQL and a plain version on small rows."""

import os

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from rowsift.llm import lexical_search
from rowsift.llm.queries import ranked_documents
from rowsift.llm.search_sql import BEST_DOCUMENTS


def by_sql(**tables):
    connection = duckdb.connect()
    for name, rows in tables.items():
        connection.register(name, rows)
    return sorted(connection.execute(BEST_DOCUMENTS).fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_best_documents_equal_the_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    tables = {name: pq.read_table(f"{path}/{name}.parquet") for name in ("documents", "benchmark")}
    assert sorted(map(tuple, ranked_documents(spark, path).collect())) == by_sql(**tables)


def test_odd_rows(spark, monkeypatch):
    texts = [(1, "Rain, and RAIN again"), (2, "rain"), (3, None), (4, ""), (5, "Straße_rain2 é"), (6, "--"), (7, "rain"), (None, "rain")]
    docs = spark.createDataFrame([(*row, "x") for row in texts], "doc_id long, text string, score string")
    items = spark.createDataFrame([(1, "rain RAIN"), (2, None), (2, "STRASSE straße"), (None, "again"), (3, "?"), (3, None)], "item_id long, text string")
    best = [(r.item_id, r["rank"], r.doc_id) for r in lexical_search.rank_documents(docs, items, best=2).collect()]
    assert sorted(best, key=str) == [(1, 1, 1), (1, 2, 2), (2, 1, 5), (None, 1, 1)]
    # With an automaton for a few characters, items are searched in several scans.
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 10)
    blocks = lexical_search.rank_documents(docs, items, best=2).collect()
    assert sorted(((r.item_id, r["rank"], r.doc_id) for r in blocks), key=str) == sorted(best, key=str)
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0


def test_board_keeps_ties_by_document(monkeypatch):
    monkeypatch.setattr(lexical_search, "_CELLS", 3)
    board = lexical_search.ItemScores(np.array([5]), [[0]], best=2)
    for doc in (9, 4, 7, 8, 1, 6):
        board.add(np.array([doc]), np.array([100]), [{0: 1}])
    assert board.top()[1].tolist() == [1, 4]
