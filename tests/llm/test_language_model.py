"""The hidden Markov language model against plain sums, and what it learns from and keeps apart."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import hmm_lm

ODD_TEXTS = [None, "", " \n\t", "unseen words", "A a \u00c9 \u00e9 \u0130 a", "long " * 3000]


def made_up_docs() -> list[tuple[int, str | None]]:
    """Two languages that share no word, made up for the test, with some words seen once and odd texts."""
    texts = [" ".join(f"{'ab'[i % 2]}{(i * 7 + k * k) % 9 + (k % 3 == 0) * i % 5}" for k in range(40)) + f" once{i}" for i in range(80)]
    return [*enumerate(texts), *((80 + i, text) for i, text in enumerate(ODD_TEXTS))]


def scores(spark, docs) -> dict:
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n int, word string")
    return {r.doc_id: r for r in hmm_lm.score_texts(table.repartition(3), F.col("doc_id") % 5 == 4).collect()}


@pytest.fixture(params=[(60_000, 1_000_000), (6, 1_000_000), (6, 12)], ids=["own symbols", "classes", "joined classes"])
def table_sizes(request, monkeypatch):
    own, sent = request.param
    monkeypatch.setattr(hmm_lm, "OWN_SYMBOLS", own)
    monkeypatch.setattr(hmm_lm, "MOST_SENT", sent)


def test_base_score_equals_a_plain_count_and_the_model_beats_it(spark, table_sizes):
    docs = made_up_docs()
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or "")), None] for i, t in docs}
    counts = Counter(w for i, words in tokens.items() if i % 5 != 4 for w in words)
    total = sum(counts.values())
    rows = scores(spark, docs)
    assert len(rows) == len(docs)
    for i, words in tokens.items():
        expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert math.isclose(rows[i].base_score, expected, rel_tol=1e-9)
        assert (rows[i].held_out, rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (i % 5 == 4, len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isfinite(rows[i].score) and rows[i].score < 0
    held = [r for r in rows.values() if r.held_out and r.doc_id < 80]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 5 * len(held)


def test_scores_do_not_depend_on_partitions(spark):
    table = spark.createDataFrame(made_up_docs(), "doc_id long, text string")
    one, many = ({r.doc_id: r.score for r in hmm_lm.score_texts(table.repartition(n), F.col("doc_id") % 5 == 4).collect()} for n in (1, 7))
    assert all(math.isclose(one[i], many[i], rel_tol=1e-5) for i in one)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(4, "a b"), (9, None)], "doc_id long, text string")
    rows = sorted(hmm_lm.score_texts(docs, F.lit(True)).collect())
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [(3, 0, 0), (1, 0, 0)] and all(math.isfinite(r.score) for r in rows)
    assert hmm_lm.score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_recursions_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(1)
    model = hmm_lm.Model(rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet([1, 1, 1], 2).T)
    symbols = np.array([0, 2, 1, 1])
    total, by_state = 0.0, np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        chance = model.start[path[0]] * model.chances[symbols[0], path[0]]
        for t in range(1, 4):
            chance *= model.moves[path[t - 1], path[t]] * model.chances[symbols[t], path[t]]
        total += chance
        by_state[np.arange(4), path] += chance
    assert np.isclose(hmm_lm.log_likelihood(model, symbols, np.array([0, 4]))[0], np.log(total))
    start, moves, share = hmm_lm.state_shares(model, symbols, np.array([0, 4]), np.array([True]))
    assert np.allclose(share, by_state / total) and np.allclose(start, share[0]) and np.isclose(moves.sum(), 3)


def test_stretches_cut_every_text_alone():
    cuts, at_start = hmm_lm.stretches(np.array([0, 1, 601, 857]))
    assert cuts.tolist() == [0, 1, 257, 513, 601, 857] and at_start.tolist() == [True, True, False, False, True]
