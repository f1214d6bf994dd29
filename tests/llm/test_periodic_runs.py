"""Runs, Lyndon arrays and collapsed texts against plain restatements, with odd and very long texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from orderlens.llm import periodic_runs as pr


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, by trying every period."""
    runs = set()
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - i >= max(pr.LEAST_WORDS, 2 * q):
                runs.add((i, end + q - i, q))
            i = end + 1
    shortest = {(s, n): min(q for a, b, q in runs if (a, b) == (s, n)) for s, n, _ in runs}
    return sorted((s, n, q) for s, n, q in runs if shortest[s, n] == q)


def plain_collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_lyndon_array_equals_a_plain_search():
    rng = np.random.default_rng(3)
    for _ in range(300):
        s = rng.integers(0, rng.integers(1, 5), rng.integers(0, 25)).tolist()
        expected = [max(j - i for j in range(i + 1, len(s) + 1) if all(s[i:j] < s[k:j] for k in range(i + 1, j))) for i in range(len(s))]
        assert pr.lyndon_array(s) == expected


def made_up_texts() -> list[str | None]:
    rng = np.random.default_rng(9)
    texts: list[str | None] = [None, "", " \n\t", "one", "a " * 11, "a " * 12, "A a " * 6, "a\x0bb\x1cc " * 8]
    for i in range(250):
        words = rng.integers(0, [2, 3, 30, 1000][i % 4], rng.integers(0, 120)).astype(str).tolist()
        if i % 3 == 0 and words:
            a, p = rng.integers(0, len(words)), rng.integers(1, 30)
            words = words[:a] + [(words[a:] or ["z"])[k % min(p, len(words) - a)] for k in range(rng.integers(10, 150))] + words[:5]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    fibonacci = ["a", "a b"]
    while len(fibonacci[-1]) < 1200:
        fibonacci.append(fibonacci[-1] + " " + fibonacci[-2])
    return [*texts, fibonacci[-1], "x " * 3000, " ".join(str(i % 1000) for i in range(2999))]


@pytest.mark.parametrize("order", [1, -1])
def test_runs_equal_a_plain_search(spark, order):
    texts = made_up_texts()[::order]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start int")
    rows = {r.doc_id: r for r in pr.periodic_runs(docs.coalesce(1)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = plain_runs(words)
        assert sorted((r.start, r.length, r.period) for r in rows[i].runs) == expected
        assert rows[i].collapsed == plain_collapsed(words, expected)


def test_summary(spark):
    docs = spark.createDataFrame([(1, "x " + "a b c " * 5 + "y " + "k " * 15), (2, None)], "doc_id long, text string")
    first, second = sorted(pr.run_summary(docs).collect())
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(first) == (1, 2, 1, 15, 3, 5000, sha("1,15,3\n17,15,1\n"), sha("x a b c y k"))
    assert tuple(second) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert pr.run_summary(docs.limit(0)).count() == 0
