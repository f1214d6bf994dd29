"""Near-duplicate groups against a brute-force comparison of all pairs, and odd rows."""

from __future__ import annotations

import random

import pytest

from orderlens.llm import near_dedup


def brute_force(texts: dict[int, str | None], percent: int) -> dict[int, tuple[int, int, bool]]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def made_up_texts() -> dict[int, str | None]:
    """Texts made up for the test: chains of edits, copies in other case, and odd ones."""
    rng = random.Random(3)
    texts: dict[int, str | None] = {}
    for base in range(6):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice([60, 200, 400]))]
        for step in range(7):
            texts[100 * base + 7 * step % 50] = " ".join(words)
            for _ in range(rng.choice([0, 1, 3])):
                words[rng.randrange(len(words))] = f"x{rng.randrange(900)}"
    texts |= {700: None, 701: "", 702: " \t\n", 703: "one two", 704: "One  TWO", 705: "one two three", 706: "É a b c d e", 707: "é a b c d e"}
    texts |= {708: "a b c d e", 709: "a b c d e a b c d e a b c d e", 710: "one two"}
    return texts


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_brute_force(spark, percent):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, component string")
    rows = near_dedup.near_duplicates(docs.repartition(5), percent=percent).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == brute_force(texts, percent)
    assert len(rows) == len(texts)


def test_clusters_cut_into_blocks_give_the_same_groups(spark, monkeypatch):
    texts = made_up_texts()
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 3)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_dedup.near_duplicates(docs).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == brute_force(texts, 80)


def test_rows_without_id_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    rows = sorted(near_dedup.near_duplicates(docs).collect(), key=str)
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0
