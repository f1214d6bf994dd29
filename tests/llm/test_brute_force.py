"""Targets, slices, windows, digests and blocks of the corpus operators against plain restatements."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import tiktoken

from orderlens.llm import byte_bpe, mixture, near_dedup, winnowing


def test_targets_equal_resharing_step_by_step(spark):
    rng = random.Random(2)
    for _ in range(4):
        sizes = {s: int(10 ** rng.uniform(0, 5)) for s in ["a", "B", "é", "z", "b", None][: rng.randrange(1, 7)]}
        order = sorted(sizes, key=lambda s: (s is None, s or ""))
        weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
        left, open_, target = 1.5 * sum(sizes.values()), set(sizes), {}
        while True:
            level = left / sum(weight[s] for s in open_)
            full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
            if not full:
                break
            target |= {s: 2 * sizes[s] for s in full}
            left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full
        target |= {s: level * weight[s] for s in open_}
        found = mixture.target_words(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (3, 1, 2), 1.5)
        assert all(math.isclose(r.target, target[r.source]) for r in found.collect())


def test_no_slice_grows_with_low_weights():
    rng = np.random.default_rng(1)
    for weight in (1 / 11, 0.3, 1):
        key = rng.exponential(size=200_000) / weight
        assert np.bincount((key / (1 + key) * 100).astype(int)).max() < 7 * len(key) / 100


def test_windows_equal_a_plain_minimum():
    rng = np.random.default_rng(6)
    text = rng.integers(97, 100, 400).astype(np.uint8)
    # The hash of a gram does not depend on where it stands, so a text of one gram gives it.
    hashes = [winnowing.choose(text[i : i + winnowing.GRAM_BYTES])[1][0] for i in range(len(text) - winnowing.GRAM_BYTES + 1)]
    chosen = set()
    for i in range(len(hashes) - winnowing.WINDOW + 1):
        chosen.add(min(range(i, i + winnowing.WINDOW), key=lambda k: (hashes[k], -k)))
    at, found = winnowing.choose(text)
    assert at.tolist() == sorted(chosen) and found.tolist() == [hashes[i] for i in sorted(chosen)]


def test_round_trip_digests(spark):
    texts = [None, "", "Ünï 12345 don't\n\n x", "\U0001f600‍ <|endoftext|>", "word " * 5000]
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    plain = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in byte_bpe.round_trip_digests(docs).collect():
        text = texts[row.doc_id] or ""
        ids = plain.encode_ordinary(text)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), text)]
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), *digests)


def test_blocks_of_long_texts_find_the_same_groups(spark, monkeypatch):
    rng = random.Random(8)
    base = [str(rng.random()) for _ in range(400)]
    # One chain of near copies: neighbours share most shingles, the ends do not.
    rows = [(i, " ".join([f"x{i}-{k}" for k in range(8 * i)] + base[8 * i :])) for i in range(6)] + [(i, " ".join(base[: 390 + i])) for i in range(6, 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    whole = sorted(near_dedup.near_duplicates(docs).collect())
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 20_000)
    assert sorted(near_dedup.near_duplicates(docs).collect()) == whole
    assert Counter(r.component_id for r in whole)[0] > 20
