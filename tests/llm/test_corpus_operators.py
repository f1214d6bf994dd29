"""Corpus operators against plain restatements, exact round trips and known cases, with odd rows."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from orderlens.llm import byte_bpe, html_text, id_files, mixture, quality, url_lists, vector_dedup, winnowing

ODD_TEXTS = [None, "", " \t\n", "one", "Don't  STOP 12½　é ß İ́ <|endoftext|>", "a\nb" * 3000, "\U0001f600‍x $$$ !!", "same text", "same text"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Texts made up for the test, beside columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 3 else f"s{i % 2}", i, "x", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, row string, n long")


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(spark, odd_docs):
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    plain = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    encoded = byte_bpe.encode_documents(odd_docs)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: plain.encode_ordinary(t or "") for i, t in enumerate(ODD_TEXTS)}
    assert {r.doc_id: bytes(r.data).decode() for r in byte_bpe.decode_documents(encoded).collect()} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert byte_bpe.encode_documents(odd_docs.limit(0)).count() == 0


def test_id_files_round_trip(spark, odd_docs, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], id_files.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    id_files.write_ids(id_files.tokenize(odd_docs.repartition(4)), str(tmp_path / "ids"))
    start = 0
    for row in sorted(id_files.read_ids(spark, str(tmp_path / "ids")).collect()):
        expected = tokenizer.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [id_files.END_ID]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(expected), expected)
        start += len(expected)


def test_words_have_the_ids_of_the_whole_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], id_files.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        table = id_files.word_table(file.read())
    letters = [chr(code) for code in range(0x21, 0x180) if not chr(code).isspace()]
    words = [*letters, *(f"a{c}b{c}" for c in letters), *(f"na{c}ve{mark}" for c in letters for mark in (".", "'s", "!?", "(x)"))]
    for _ in range(2):
        ids, begins = table.tokenize([[word.encode().lower() for word in words]] * 2)
        expected = [i for e in tokenizer.encode_batch(words, add_special_tokens=False) for i in e.ids]
        assert ids.tolist() == expected * 2 and begins.tolist() == [0, len(expected), 2 * len(expected)]


def test_code_lengths_are_limited_and_optimal():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21])
    assert sorted(id_files.code_lengths(counts)) == [1, 2, 3, 4, 5, 6, 7, 7]
    steep = id_files.code_lengths(np.array([2**k for k in range(40)]))
    assert steep.max() == id_files.MOST_BITS and sum(2.0**-n for n in steep.tolist()) <= 1


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (5 + i % 7), ["a", "b", "c", None][i * i % 4 if i % 3 else 0]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixture.mix_sources(docs)
    again = mixture.mix_sources(docs.repartition(3))
    assert sorted(mixed.collect()) == sorted(again.collect())
    sums = mixed.groupBy("source_size").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")).collect()
    assert all(abs(r.taken - r.target) <= 6 and r.target <= 2 * r.source_size for r in sums)
    assert mixed.where("taken > 2 * size").count() == 0 and mixture.mix_sources(docs.limit(0)).count() == 0


def test_mix_with_odd_rows(spark, odd_docs):
    rows = mixture.mix_sources(odd_docs).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len((t or "").encode().split()) for i, t in enumerate(ODD_TEXTS)}


def test_quality_scores_hold_out_labels(spark):
    # Made up for the test: good texts are words, poor ones are mostly symbols.
    docs = spark.createDataFrame([(i, "plain words here " * 5 if i % 3 else "$$ ## %% x" * 6) for i in range(300)] + [(300, None)], "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 5 == 1, None).when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality"))
    rows = quality.quality_scores(docs, labels, F.col("doc_id") % 4 == 2).where("doc_id < 300").collect()
    assert all(r.predicted == (r.doc_id % 3 > 0) and 0 <= r.score <= 1 for r in rows) and len(rows) == 300
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0), F.lit(False)).collect()} == {0.5}


def test_isotonic_regression():
    assert quality.isotonic(np.array([0.0, 2.0, 1.0, 3.0]), np.array([1, 1, 3, 1])).tolist() == [0, 1.25, 1.25, 3]


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_VECTORS", 20)
    monkeypatch.setattr(vector_dedup, "BLOCK_VECTORS", 15)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(150, 6))
    x[50:] = x[rng.integers(0, 50, 100)] + rng.normal(size=(100, 6)) * 0.15
    x[140:] = x[0]
    odd = [(200, None), (201, []), (202, [0.0] * 6), (203, [float("nan")] * 6), (204, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (205, [1e300] * 6), (206, [1e-300] * 6)]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= vector_dedup.THRESHOLD
    reach = np.linalg.matrix_power(near.astype(float), 1) > 0
    for _ in range(8):
        reach = reach.astype(float) @ reach > 0
    rows = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(vectors).collect()}
    assert [rows[i].n_links for i in range(150)] == (near.sum(axis=1) - 1).tolist()
    assert [rows[i].component_id for i in range(150)] == reach.argmax(axis=1).tolist()
    assert [rows[i].n_links for i in range(200, 207)] == [0, 0, 0, 0, 0, 1, 1]


def test_url_lists_hold_as_of_the_fetch(spark):
    def day(n):
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)

    entries = spark.createDataFrame(
        [("a", "bad.org", "block", day(10)), ("a", "bad.org", "allow", day(100)), ("b", "ok.bad.org", "allow", day(20)), ("a", None, "block", day(1)), ("a", "bad.org", "block", day(200))],
        "list_name string, domain string, action string, listed_at timestamp",
    )
    cases = [("http://x.bad.org/p", 9, False), ("http://x.bad.org/p", 10, True), ("http://X.BAD.org/", 99, True), ("http://bad.org", 100, False), ("http://ok.bad.org", 30, False),
             ("http://bad.org", 900, True), ("http://notbad.org", 50, False), ("no url", 50, False), (None, 50, False)]
    captures = spark.createDataFrame([(i, u, day(n), "x") for i, (u, n, _) in enumerate(cases)] + [(90, "http://bad.org", None, "x")], "page_id long, url string, fetched_at timestamp, domain string")
    rows = {r.page_id: r.blocked for r in url_lists.filter_captures(captures, entries).collect()}
    assert rows == {i: b for i, (_, _, b) in enumerate(cases)} | {90: False}
    assert url_lists.filter_captures(captures.limit(0), entries).count() == 0


def test_winnowing_guarantee_ties_and_odd_texts(spark, odd_docs):
    rng = np.random.default_rng(4)
    passage = rng.integers(97, 122, winnowing.GRAM_BYTES + winnowing.WINDOW - 1).astype(np.uint8)
    a, b = (np.concatenate([rng.integers(65, 90, n).astype(np.uint8), passage, rng.integers(48, 57, n).astype(np.uint8)]) for n in (200, 333))
    assert set(winnowing.choose(a)[1]) & set(winnowing.choose(b)[1])
    at, hashes = winnowing.choose(np.full(500, 97, np.uint8))
    assert at[0] == winnowing.WINDOW - 1 and len(set(hashes)) == 1
    back = winnowing.read_fingerprint(winnowing.write_fingerprint(*winnowing.choose(a)))
    assert np.array_equal(back[0], winnowing.choose(a)[0]) and np.array_equal(back[1], winnowing.choose(a)[1])
    rows = {r.doc_id: r for r in winnowing.fingerprints(odd_docs, "text", ["doc_id"], compare={"row": "near"}).collect()}
    assert rows[7].fingerprint == rows[8].fingerprint and rows[0].fingerprint == rows[1].fingerprint == "" and rows[0].near == 0


def test_main_text_of_pages(spark):
    # Pages made up for the test.
    marked = "<nav>Menu</nav><article><h1>Head</h1><p>A &amp; b<br>c<p>Short.<div class='ad'>Buy!</div><p>End</article><section id=comments><p>Nice!</section>"
    plain = "<div id='top-menu'><a href=x>Home</a></div><div><p>" + "Long text of a story. " * 9 + "</p><p>Short.</p><p>" + "More of it. " * 9 + "</p></div><div class='cookie-notice'>Cookies</div><div class=footer>End</div>"
    pages = spark.createDataFrame([(0, marked), (1, plain), (2, None), (3, ""), (4, "<nav>only</nav>"), (5, "a < b")], "page_id long, html string")
    rows = {r.page_id: r.text for r in html_text.extract_text(pages, keep=("page_id",)).collect()}
    assert rows[0] == "Head\nA & b c\nShort.\nEnd"
    assert rows[1].split("\n")[1] == "Short." and len(rows[1].split("\n")) == 3
    assert [rows[i] for i in range(2, 6)] == ["", "", "", "a < b"]


def test_windows_find_the_text_beside_a_marked_teaser():
    # Pages made up for the test.
    story = ["A long line of the story. " * 6, "Short.", "And so it ends, after a while. " * 5]
    paragraphs = "".join(f"<p>{line}</p>" for line in story)
    teaser = "<article><a href=x>Next story</a></article>"
    expected = "\n".join(line.strip() for line in story)
    assert html_text.main_text(f"<div>{paragraphs}</div><p><a href=y>More</a></p><p><a href=y>More</a></p>{teaser}") == expected
    assert html_text.main_text(f"<p>Before</p><article><p>By</p><p>A</p><p>B</p><p>C</p>{paragraphs}</article><p>After</p>") == "By\nA\nB\nC\n" + expected


def test_names_of_wrappers_do_not_drop_the_article():
    # Pages made up for the test.
    for page in (
        "<article class='post has-sidebar'><p>Text</article>",
        "<div class='content-sidebar-wrap'><article><p>Text</article></div>",
        "<div class='sidebar'><article><p>Text</article></div>",
        "<form id=aspnet><main><p>Text</main></form>",
        "<article class=comments><p>Text</article><div class=comments><article>Ok</article></div>",
    ):
        assert html_text.main_text(page) == "Text"
    assert html_text.main_text("<article><p>Text<section id='related-work'><p>Others</section><div class='related'>Ad</div></article>") == "Text\nOthers"
