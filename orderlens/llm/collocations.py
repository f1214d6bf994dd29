"""Phrases whose words stand together more often than chance, found by direct-address tiling.

1. Words are counted per language. Those that occur often enough are symbols.
2. Pairs of neighbouring symbols are counted. The most frequent symbols are numbered by falling count, so
   a pair of them is a cell of a square that is cut into tiles: full tiles are counted by direct
   address, sparse ones as sorted cells. Pairs with a rarer symbol are counted as sorted hashes.
   Each task counts its texts, and Spark adds up the counts of equal pairs.
3. Pairs that occur often enough become symbols themselves, are ranked anew and paired with the next
   word, and so on up to the longest phrase. A phrase can only be frequent if all parts of it are,
   so each round counts little more than what it keeps.
4. Each phrase is scored by how much more often it occurs than its parts would meet by chance.

Tasks get two tables of fixed size with each round: the ranked symbols and a bitmap of the hashes of all
frequent ones. A hash that only seems frequent is counted and then dropped with the rare ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.text_bytes import BASE, LOWERED, U64, chunks, mix, word_bounds, word_hashes
from orderlens.session import staged

LEAST_COUNT = 100
MOST_WORDS = 5
MOST_PHRASES = 2000
NO_LANGUAGE = "und"
# Symbols with a number of their own, and the side of a tile.
RANKED = 1 << 15
TILE = 512
# A tile is counted by direct address when it has at least one pair for so many cells.
CELLS_PER_PAIR = 16
MARK_BITS = 1 << 26
# Words in which pairs are counted at once, about, and bytes of text read at once.
BLOCK_WORDS = 2_000_000
TEXT_BYTES = 1 << 22
ENDS_PIECE = np.isin(np.arange(256), [10, 11, 12, 13, *b".,;:!?"])
BETWEEN_WORDS = ENDS_PIECE | np.isin(np.arange(256), [9, 32])


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The symbol of a phrase from those of the phrases without its last and without its first word, or
    that of a word from its hash and its language."""
    with np.errstate(over="ignore"):
        return mix(left * U64(BASE) + right)


def _language_seeds(languages: pa.Array, known: dict[str, int]) -> np.ndarray:
    for name in languages.unique().to_pylist():
        data = np.frombuffer(name.encode() or b"\0", np.uint8)
        known.setdefault(name, int(word_hashes(data, np.array([0]), np.array([len(data)]))[0]))
    return np.array([known[name] for name in languages.to_pylist()], U64)


@dataclass
class Words:
    """The words of some texts: their bytes, and the text, piece and symbol of each word."""

    rows: pa.RecordBatch
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    piece: np.ndarray
    symbol: np.ndarray


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    seeds: dict[str, int] = {}
    for batch in batches:
        for part, data, offsets in chunks(batch, "text", TEXT_BYTES):
            with np.errstate(over="ignore"):
                starts, ends, first = word_bounds(data, offsets, BETWEEN_WORDS)
                text = np.repeat(np.arange(part.num_rows), np.diff(first))
                pieces = np.concatenate([[0], np.cumsum(ENDS_PIECE[data])])[starts] + text
                symbols = joined(word_hashes(data, starts, ends), _language_seeds(part.column("lang"), seeds)[text])
            yield Words(part, data, starts, ends, text, pieces, symbols)


def _counted(values: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The place of the first of each distinct value, and their counts or summed weights."""
    order = np.argsort(values, kind="stable")
    begins = np.flatnonzero(np.concatenate([[True], values[order[1:]] != values[order[:-1]]])) if len(order) else order
    return order[begins], np.diff(begins, append=len(order)) if weights is None else np.add.reduceat(weights[order], begins) if len(order) else weights


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for w in _words(batches):
        first, counts = _counted(w.symbol)
        raw = LOWERED.astype(np.uint8)[w.data].tobytes()
        words = pa.array([raw[a:b].decode() for a, b in zip(w.starts[first].tolist(), w.ends[first].tolist())], pa.string())
        languages = w.rows.column("lang").take(pa.array(w.text[first]))
        yield pa.record_batch([languages, words, pa.array(w.symbol[first].view(np.int64)), pa.array(counts)], ["lang", "word", "id", "n"])


class Frequent:
    """The most frequent symbols by rank, and a bitmap of the hashes of all frequent ones, in which some
    others seem to be."""

    def __init__(self, symbols: DataFrame):
        """``symbols`` has ``id`` and ``n``."""
        ranked = symbols.orderBy(F.col("n").desc(), "id").limit(RANKED).select("id").toArrow()
        self.by_rank = ranked.column("id").to_numpy().view(U64)
        self.ranks = np.argsort(self.by_rank)
        self.sorted = self.by_rank[self.ranks]
        mark = F.pmod("id", F.lit(MARK_BITS)) + 1
        rows = symbols.groupBy(F.bitmap_bucket_number(mark).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits")).collect()
        self.bits = np.zeros(MARK_BITS // 8, np.uint8)
        for row in rows:
            held = np.frombuffer(bytes(row.bits), np.uint8)
            self.bits[(row.bucket - 1) * len(held) : row.bucket * len(held)] = held

    def has(self, symbols: np.ndarray) -> np.ndarray:
        mark = symbols & U64(MARK_BITS - 1)
        return (self.bits[mark >> U64(3)] >> (mark & U64(7)).astype(np.uint8)) & 1 > 0

    def rank(self, symbols: np.ndarray) -> np.ndarray:
        """The rank of each symbol, -1 for one that has none."""
        if not len(self.sorted):
            return np.full(len(symbols), -1)
        at = np.minimum(np.searchsorted(self.sorted, symbols), len(self.sorted) - 1)
        return np.where(self.sorted[at] == symbols, self.ranks[at], -1)


def count_tiles(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks with their counts: full tiles by direct address, the others sorted."""
    side = RANKED // TILE
    tile = left // TILE * side + right // TILE
    cell = left % TILE * TILE + right % TILE
    full = np.bincount(tile, minlength=side * side) * CELLS_PER_PAIR >= TILE * TILE
    sparse = ~full[tile]
    place = tile[sparse] * TILE * TILE + cell[sparse]
    first, counts = _counted(place)
    found, numbers = [place[first]], [counts]
    for k in np.flatnonzero(full):
        cells = np.bincount(cell[tile == k], minlength=TILE * TILE)
        found.append(np.flatnonzero(cells) + k * TILE * TILE)
        numbers.append(cells[cells > 0])
    places = np.concatenate(found)
    tile, cell = places // (TILE * TILE), places % (TILE * TILE)
    return tile // side * TILE + cell // TILE, tile % side * TILE + cell % TILE, np.concatenate(numbers)


def _count_pairs(frequent: Frequent, words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts phrases of so many words whose first and last ``words - 1`` words are frequent phrases."""

    def count(symbols: np.ndarray, pieces: np.ndarray) -> pa.RecordBatch:
        for _ in range(words - 2):
            symbols = joined(symbols[:-1], symbols[1:])
        seems = frequent.has(symbols)
        at = np.flatnonzero(seems[:-1] & seems[1:] & (pieces[: len(symbols) - 1] == pieces[words - 1 :]))
        left, right = symbols[at], symbols[at + 1]
        ranks, next_ranks = frequent.rank(left), frequent.rank(right)
        addressed = (ranks >= 0) & (next_ranks >= 0)
        first_rank, second_rank, counts = count_tiles(ranks[addressed], next_ranks[addressed])
        left, right = left[~addressed], right[~addressed]
        first, more = _counted(joined(left, right))
        columns = [(frequent.by_rank[first_rank], left[first]), (frequent.by_rank[second_rank], right[first])]
        return pa.record_batch([*(pa.array(np.concatenate(c).view(np.int64)) for c in columns), pa.array(np.concatenate([counts, more]))], ["left", "right", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = pieces = 0
        for w in _words(batches):
            held.append((w.symbol, w.piece + pieces))
            size, pieces = size + len(w.symbol), pieces + (int(w.piece[-1]) + 1 if len(w.piece) else 0)
            if size >= BLOCK_WORDS:
                yield count(*(np.concatenate(x) for x in zip(*held)))
                held, size = [], 0
        if size >= words:
            yield count(*(np.concatenate(x) for x in zip(*held)))

    return run


def _name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (batch.column(c).to_numpy().view(U64) for c in ("left", "right"))
        yield pa.record_batch([pa.array(joined(left, right).view(np.int64)), *batch.columns], ["id", *batch.schema.names])


def _phrase(first: Column, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT, most_words: int = MOST_WORDS, most: int = MOST_PHRASES
) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` and ``score``.

    Words are runs without white space and the signs ``.,;:!?``, A-Z taken as a-z; a phrase crosses no
    sign and no line. ``a`` counts a phrase of 2 to ``most_words`` words, ``n`` all words of
    the language. Cutting the phrase in two, whose parts occur ``l`` and ``r`` times, scores
    ``1000 * a * n / (l * r)``, rounded down; the cut that scores least counts, the first of equal ones.
    Phrases that occur less than ``least`` times are left out, and so are those that occur only within
    one longer phrase. A null text has no words; a null language is ``und``.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).cast("string").alias("text"))
    counts = texts.mapInArrow(_count_words, "lang string, word string, id long, n long").groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))
    counts = staged(counts, "collocations")
    sizes = counts.groupBy(F.col("lang").alias("of")).agg(F.sum("n").cast("decimal(38,0)").alias("n"))

    levels = [staged(counts.where(F.col("n") >= least).select("id", "lang", F.array("word").alias("words"), F.col("n").alias("a")), "collocations")]
    kept = []
    for words in range(2, most_words + 1):
        parts = levels[-1]
        pairs = texts.mapInArrow(_count_pairs(Frequent(parts.select("id", F.col("a").alias("n"))), words), "left long, right long, n long")
        pairs = pairs.groupBy("left", "right").agg(F.sum("n").alias("a")).where(F.col("a") >= least).mapInArrow(_name, "id long, left long, right long, a long")
        first, last = parts.select(F.col("id").alias("left"), "lang", F.col("words").alias("start")), parts.select(F.col("id").alias("right"), F.element_at("words", -1).alias("end"))
        longer = pairs.join(first, "left").join(last, "right").select("id", "lang", F.concat("start", F.array("end")).alias("words"), "a", "left", "right")
        longer = staged(longer, "collocations")
        levels.append(longer)
        if words > 2:
            # A part that occurs as often as the whole occurs nowhere else.
            covered = longer.select(F.explode(F.array("left", "right")).alias("id"), "a")
            kept.append(parts.join(covered, ["id", "a"], "left_anti").select("lang", "words", "a"))
    kept.append(levels[-1].select("lang", "words", "a"))
    phrases, counted = kept[0], levels[0].select("lang", "words", "a")
    for more in kept[1:]:
        phrases = phrases.unionAll(more)
    for more in levels[1:-1]:
        counted = counted.unionAll(more.select("lang", "words", "a"))

    size = F.size("words")
    cuts = phrases.where(size > 1).withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", F.array_join("words", " ").alias("phrase"), "a", "k", _phrase(F.lit(1), F.col("k")).alias("first"), _phrase(F.col("k") + 1, size - F.col("k")).alias("rest"))
    counted = counted.select("lang", F.array_join("words", " ").alias("part"), F.col("a").alias("times"))
    cuts = cuts.join(counted.withColumnsRenamed({"part": "first", "times": "l"}), ["lang", "first"]).join(counted.withColumnsRenamed({"part": "rest", "times": "r"}), ["lang", "rest"])
    wide = {c: F.col(c).cast("decimal(38,0)") for c in "alr"}
    cuts = cuts.join(F.broadcast(sizes), F.col("lang") == F.col("of")).withColumn("wide", 1000 * wide["a"] * F.col("n")).withColumn("by", wide["l"] * wide["r"])
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("wide div by").alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("n").cast("bigint").alias("n"), "cut.score")
