"""Score texts with a hidden Markov language model trained on the corpus.

1. The words of all training texts are counted. Lower case is taken for A-Z, and every text ends
   with one end token.
2. The most frequent words are symbols of the model. Every other word belongs to a class of words that the
   same states emit; within its class, its chance follows its own count. Words seen once or never form
   a class too. So every word has a chance, and the chances of all texts add up to one at most.
3. Baum-Welch: each task adds up the expected counts of its texts, Spark adds up those of the tasks,
   and the sums give the next model. A small sample of texts gives the values to start from. The
   first sweep also counts in which states each of the other words stands, which gives its class.
4. The scaled forward recursion gives the exact likelihood of each whole text.

The counts and classes of the most frequent words go along with the tasks, a bounded table. Those of the
others are joined once to the texts that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text_bytes import U64, chunks, word_bounds, word_hashes
from orderlens.session import staged

STATES = 8
# Words with a symbol of their own, so that all symbols fit two bytes.
OWN_SYMBOLS = 60_000
# Words whose counts and symbols are sent to every task, at most (about 20 bytes each).
MOST_SENT = 1_000_000
# A class is the state in which a word mostly stands, the next one, and the share of the first in steps.
SHARE_STEPS = 4
# In training, texts are cut into stretches of this many tokens; all stretches are used.
STRETCH = 256
# Sweeps over all training texts after the first.
SWEEPS = 1
# The start values are fitted to the beginnings of so many texts.
START_TEXTS = 800
START_CHARS = 20_000
START_SWEEPS = 15
# Tokens by which a state's word chances are drawn towards the corpus's.
PRIOR_TOKENS = 200.0
TOKENS_AT_ONCE = 1_000_000
END = U64(1)
# Symbols: rare words (seen once or never), the end, frequent words, and then the classes.
RARE_SYMBOL, END_SYMBOL = 0, 1
FIRST_CLASS = END_SYMBOL + 1 + OWN_SYMBOLS
SYMBOLS = FIRST_CLASS + STATES * STATES * SHARE_STEPS
BY_STATE = [f"s{k}" for k in range(STATES)]


@dataclass
class Words:
    """Frequent words by sorted hash, with their counts and symbols."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    # The lowest count of these words; rarer ones are not here.
    least: int = 1

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes in the table, and whether each is there."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes


@dataclass
class Model:
    start: np.ndarray  # by state
    moves: np.ndarray  # from state, to state
    chances: np.ndarray  # of each symbol, by state

    @staticmethod
    def from_counts(start: np.ndarray, moves: np.ndarray, emitted: np.ndarray, corpus: np.ndarray) -> Model:
        moves = moves + 1.0
        emitted = emitted + PRIOR_TOKENS * corpus[:, None]
        return Model((start + 1) / (start + 1).sum(), moves / moves.sum(axis=1, keepdims=True), emitted / emitted.sum(axis=0))

    def anywhere(self) -> np.ndarray:
        """The chance of each state at a place far from the start of a text."""
        return np.linalg.matrix_power(self.moves, 1024)[0]


def _by_step(begins: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sequences by falling length, and for each step the positions of those that are not over."""
    lengths = np.diff(begins)
    order = np.argsort(-lengths, kind="stable")
    alive = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    return order, [begins[:-1][order[:n]] + t for t, n in enumerate(alive)]


def log_likelihood(model: Model, symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The natural logarithm of the chance of each sequence, by the scaled forward recursion."""
    order, steps = _by_step(begins)
    total, state = np.zeros(len(order)), None
    for at in steps:
        state = (model.start if state is None else state[: len(at)] @ model.moves) * model.chances[symbols[at]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[: len(at)] += np.log(scale)
    result = np.zeros(len(order))
    result[order] = total
    return result


def state_shares(model: Model, symbols: np.ndarray, begins: np.ndarray, at_start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts by state, moves between states, and the chance of each state at each symbol.

    ``at_start`` says which sequences begin a text; the others go on within one.
    """
    order, steps = _by_step(begins)
    first = np.where(at_start[order, None], model.start, model.anywhere())
    forward, scales, moves = [], [], np.zeros_like(model.moves)
    for at in steps:
        state = (first[: len(at)] if not forward else forward[-1][: len(at)] @ model.moves) * model.chances[symbols[at]]
        scales.append(state.sum(axis=1, keepdims=True))
        forward.append(state / scales[-1])
    share = np.zeros((len(symbols), len(model.start)))
    after = None
    for t in range(len(steps) - 1, -1, -1):
        backward = np.ones_like(forward[t])
        if after is not None:
            moves += forward[t][: len(after)].T @ after
            backward[: len(after)] = after @ model.moves.T
        share[steps[t]] = forward[t] * backward
        after = model.chances[symbols[steps[t]]] * backward / scales[t]
    return share[begins[:-1][at_start]].sum(axis=0), moves * model.moves, share


def by_symbol(symbols: np.ndarray, share: np.ndarray, n: int) -> np.ndarray:
    return np.column_stack([np.bincount(symbols, share[:, k], n) for k in range(share.shape[1])])


def stretches(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The beginnings of the stretches of texts, the end of the last, and which begin a text."""
    lengths = np.diff(begins)
    n = -(-lengths // STRETCH)
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.append(np.repeat(begins[:-1], n) + within * STRETCH, begins[-1]).astype(np.int64), within == 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merged(found: list) -> list:
        if not found:
            return []
        hashes, counts = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        return [(hashes[first], np.add.reduceat(counts, first))]

    def rows(found: list) -> Iterator[pa.RecordBatch]:
        for hashes, counts in merged(found):
            yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(counts)], ["word", "n"])

    found, held, texts = [], 0, 0
    for batch in batches:
        texts += batch.num_rows
        for _, data, offsets in chunks(batch, "text"):
            starts, ends, _ = word_bounds(data, offsets)
            with np.errstate(over="ignore"):
                found.append(np.unique(word_hashes(data, starts, ends), return_counts=True))
            held += len(found[-1][0])
            if held > 2_000_000:
                found = merged(found)
                held = len(found[0][0])
                if held > 1_000_000:
                    yield from rows(found)
                    found, held = [], 0
    if texts:
        found.append((np.array([END]), np.array([texts])))
    yield from rows(found)


def _frequent(counts: DataFrame) -> Words:
    """The words above the lowest count that at most ``MOST_SENT`` words reach. Those without a symbol of
    their own are rare until their class is known."""
    by_count = sorted(((r.n, r.words) for r in counts.groupBy("n").agg(F.count("*").alias("words")).collect()), reverse=True)
    least, words = by_count[0][0] + 1, 0
    for n, more in by_count:
        if words + more > MOST_SENT:
            break
        least, words = n, words + more
    table = counts.where((F.col("n") >= F.lit(least)) | (F.col("word") == int(END))).select("word", "n").toArrow()
    hashes, n = table.column("word").to_numpy().view(U64), table.column("n").to_numpy()
    order = np.lexsort((hashes, -n, hashes != END))[: OWN_SYMBOLS + 1]
    symbols = np.full(len(hashes), RARE_SYMBOL, np.uint16)
    symbols[order] = np.arange(END_SYMBOL, END_SYMBOL + len(order))
    by_hash = np.argsort(hashes)
    return Words(hashes[by_hash], n[by_hash], symbols[by_hash], least)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Texts, the hashes of their words and ends, and where each text begins in them."""
    for batch in batches:
        for part, data, offsets in chunks(batch, "text"):
            starts, ends, first = word_bounds(data, offsets)
            with np.errstate(over="ignore"):
                yield part, np.insert(word_hashes(data, starts, ends), first[1:], END), first + np.arange(len(first))


def _encode(words: Words, class_weights: np.ndarray, id_col: str):
    logs = np.log10(words.counts + 1.0)
    # The chance of a word within its class, one for a word with a symbol of its own.
    inner = np.where(_has_class(words.symbols), logs - np.log10(class_weights[words.symbols]), 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for part, hashes, begins in _tokens(batches):
            at, known = words.find(hashes)

            def per_text(values: np.ndarray, begins: np.ndarray = begins) -> np.ndarray:
                return np.add.reduceat(values, begins[:-1])

            lost = np.concatenate([[0], np.cumsum(~known)])[begins].astype(np.int32)
            symbols, n = np.where(known, words.symbols[at], RARE_SYMBOL).astype(np.uint16), part.num_rows
            places = np.flatnonzero(~known) - np.repeat(begins[:-1], np.diff(lost))
            others = pa.StructArray.from_arrays([pa.array(places.astype(np.int32)), pa.array(hashes[~known].view(np.int64))], ["at", "word"])
            yield pa.record_batch(
                {
                    id_col: part.column(id_col),
                    "held_out": part.column("held_out"),
                    "row": pa.array(np.arange(row, row + n)),
                    "n_tokens": pa.array(np.diff(begins)),
                    "n_known": pa.array(per_text((known & (words.counts[at] > 0)).astype(np.int64))),
                    "logs": pa.array(per_text(np.where(known, logs[at], 0))),
                    "inner": pa.array(per_text(np.where(known, inner[at], 0))),
                    "others": pa.ListArray.from_arrays(lost, others),
                    "symbols": pa.array([symbols[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])], pa.binary()),
                }
            )
            row += n

    return run


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows that hold about ``TOKENS_AT_ONCE`` symbols, the symbols, and where each row begins."""
    for batch in batches:
        sizes = np.concatenate([[0], np.cumsum(batch.column("n_tokens").to_numpy())])
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + TOKENS_AT_ONCE, "right")) - 1)
            part, begins = batch.slice(start, end - start), sizes[start : end + 1] - sizes[start]
            symbols = np.frombuffer(b"".join(part.column("symbols").to_pylist()), np.uint16).astype(np.int64)
            joined = part.column("joined")
            found = joined.flatten()
            row = np.repeat(np.arange(part.num_rows), np.diff(joined.offsets.to_numpy()) if not joined.null_count else [len(x) if x.is_valid else 0 for x in joined])
            symbols[begins[row] + found.field("at").to_numpy()] = found.field("symbol").to_numpy()
            yield part, symbols, begins
            start = end


def _has_class(symbols: np.ndarray) -> np.ndarray:
    return (symbols == RARE_SYMBOL) | (symbols >= FIRST_CLASS)


def _sums(is_word: bool, items: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.full(len(items), is_word)), pa.array(items), *(pa.array(c, pa.float32()) for c in counts.T.astype(np.float32))], ["is_word", "item", *BY_STATE])


class _Total:
    """Expected counts of a task: of each symbol by state, and below them moves and starts."""

    def __init__(self) -> None:
        self.counts = np.zeros((SYMBOLS + STATES + 1, STATES))

    def add(self, model: Model, symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
        cuts, at_start = stretches(begins)
        start, moves, share = state_shares(model, symbols, cuts, at_start)
        self.counts[:SYMBOLS] += by_symbol(symbols, share, SYMBOLS)
        self.counts[SYMBOLS:] += np.concatenate([moves, start[None]])
        return share

    def rows(self) -> pa.RecordBatch:
        items = np.flatnonzero(self.counts.any(axis=1))
        return _sums(False, items, self.counts[items])


SUMS = "is_word boolean, item long, " + ", ".join(f"{c} float" for c in BY_STATE)


def _first_sweep(words: Words, model: Model):
    """Baum-Welch from the texts themselves, and how often each word without a symbol stands in each state."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, size = _Total(), [], 0

        def states_of_words() -> pa.RecordBatch:
            keys, inverse = np.unique(np.concatenate([h for h, _ in held]), return_inverse=True)
            counts = np.bincount(inverse * STATES + np.concatenate([s for _, s in held]), minlength=len(keys) * STATES)
            return _sums(True, keys.view(np.int64), counts.reshape(-1, STATES))

        for _, hashes, begins in _tokens(batches):
            at, known = words.find(hashes)
            symbols = np.where(known, words.symbols[at], RARE_SYMBOL).astype(np.int64)
            share = total.add(model, symbols, begins)
            # What is known to be seen once stays rare.
            wanted = (symbols == RARE_SYMBOL) & (~known | (words.counts[at] > 1))
            held.append((hashes[wanted], share[wanted].argmax(axis=1)))
            size += len(held[-1][0])
            if size > 4 * TOKENS_AT_ONCE:
                yield states_of_words()
                held, size = [], 0
        if size:
            yield states_of_words()
        yield total.rows()

    return run


def _next_sweep(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = _Total()
        for _, symbols, begins in _sequences(batches):
            total.add(model, symbols, begins)
        yield total.rows()

    return run


def _collected(sums: DataFrame) -> np.ndarray:
    found = sums.where("not is_word").toArrow()
    total = np.zeros((SYMBOLS + STATES + 1, STATES))
    total[found.column("item").to_numpy()] = np.column_stack([found.column(c).to_numpy() for c in BY_STATE])
    return total


def _first_model(texts: list[str | None], words: Words, corpus: np.ndarray) -> Model:
    """A model fitted to the beginnings of a few texts from random values, to start the training from."""
    rng = np.random.default_rng(13)
    model = Model.from_counts(np.zeros(STATES), 50 * np.eye(STATES), corpus[:, None] * rng.gamma(1.0, 1000.0, (len(corpus), STATES)), corpus)
    tokens = list(_tokens(iter([pa.record_batch([pa.array(texts, pa.string())], ["text"])]))) if texts else []
    if tokens:
        at, known = words.find(np.concatenate([h for _, h, _ in tokens]))
        symbols = np.where(known, words.symbols[at], RARE_SYMBOL).astype(np.int64)
        begins = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for _, _, b in tokens]))])
        for _ in range(START_SWEEPS):
            start, moves, share = state_shares(model, symbols, *stretches(begins))
            model = Model.from_counts(start, moves, by_symbol(symbols, share, SYMBOLS), corpus)
    return model


def _lexicon(counts: DataFrame, sums: DataFrame, own: DataFrame) -> DataFrame:
    """``word``, ``n``, ``symbol`` and counts by state of all words without a symbol of their own."""
    ranked = F.array_sort(F.array(*(F.struct((-F.col(c)).alias("less"), F.lit(k).alias("state")) for k, c in enumerate(BY_STATE))))
    share = F.least(F.floor(-ranked[0]["less"] / sum((F.col(c) for c in BY_STATE), F.lit(0.0)) * SHARE_STEPS), F.lit(SHARE_STEPS - 1))
    symbol = FIRST_CLASS + (ranked[0]["state"] * STATES + ranked[1]["state"]) * SHARE_STEPS + share
    seen = sums.where("is_word").withColumnRenamed("item", "word")
    words = counts.join(own, "word", "left_anti").join(seen.select("word", symbol.alias("of_states"), *BY_STATE), "word", "left")
    chosen = F.when(F.col("n") > 1, F.col("of_states")).otherwise(F.lit(RARE_SYMBOL))
    return words.select("word", "n", F.coalesce(chosen, F.lit(RARE_SYMBOL)).cast("int").alias("symbol"), *BY_STATE)


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the rows for which ``held_out``, a condition on ``id_col``, is not true.
    ``score`` is the log10 of the model's chance of the whole text and its end, and ``base_score``
    that of independent words with one added to each count. A null text counts as empty: it has its
    end token alone. With no row to learn from, no token is known and ``score`` takes the end and any
    other token as equally likely.
    """
    spark = docs.sparkSession
    out_of_training = F.coalesce(held_out, F.lit(False))
    rows = docs.select(id_col, out_of_training.alias("held_out"), F.col(text_col).cast("string").alias("text"))
    training = rows.where("not held_out")
    counts = training.select("text").mapInArrow(_count_words, "word long, n long")
    counts = staged(counts.groupBy("word").agg(F.sum("n").alias("n")), "language_model")
    sizes = counts.agg(F.sum("n"), F.count("*")).first()
    tokens, kinds = sizes[0] or 0, sizes[1]
    words = _frequent(counts) if kinds else Words(np.array([END]), np.array([0]), np.array([END_SYMBOL], np.uint16))

    # The weights of all words, and one for all that were never seen.
    all_weight = float(tokens + kinds + 1)
    own = ~_has_class(words.symbols)
    weights = np.zeros(SYMBOLS)
    weights[words.symbols[own]] = words.counts[own] + 1.0
    weights[RARE_SYMBOL] = max(all_weight - weights.sum(), 1.0)
    sample = training.orderBy(F.xxhash64(id_col), F.xxhash64("text")).limit(START_TEXTS).select(F.substring("text", 1, START_CHARS)).collect() if kinds else []
    model = _first_model([r[0] for r in sample], words, weights / weights.sum())

    lexicon = None
    if kinds:
        sums = training.select("text").mapInArrow(_first_sweep(words, model), SUMS).groupBy("is_word", "item").agg(*(F.sum(c).alias(c) for c in BY_STATE))
        sums = staged(sums, "language_model")
        own_words = spark.createDataFrame(pa.table({"word": words.hashes[own].view(np.int64)}))
        lexicon = staged(_lexicon(counts, sums, F.broadcast(own_words)), "language_model")
        classes = lexicon.groupBy("symbol").agg(F.sum(F.col("n") + 1).alias("weight"), *(F.sum(F.coalesce(c, F.lit(0.0))).alias(c) for c in BY_STATE)).collect()
        total = _collected(sums)
        rare = total[RARE_SYMBOL].copy()
        weights[RARE_SYMBOL] = 1.0
        for r in classes:
            weights[r.symbol] += r.weight
            if r.symbol != RARE_SYMBOL:
                total[r.symbol] = [r[c] for c in BY_STATE]
                rare -= total[r.symbol]
        # What the classes do not have was seen once; states that lose all of it by rounding keep a little.
        total[RARE_SYMBOL] = np.maximum(rare, 0)
        model = Model.from_counts(total[-1], total[SYMBOLS:-1], total[:SYMBOLS], weights / all_weight)
        sent = lexicon.where(F.col("n") >= words.least).select("word", "symbol").toArrow()
        at, _ = words.find(sent.column("word").to_numpy().view(U64))
        words.symbols[at] = sent.column("symbol").to_numpy()

    id_type = docs.schema[id_col].dataType.simpleString()
    plain = f"`{id_col}` {id_type}, held_out boolean, row long, n_tokens long, n_known long, logs double, inner double"
    encoded = rows.mapInArrow(_encode(words, np.maximum(weights, 1.0), id_col), plain + ", others array<struct<at: int, word: bigint>>, symbols binary")
    encoded = staged(encoded, "language_model", "zstd")
    others = encoded.select("row", F.inline("others"))
    if lexicon is None:
        others = others.withColumns({"n": F.lit(None).cast("bigint"), "symbol": F.lit(None).cast("int")})
    else:
        others = others.join(lexicon.where(F.col("n") < words.least).select("word", "n", "symbol"), "word", "left")
    symbol, log = F.coalesce("symbol", F.lit(RARE_SYMBOL)), F.log10(F.coalesce("n", F.lit(0)) + 1)
    class_logs = F.array(*(F.lit(float(x)) for x in np.log10(np.maximum(weights[FIRST_CLASS:], 1.0))))
    class_log = F.when(symbol == RARE_SYMBOL, float(np.log10(weights[RARE_SYMBOL]))).otherwise(F.get(class_logs, symbol - FIRST_CLASS))
    others = others.groupBy("row").agg(
        F.count("n").alias("more_known"),
        F.sum(log).alias("more_logs"),
        F.sum(log - class_log).alias("more_inner"),
        F.collect_list(F.when(symbol != RARE_SYMBOL, F.struct("at", symbol.alias("symbol")))).alias("joined"),
    )
    nothing = F.lit(0.0)
    encoded = encoded.drop("others").join(others, "row", "left").select(
        id_col,
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("logs") + F.coalesce("more_logs", nothing)).alias("logs"),
        (F.col("inner") + F.coalesce("more_inner", nothing)).alias("inner"),
        F.coalesce("joined", F.array().cast("array<struct<at: int, symbol: int>>")).alias("joined"),
        "symbols",
    )
    encoded = staged(encoded, "language_model", "zstd")

    for _ in range(SWEEPS if kinds else 0):
        sums = encoded.where("not held_out").select("n_tokens", "joined", "symbols").mapInArrow(_next_sweep(model), SUMS)
        total = _collected(sums.groupBy("is_word", "item").agg(*(F.sum(c).alias(c) for c in BY_STATE)))
        model = Model.from_counts(total[-1], total[SYMBOLS:-1], total[:SYMBOLS], weights / all_weight)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, symbols, begins in _sequences(batches):
            likelihood = pa.array(log_likelihood(model, symbols, begins) / np.log(10))
            yield pa.record_batch({c: part.column(c) for c in kept} | {"likelihood": likelihood})

    kept = [id_col, "held_out", "n_tokens", "n_known", "logs", "inner"]
    scored = encoded.mapInArrow(score, plain.replace(" row long,", "") + ", likelihood double")
    return scored.select(
        id_col,
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(all_weight))).alias("base_score"),
        (F.col("likelihood") + F.col("inner")).alias("score"),
    )
