"""Token ids in compact files: canonical length-limited Huffman codes from corpus-wide counts.

A folder of ids holds two Parquet tables. ``codes`` has the code length of each id, from which the
canonical codes follow. ``texts`` has a row for each document in ascending order of its id: the bits
of its tokens, which begin at a byte of their own, and the bit offset of every ``CHECKPOINT``-th
token, from which decoding can begin. A table of all 16-bit windows decodes one token per look-up,
for all stretches between checkpoints side by side.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.text_bytes import PieceTable, chunks, gather
from orderlens.session import staged, work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
MOST_BITS = 16
CHECKPOINT = 256
IDS_AT_ONCE = 1_000_000
TEXT_BYTES_AT_ONCE = 1 << 23
# Ids of a vocabulary of up to 65,536 tokens.
STORED = np.dtype("<u2")
# A word's UTF-8 bytes, one letter each: lower-case letters, then closing punctuation (no apostrophe).
# The letters are those that Unicode normalisation leaves alone and whose bytes stand for themselves in
# byte-level BPE: a-z, and the accented ones from U+00E1 to U+00FF but for U+00ED and the division sign.
PLAIN_WORD = re.compile(r"((?:[a-z]|\xc3[\xa1-\xac\xae-\xb6\xb8-\xbf])+)([!-&(-/:-@\[-`{-~]*)").fullmatch


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Lengths, at most ``MOST_BITS``, of an optimal prefix code for the counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    items = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(MOST_BITS):
        merged = np.concatenate([items, packages])
        by_weight = np.argsort(merged, kind="stable")
        levels.append(by_weight < n)
        merged = merged[by_weight]
        packages = merged[0 : len(merged) // 2 * 2 : 2] + merged[1::2]
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for is_item in reversed(levels):
        chosen = int(np.count_nonzero(is_item[:taken]))
        lengths[order[:chosen]] += 1
        taken = 2 * (taken - chosen)
    return lengths


class Codes:
    """Canonical codes: shorter ones first, then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, sizes = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        spans = 1 << (MOST_BITS - sizes)
        firsts = np.cumsum(spans) - spans
        top = int(self.ids.max(initial=0)) + 1
        self.length, self.code = np.zeros(top, np.int64), np.zeros(top, np.uint64)
        self.length[self.ids] = sizes
        self.code[self.ids] = firsts >> (MOST_BITS - sizes)
        self.window_id = np.zeros(1 << MOST_BITS, np.uint32)
        self.window_length = np.ones(1 << MOST_BITS, np.int64)
        self.window_id[: spans.sum()] = np.repeat(self.ids, spans)
        self.window_length[: spans.sum()] = np.repeat(sizes, spans)

    def encode(self, ids: np.ndarray, begins: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The bits of all texts, the byte at which each begins, and the bit of each id in its text."""
        sizes = self.length[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        text_bytes = np.concatenate([[0], np.cumsum((np.diff(ends[begins]) + 7) // 8)])
        within = ends[:-1] - np.repeat(ends[begins[:-1]], np.diff(begins))
        at = within + 8 * np.repeat(text_bytes[:-1], np.diff(begins))
        words = np.zeros(text_bytes[-1] // 8 + 2, np.uint64)
        if len(ids):
            word, over = at >> 6, (at & 63) + sizes - 64
            code = self.code[ids]
            fits = np.where(over <= 0, code << np.maximum(-over, 0).astype(np.uint64), code >> np.maximum(over, 0).astype(np.uint64))
            first = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[first]] = np.bitwise_or.reduceat(fits, first)
            spilt = np.flatnonzero(over > 0)
            words[word[spilt] + 1] |= code[spilt] << (64 - over[spilt]).astype(np.uint64)
        return words.byteswap().tobytes()[: text_bytes[-1]], text_bytes, within

    def decode(self, bits: bytes, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of stretches that begin at the bits ``starts`` and hold ``counts`` ids each."""
        data = np.frombuffer(bits + b"\0\0\0", np.uint8).astype(np.int64)
        windows = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        order = np.argsort(-counts, kind="stable")
        at, to = starts[order], (np.cumsum(counts) - counts)[order]
        alive = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), "left")
        ids = np.zeros(counts.sum(), np.uint32)
        for step, n in enumerate(alive.tolist()):
            at = at[:n]
            window = (windows[at >> 3] >> (8 - (at & 7))) & 0xFFFF
            ids[to[:n] + step] = self.window_id[window]
            at = at + self.window_length[window]
        return ids


@lru_cache(maxsize=1)
def word_table(tokenizer_json: str) -> PieceTable:
    """The ids of words in lower case (A-Z only), kept for the later tasks of a worker.

    A word of plain lower-case letters, with or without closing punctuation, is what the tokenizer's
    own splitting makes of it, so its parts go straight to the BPE model. Every other word goes
    through the whole tokenizer.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    to_tokens = tokenizer.model.tokenize
    known: dict[str, bytes] = {"": b""}

    def stored(ids: list[int]) -> bytes:
        return array("H", ids).tobytes()

    def encode(words: list[bytes]) -> tuple[list[int], np.ndarray]:
        if len(known) > PieceTable.MOST:
            known.clear()
            known[""] = b""
        found, others = [], []
        for word in words:
            plain = PLAIN_WORD(word.decode("latin-1"))
            if not plain:
                others.append(len(found))
                found.append(b"")
                continue
            letters, marks = plain.groups()
            for part in (letters, marks):
                if part not in known:
                    known[part] = stored([token.id for token in to_tokens(part)])
            found.append(known[letters] + known[marks])
        texts = [words[n].decode("utf-8", "replace") for n in others]
        for n, encoded in zip(others, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            found[n] = stored(encoded.ids)
        return [len(ids) // STORED.itemsize for ids in found], np.frombuffer(b"".join(found), np.uint16)

    return PieceTable(encode)


def _tokenize(tokenizer_json: str, end_id: int, id_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer_json)
        for batch in batches:
            for part, _, _ in chunks(batch, "_text", TEXT_BYTES_AT_ONCE):
                # Each distinct word of the texts is looked up once.
                words = pc.ascii_split_whitespace(pc.ascii_lower(part.column("_text").fill_null("")))
                distinct = words.flatten().dictionary_encode()
                numbers = table.numbers_of(distinct.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist())
                ids, begins = gather(table.offsets, table.ids, numbers[distinct.indices.to_numpy()])
                begins = begins[words.offsets.to_numpy() - words.offsets[0].as_py()]
                ids = np.insert(ids, begins[1:], end_id).astype(STORED)
                begins = STORED.itemsize * (begins + np.arange(len(begins)))
                rows = pa.Array.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(begins), pa.py_buffer(ids)]).cast(pa.binary())
                yield pa.record_batch([part.column(id_col), pa.array(np.diff(begins) // STORED.itemsize), rows], [id_col, "n_tokens", "ids"])

    return run


def tokenize(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens`` and ``ids`` (little-endian 16-bit) of each whole text and its end id.

    The tokenizer must be a byte-level one that lowers case, drops white space and splits letters from
    punctuation, as the default does; each distinct word is then encoded once. A null text has its
    end id alone.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        content = file.read()
    rows = docs.select(id_col, F.col(text_col).cast("string").alias("_text"))
    return rows.mapInArrow(_tokenize(content, end_id, id_col), f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_tokens long, ids binary")


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with about ``IDS_AT_ONCE`` tokens, and the first token of each row."""
    for batch in batches:
        sizes = np.concatenate([[0], np.cumsum(batch.column("n_tokens").to_numpy())])
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + IDS_AT_ONCE, "right")) - 1)
            yield batch.slice(start, end - start), sizes[start : end + 1] - sizes[start]
            start = end


def _ids(part: pa.RecordBatch) -> np.ndarray:
    ids = part.column("ids").cast(pa.large_binary())
    _, offsets, data = ids.buffers()
    first, last = np.frombuffer(offsets, np.int64)[[ids.offset, ids.offset + len(ids)]]
    return np.frombuffer(data, np.uint8)[first:last].view(STORED)


def write_ids(tokens: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the result of ``tokenize`` to a new folder ``path``, in ascending order of ``id_col``."""
    tokens = staged(tokens, "token_ids", compression="zstd")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for part, _ in _batches(batches):
            found = np.bincount(_ids(part), minlength=len(total))
            found[: len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = tokens.select("n_tokens", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow().sort_by("id")
    ids, lengths = counts.column("id").to_numpy(), code_lengths(counts.column("n").to_numpy())
    spark = tokens.sparkSession
    spark.createDataFrame(pa.table({"id": ids, "length": lengths})).coalesce(1).write.parquet(f"{path}/codes")
    codes = Codes(ids, lengths)
    id_field = f"`{id_col}` {tokens.schema[id_col].dataType.simpleString()}"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, begins in _batches(batches):
            bits, at, within = codes.encode(_ids(part), begins)
            marks = [within[a:b:CHECKPOINT].astype(np.int32) for a, b in zip(begins[:-1].tolist(), begins[1:].tolist())]
            rows = [bits[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.record_batch(
                [part.column(id_col), part.column("n_tokens"), pa.array(marks, pa.list_(pa.int32())), pa.array(rows, pa.binary())], [id_col, "n_tokens", "checkpoints", "bits"]
            )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            ends = before + np.cumsum(batch.column("n_tokens").to_numpy())
            starts = pa.array(ends - batch.column("n_tokens").to_numpy())
            yield pa.record_batch([*batch.columns, pa.array(np.full(batch.num_rows, part)), starts], [*batch.schema.names, "part", "start_in_part"])
            before = int(ends[-1]) if len(ends) else before

    fields = f"{id_field}, n_tokens long, checkpoints array<int>, bits binary"
    packed = tokens.mapInArrow(pack, fields).repartitionByRange(id_col).sortWithinPartitions(id_col)
    packed.mapInArrow(place, fields + ", part long, start_in_part long").write.parquet(f"{path}/texts")


def read_ids(spark: SparkSession, path: str, id_col: str = "doc_id", digest: bool = False) -> DataFrame:
    """``id_col``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``, decoded
    from a folder that ``write_ids`` wrote; with ``digest``, ``ids_crc32`` instead of ``ids``."""
    table = spark.read.parquet(f"{path}/codes").toArrow()
    codes = Codes(table.column("id").to_numpy(), table.column("length").to_numpy())
    texts = spark.read.parquet(f"{path}/texts")
    # One row for each file part, so this window stays small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = texts.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, begins in _batches(batches):
            bits = part.column("bits").to_pylist()
            first_bits = 8 * (np.cumsum([0, *map(len, bits)])[:-1])
            marks = part.column("checkpoints")
            stretches = marks.value_lengths().to_numpy(zero_copy_only=False)
            starts = marks.flatten().to_numpy() + np.repeat(first_bits, stretches)
            counts = np.full(len(starts), CHECKPOINT)
            sizes = np.diff(begins)
            counts[np.cumsum(stretches)[stretches > 0] - 1] = (sizes - CHECKPOINT * (stretches - 1))[stretches > 0]
            ids = codes.decode(b"".join(bits), starts, counts).astype("<u4")
            rows = [ids[a:b].tobytes() for a, b in zip(begins[:-1].tolist(), begins[1:].tolist())]
            last = pa.array([zlib.crc32(r) for r in rows], pa.int64()) if digest else pa.array(rows, pa.binary())
            kept = [part.column(c) for c in (id_col, "part", "start_in_part", "n_tokens")]
            yield pa.record_batch([*kept, last], [id_col, "part", "start_in_part", "n_tokens", value])

    value = "ids_crc32" if digest else "ids"
    fields = f"`{id_col}` {texts.schema[id_col].dataType.simpleString()}, part long, start_in_part long, n_tokens long, {value} {'long' if digest else 'binary'}"
    found = texts.mapInArrow(unpack, fields).join(parts, "part")
    return found.select(id_col, (F.col("ahead") + F.col("start_in_part")).alias("start"), "n_tokens", value)


def stored_id_digests(docs: DataFrame) -> DataFrame:
    """Tokenize the documents, write their ids to a new folder of the work folder, and describe what
    is read back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    path = f"{work_dir(docs.sparkSession)}/orderlens/id_files/{uuid.uuid4().hex}"
    write_ids(tokenize(docs), path)
    return read_ids(docs.sparkSession, path, digest=True)
