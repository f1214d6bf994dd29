"""Byte-level BPE with a sentencepiece model built straight from a rank file.

Each token becomes a piece whose letters stand for its bytes, scored by its negative rank, so that
sentencepiece merges the pairs of lowest rank first, as the ranks ask. The model normalises nothing.
Texts are cut into pre-tokens by the vocabulary's split pattern, and each is encoded on its own.
Decoding looks up the bytes of each id.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from orderlens.llm.text_bytes import PieceTable, chunks, gather

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern published with the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Letters that stand for the 256 byte values: a run of letters without case, spaces or marks.
BYTE_LETTERS = {byte: 0x4E00 + byte for byte in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _letters(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_LETTERS)


def model_bytes(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model of the tokens; piece ``i + 1`` is token ``i``."""
    model = sentencepiece_model_pb2.ModelProto()
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    model.pieces.add(piece="<unk>", score=0.0, type=kinds.UNKNOWN)
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_letters(token), score=-float(rank), type=kinds.NORMAL)
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(tokens) + 1
    model.trainer_spec.unk_id, model.trainer_spec.bos_id = 0, -1
    model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(tokens))
        self.split = regex.compile(pattern).findall
        self.table = PieceTable(self._encode_pieces)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int64)
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def _encode_pieces(self, pieces: list[str]) -> tuple[list[int], np.ndarray]:
        found = self.processor.encode([_letters(p.encode()) for p in pieces], num_threads=1)
        return [len(ids) for ids in found], np.fromiter(chain.from_iterable(found), np.int64) - 1

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's ids begin (one entry more than texts)."""
        return self.table.tokenize([self.split(text) for text in texts])

    def decode(self, ids: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and where each text begins in them."""
        data, at = gather(self.offsets, self.data, ids)
        return data, at[begins]


def _tokenized(column: str, tokens: list[bytes], columns: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(tokens)
        for batch in batches:
            for part, _, _ in chunks(batch, column):
                texts = part.column(column)
                ids, begins = bpe.encode([t or "" for t in texts.to_pylist()])
                kept = {c: part.column(c) for c in part.schema.names if c != column}
                yield pa.record_batch(kept | columns(bpe, ids, begins))

    return run


def _id_lists(bpe: ByteBpe, ids: np.ndarray, begins: np.ndarray) -> dict:
    lists = pa.ListArray.from_arrays(begins.astype(np.int32), pa.array(ids.astype(np.int32)))
    return {"n_tokens": pa.array(np.diff(begins)), "ids": lists}


def _digests(bpe: ByteBpe, ids: np.ndarray, begins: np.ndarray) -> dict:
    numbers = [b"%d " % i for i in range(len(bpe.offsets) - 1)]
    written, at = gather(np.concatenate([[0], np.cumsum([len(n) for n in numbers])]), np.frombuffer(b"".join(numbers), np.uint8), ids)
    texts, ends = bpe.decode(ids, begins)

    def sha(data: np.ndarray, cuts: np.ndarray, trailing: int) -> list[str]:
        return [hashlib.sha256(data[a : max(a, b - trailing)]).hexdigest() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    return {"n_tokens": pa.array(np.diff(begins)), "ids_sha256": sha(written, at[begins], 1), "decoded_sha256": sha(texts, ends, 0)}


def _with_text(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    return docs.select(*keep, F.col(text_col).cast("string").alias("_text"))


def _schema(docs: DataFrame, keep: list[str]) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*keep).schema)


def encode_documents(docs: DataFrame, rank_path: str | None = None, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``n_tokens`` and ``ids``, the token ids of each whole text.

    A null text counts as empty and has no ids. The rank file is read here and sent along with the
    tasks (its size is that of the vocabulary); by default it is the one in ``TOKENIZER_DIR``.
    """
    tokens = read_ranks(rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    rows = _with_text(docs, text_col, list(keep))
    return rows.mapInArrow(_tokenized("_text", tokens, _id_lists), _schema(docs, list(keep)) + "n_tokens long, ids array<int>")


def decode_documents(encoded: DataFrame, rank_path: str | None = None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``data``, the bytes that the column ``ids`` stands for (null: none)."""
    tokens = read_ranks(rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(tokens[i] for i in ids or ()) for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch({c: batch.column(c) for c in keep} | {"data": pa.array(texts, pa.binary())})

    return encoded.select(*keep, "ids").mapInArrow(run, _schema(encoded, list(keep)) + "data binary")


def round_trip_digests(docs: DataFrame, rank_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the number of its tokens, the SHA-256 of its ids written in decimal with a space
    between them, and that of the bytes its ids decode to, to compare a corpus with another encoding
    of it. A null text counts as empty."""
    tokens = read_ranks(rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    rows = _with_text(docs, text_col, [id_col])
    return rows.mapInArrow(_tokenized("_text", tokens, _digests), _schema(docs, [id_col]) + "n_tokens long, ids_sha256 string, decoded_sha256 string")
