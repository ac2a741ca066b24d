"""Byte-level BPE as a finite-state transducer that is built while it runs.

A merge list decides which two tokens may stand next to each other: the pair
``(a, b)`` is stable when encoding their joined bytes gives back ``a`` and
``b``. A token sequence is the encoding of its text exactly when all its
neighbours are stable. That is a transducer with one state per token and an arc
from ``a`` to ``b``, reading ``b``'s bytes, for every stable pair. Several arcs
may fit the bytes ahead, so the machine looks ahead until one is left, emits
that token and goes on from its state. Arcs are worked out when first met, and
so are the deterministic steps: the state and the bytes ahead name the tokens
that follow. Later words with the same ending only look them up.

No two ways lead to the same place in a text, since the encoding of each prefix
is unique. So a place from which nothing fits is never tried twice, and the work
is linear in the text.

Text is first cut by the vocabulary's split pattern. As a match never crosses
from a non-blank to a following blank that precedes a word, texts are looked up
word by word, and only new words are cut. Many of them differ from known ones in
their punctuation alone, so their pieces are looked up too before they are encoded.

Decoding runs the tokens' bytes through an incremental UTF-8 machine, which
holds back a character whose bytes are incomplete.

Null and empty texts have no ids, and an empty table gives an empty result. Each
row is encoded by itself, so repeated rows give repeated results. Bytes that are
not UTF-8 count as the replacement character.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geolens.llm.common import python_workers, table

# Cuts text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words, pieces, steps and arcs remembered per Python worker; beyond that they are worked out again.
REMEMBERED_WORDS = 300_000
REMEMBERED_PIECES = 170_000
REMEMBERED_STEPS = 100_000
REMEMBERED_ARCS = 500_000
# Steps are remembered for so many bytes ahead; longer pieces are read arc by arc.
LOOKAHEAD = 6
# Bytes that tell how long the next token can be.
HEAD = 4
# Ids decoded at a time.
DECODED_AT_ONCE = 4096


def read_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Token bytes and their ids from the lines of a ``.tiktoken`` rank file."""
    return {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}


class Transducer:
    """Encodes the bytes of one piece; see the module's description."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {i: t for t, i in ranks.items()}
        # Length of the longest token that starts with these bytes; where they start none, it is shorter than them.
        self.reach: dict[bytes, int] = {}
        for token in ranks:
            if len(token) >= HEAD:
                self.reach[token[:HEAD]] = max(len(token), self.reach.get(token[:HEAD], 0))
        self.arcs: dict[tuple[int, int], bool] = {}
        self.steps: dict[tuple[int, bytes], bytes] = {}
        self.halves: dict[bytes, tuple[bytes, ...]] = {}

    def merged(self, text: bytes, below: int | None = None) -> list[bytes]:
        """Encoding by the definition: join the pair of lowest rank, leftmost
        first, as long as there is one of a rank under ``below``."""
        parts = [text[i : i + 1] for i in range(len(text))]
        none = len(self.ranks) if below is None else below
        while len(parts) > 1:
            found = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
            least = min(found)
            if least >= none:
                break
            k = found.index(least)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def split(self, token: bytes) -> tuple[bytes, ...]:
        """The two parts that a token is joined from last; one for a single
        byte, none for a token that merging never reaches."""
        parts = self.halves.get(token)
        if parts is None:
            parts = tuple(self.merged(token, self.ranks[token]))
            self.halves[token] = parts = parts if len(parts) <= 2 else ()
        return parts

    def apart(self, a: bytes, b: bytes) -> bool:
        """Whether merging ``a + b`` ends with these two tokens.

        The merges of both are undone from the last to the first. If the parts
        at the border could have been joined before the merge just undone, that
        merge never took place. Of equal ranks, the left pair is joined first.
        """
        ranks, before = self.ranks, len(self.ranks)
        rank_a, rank_b = ranks[a], ranks[b]
        while True:
            if ranks.get(a + b, before) < before:
                return False
            if len(a) > 1 and (len(b) == 1 or rank_a > rank_b):
                before, a = rank_a, self.split(a)[1]
                rank_a = ranks[a]
            elif len(b) > 1:
                before, b = rank_b + 1, self.split(b)[0]
                rank_b = ranks[b]
            else:
                return True

    def arc(self, before: int, token: int) -> bool:
        """Whether ``token`` may follow ``before`` (-1 at the start of a piece)."""
        b = self.bytes_of[token]
        known = bool(self.split(b)) and (before < 0 or self.apart(self.bytes_of[before], b))
        if len(self.arcs) > REMEMBERED_ARCS:
            self.arcs.clear()
        self.arcs[before, token] = known
        return known

    def encode(self, piece: bytes) -> bytes:
        """Token ids of one piece as packed little-endian integers."""
        ranks, arcs, reach, steps = self.ranks, self.arcs, self.reach, self.steps
        whole = ranks.get(piece)
        if whole is not None:
            return whole.to_bytes(4, "little")
        size, at, before, rest = len(piece), 0, -1, b""
        path: list[tuple[int, int, int]] = []  # state, place and length of each arc taken
        closed = set()
        length = min(reach.get(piece[:HEAD], HEAD - 1), size)
        while at < size:
            while length:
                token = ranks.get(piece[at : at + length])
                if token is not None and at + length not in closed:
                    fits = arcs.get((before, token))
                    if self.arc(before, token) if fits is None else fits:
                        break
                length -= 1
            if length:
                path.append((before, at, length))
                before, at = token, at + length
                if size - at <= LOOKAHEAD and (known := steps.get((before, piece[at:]))) is not None:
                    rest = known
                    break
                length = min(reach.get(piece[at : at + HEAD], HEAD - 1), size - at)
            else:  # nothing fits here: go back and take a shorter token
                closed.add(at)
                before, at, length = path.pop()
                length -= 1
        ids = [ranks[piece[k : k + n]] for _, k, n in path]
        found = struct.pack(f"<{len(ids)}i", *ids) + rest
        if len(steps) > REMEMBERED_STEPS:
            steps.clear()
        for k, (state, place, _) in enumerate(path):
            if k and size - place <= LOOKAHEAD:
                steps[state, piece[place:]] = found[4 * k :]
        return found


class _Pieces(dict):
    """Packed ids of each piece."""

    def __init__(self, machine: Transducer):
        self.machine = machine

    def __missing__(self, piece: str) -> bytes:
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        ids = self[piece] = self.machine.encode(piece.encode())
        return ids


class _Words(dict):
    """Packed ids of each word with the blank before it; ``None`` if it has to be cut with its neighbours."""

    def __init__(self, codec: ByteBpe):
        self.codec = codec

    def __missing__(self, word: str) -> bytes | None:
        if not word or word[0].isspace():
            return None
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = self.codec.cut_and_encode(" " + word)
        return ids


class ByteBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.machine = Transducer(ranks)
        self.cut = regex.compile(pattern).findall
        self.pieces, self.words = _Pieces(self.machine), _Words(self)
        self.vocabulary = [self.machine.bytes_of.get(i, b"") for i in range(max(self.machine.bytes_of, default=-1) + 1)]

    def cut_and_encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.cut(text)))

    def encode(self, text: str) -> np.ndarray:
        first, *words = text.split(" ")
        try:
            ids = self.cut_and_encode(first) + b"".join(map(self.words.__getitem__, words))
        except TypeError:  # runs of white space: cut the text as a whole
            ids = self.cut_and_encode(text)
        return np.frombuffer(ids, "<i4")

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, ids))


class Utf8Stream:
    """Text from ids that arrive in parts; characters come out once complete.

    The state is the bytes of an unfinished character, at most three. Bytes
    that are not UTF-8 become the replacement character.
    """

    def __init__(self, codec: ByteBpe):
        self.codec, self.open = codec, b""

    def feed(self, ids: Iterable[int]) -> str:
        data = self.open + self.codec.decode(ids)
        cut = len(data)
        for back in range(1, min(3, cut) + 1):
            byte = data[-back]
            if byte >= 0xC0:  # first byte of a character of 2, 3 or 4 bytes
                if back < (2 if byte < 0xE0 else 3 if byte < 0xF0 else 4):
                    cut -= back
                break
            if byte < 0x80:
                break
        self.open = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def end(self) -> str:
        text, self.open = self.open.decode("utf-8", "replace"), b""
        return text

    def read(self, ids: list[int]) -> str:
        """The whole text of ``ids``, decoded part by part."""
        parts = range(0, len(ids), DECODED_AT_ONCE)
        return "".join([self.feed(ids[k : k + DECODED_AT_ONCE]) for k in parts]) + self.end()


def _packed(parts: Iterable[bytes]) -> tuple[np.ndarray, pa.Buffer]:
    """``parts`` joined, and where each begins and ends. Only one of them is held apart from the rest at a time."""
    data, ends = bytearray(), [0]
    for part in parts:
        data += part
        ends.append(len(data))
    return np.array(ends), pa.py_buffer(data)


_CODECS: dict[str, ByteBpe] = {}


def _codec(name: str, ranks) -> ByteBpe:
    """The worker's codec for a broadcast vocabulary, kept between tasks."""
    if name not in _CODECS:
        _CODECS.clear()
        _CODECS[name] = ByteBpe(ranks.value)
    return _CODECS[name]


class Tokenizer:
    """Column functions for one rank file, which is sent to the executors once."""

    def __init__(self, spark: SparkSession, rank_file: str):
        with open(rank_file, encoding="ascii") as lines:
            ranks = read_ranks(lines)
        python_workers(spark)
        shared = spark.sparkContext.broadcast(ranks)
        name = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            codec = _codec(name, shared)
            ends, data = _packed(codec.encode((t.as_py() or b"").decode("utf-8", "replace")).data for t in texts)
            return pa.ListArray.from_arrays((ends // 4).astype("int32"), np.frombuffer(data, "<i4"))

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            stream = Utf8Stream(_codec(name, shared))
            # Packed as UTF-8 at once: in Python a text with one emoji takes four bytes for each character.
            ends, data = _packed(stream.read(i.values.tolist()).encode() if i.is_valid else b"" for i in ids)
            return pa.StringArray.from_buffers(len(ids), pa.py_buffer(ends.astype("int32")), data)

        # Nondeterministic only in name: it keeps Spark from encoding a text once per use of its ids.
        self._encode, self._decode = encode.asNondeterministic(), decode

    def encode(self, text: Column) -> Column:
        """Token ids of each text; a null text has none."""
        return self._encode(text.cast("binary"))

    def decode(self, ids: Column) -> Column:
        """The text that token ids stand for; null ids are an empty text."""
        return self._decode(ids)


def encoded_documents(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokenizer = Tokenizer(spark, rank_file)
    ids = table(spark, data_dir, "documents").select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"),
    )
