"""Packing tokenized documents into training sequences of a fixed length.

A document's ids are followed by one separator id. Only documents longer than
a sequence are cut, into full pieces and a rest. The pieces are then packed
whole by minimum bin slack: each sequence starts with the longest piece left
and takes the combination of other pieces that fills it best. Which totals can
be reached is computed with one big integer whose bit ``s`` is set when some
pieces add up to ``s``; the chosen pieces are then removed.

Pieces are dealt evenly into groups that are packed side by side, so work per
task stays the same however many documents there are. A group leaves at most
one sequence that is not nearly full.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolens.llm.common import python_workers, saved, table

CAPACITY = 4096
SEPARATOR = 1
# Pieces packed together, and words remembered by each Python worker.
GROUP = 4000
REMEMBERED = 1_000_000


# Characters that byte-level vocabularies write for the bytes 0 to 255: printable
# ones stand for themselves, the others follow from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {
    byte: 0x100 + place for place, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)
}


def lowercase_split_pattern(definition: str) -> str | None:
    """The split pattern of a tokenizer that lower-cases text, cuts it by one
    pattern and encodes the pieces byte-level; ``None`` for all others."""
    spec = json.loads(definition)
    normalizers = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    if normalizers != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
        return None
    split, byte_level = steps
    keeps_matches = split["behavior"] == "Removed" and split["invert"]
    plain = not byte_level["use_regex"] and not byte_level["add_prefix_space"]
    return split["pattern"].get("Regex") if keeps_matches and plain else None


def rank_encoding(definition: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """A tokenizer's merges as a rank table, and the id of each rank.

    The vocabulary ends words with a mark of its own; here a blank, which never
    occurs inside a piece, takes its place as the last byte. All merges have
    distinct results, so a joined string has one rank. Line feeds stay alone.
    """
    model = json.loads(definition)["model"]
    vocabulary, mark = model["vocab"], model["end_of_word_suffix"]
    byte_of = {chr(BYTE_CHARACTERS.get(byte, byte)): byte for byte in range(256)}

    def spelled(token: str) -> bytes:
        body = token.removesuffix(mark)
        return bytes(map(byte_of.__getitem__, body)) + (b" " if body != token else b"")

    letters = list(byte_of)
    tokens = letters + [c + mark for c in letters] + [a + b for a, b in model["merges"]]
    ranks: dict[bytes, int] = {}
    for rank, token in enumerate(tokens):
        ranks.setdefault(spelled(token), rank)
    encoding = tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
    return encoding, np.array([vocabulary[t] for t in tokens], "<u4")


class WordTokenizer:
    """Ids of texts under a tokenizer that never joins across white space.

    Each new word is encoded once; known words are looked up. Words of
    printable Latin characters are in normal form already, so if the tokenizer
    only lower-cases and cuts text, the pieces of all new ones are merged in one
    call by rank, which is several times faster. Other words go the full way.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        names = [regex.escape(t["content"]) for t in json.loads(definition).get("added_tokens") or []]
        self.names_special_token = regex.compile("|".join(names)).search if names else lambda text: None
        self.known: dict[bytes, bytes] = {}
        pattern = lowercase_split_pattern(definition)
        self.mark_pieces = None
        if pattern:
            self.mark_pieces = partial(regex.compile(pattern).sub, r"\g<0> ")
            self.by_rank, self.id_of = rank_encoding(definition)

    def learn(self, words: list[bytes]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        latin, texts, others = [], [], []
        for word in words:
            text = word.decode("utf-8", "replace")
            if self.names_special_token(text):
                others.append(word)
            elif self.mark_pieces and text.isprintable() and (text.isascii() or max(text) < "\u0250"):
                latin.append(word)
                texts.append(text)
            else:
                others.append(word)
        if latin:
            self.learn_latin(latin, texts)
        if others:
            self.learn_others(others)

    def learn_latin(self, words: list[bytes], texts: list[str]) -> None:
        """Words of printable characters below U+0250."""
        ranks = self.by_rank.encode_to_numpy(self.mark_pieces("\n".join([*texts, ""]).lower()))
        ids = self.id_of[ranks].tobytes()
        start = 0
        for word, end in zip(words, (np.flatnonzero(ranks == ord("\n")) * 4).tolist()):
            self.known[word] = ids[start:end]
            start = end + 4

    def learn_others(self, words: list[bytes]) -> None:
        found = self.tokenizer.encode(
            [w.decode("utf-8", "replace") for w in words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(found.ids, "<u4").tobytes()
        ends = np.searchsorted(np.array(found.word_ids, "int64"), np.arange(len(words)), "right") * 4
        start = 0
        for word, end in zip(words, ends.tolist()):
            self.known[word] = ids[start:end]
            start = end

    def encode(self, text: bytes) -> bytes:
        """Packed little-endian ids of a UTF-8 text."""
        words = text.split()
        new = set(words).difference(self.known)
        if new:
            self.learn(list(new))
            if not self.known.keys() >= set(words):  # the memory was emptied on the way
                self.learn(list(set(words).difference(self.known)))
        return b"".join(map(self.known.__getitem__, words))


_TOKENIZERS: dict[int, WordTokenizer] = {}


def token_pieces(
    df: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, separator: int = SEPARATOR,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``(id, piece, start, length, ids)`` with ids as little-endian unsigned 32-bit numbers.

    A null text is empty, so its only id is the separator.
    """
    python_workers(df.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = df.sparkSession.sparkContext.broadcast(f.read())
    last, step = np.array([separator], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        if key not in _TOKENIZERS:
            _TOKENIZERS.clear()
            _TOKENIZERS[key] = WordTokenizer(definition.value)
        tokenizer = _TOKENIZERS[key]
        for batch in batches:
            rows, numbers, pieces = [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = tokenizer.encode(text.as_py() or b"") + last
                for number, at in enumerate(range(0, len(ids), step)):
                    rows.append(row)
                    numbers.append(number)
                    pieces.append(ids[at : at + step])
            length = np.array([len(p) // 4 for p in pieces], "int64")
            number = np.array(numbers, "int32")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(number),
                 pa.array(number.astype("int64") * capacity), pa.array(length), pa.array(pieces, pa.binary())],
                names=[id_col, "piece", "start", "length", "ids"],
            )

    id_type = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, F.col(text_col).cast("binary")).mapInArrow(
        cut, f"`{id_col}` {id_type}, piece int, start bigint, length bigint, ids binary"
    )


def fill(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions in ``lengths`` of the pieces of each sequence, in order."""
    left: dict[int, list[int]] = {}
    for place, length in enumerate(lengths):
        left.setdefault(length, []).append(place)
    sizes = sorted(left, reverse=True)
    sequences = []
    while sizes:
        chosen = [sizes[0]]
        room = capacity - sizes[0]
        limit, reached, steps = (1 << room + 1) - 1, 1, []
        for size in sizes:
            if size > room:
                continue
            for _ in range(min(len(left[size]) - (size == sizes[0]), room // size)):
                wider = reached | reached << size & limit
                if wider == reached:
                    break
                steps.append((size, reached))
                reached = wider
            if reached >> room:
                break
        total = reached.bit_length() - 1
        for size, before in reversed(steps):
            if not before >> total & 1:
                chosen.append(size)
                total -= size
        sequences.append([left[size].pop() for size in chosen])
        sizes = [s for s in sizes if left[s]] if any(not left[s] for s in chosen) else sizes
    return sequences


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs a stored table with a ``length`` column."""
    python_workers(pieces.sparkSession)
    columns = pieces.columns
    groups = -(-pieces.count() // GROUP) or 1

    def place(group: pa.Table) -> pa.Table:
        lengths = group.column("length").to_pylist()
        number = group.column("_group")[0].as_py()
        sequence, offset = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64")
        for k, members in enumerate(fill(lengths, capacity)):
            at = 0
            for row in members:
                sequence[row], offset[row] = number << 32 | k, at
                at += lengths[row]
        return group.select(columns).append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset)
        )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        pieces.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)) if "_row" in columns
                          else F.pmod(F.xxhash64(*columns), F.lit(groups)))
        .groupBy("_group")
        .applyInArrow(place, f"{schema}, sequence_id bigint, offset bigint")
    )


def pack_documents(df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The place of every piece of every document, with a checksum of its ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(df, tokenizer_file).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
        F.monotonically_increasing_id().alias("_row"),
    )
    return pack(saved(pieces, "pieces")).drop("_row")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"))
