"""The byte BPE transducer against merging by the definition, with small made-up merge lists."""

from __future__ import annotations

import base64
import random

from pyspark.sql import functions as F

from geolens.llm import byte_bpe


def made_up_ranks(seed: int, letters: bytes = b"abc", merges: int = 25) -> dict[bytes, int]:
    """A vocabulary grown by joining random pairs of tokens that meet when their joined text is encoded."""
    pick = random.Random(seed)
    ranks = {bytes((b,)): k for k, b in enumerate(sorted({*range(256)}))}
    tokens = [letters[k : k + 1] for k in range(len(letters))]
    for _ in range(merges):
        new = pick.choice(tokens) + pick.choice(tokens)
        if new not in ranks and len(byte_bpe.Transducer(ranks).merged(new)) == 2:
            ranks[new] = len(ranks)
            tokens.append(new)
    return ranks


def test_transducer_equals_merging_by_rank(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_ARCS", 40)
    monkeypatch.setattr(byte_bpe, "REMEMBERED_STEPS", 40)
    for seed in range(40):
        ranks, pick = made_up_ranks(seed), random.Random(seed)
        machine = byte_bpe.Transducer(ranks)
        for _ in range(150):
            text = bytes(pick.choices(b"abc", k=pick.randint(1, 60)))
            ids = memoryview(machine.encode(text)).cast("i").tolist()
            assert ids == [ranks[t] for t in machine.merged(text)], (seed, text)


def test_words_that_differ_in_punctuation_are_encoded_once(monkeypatch):
    codec, encoded = byte_bpe.ByteBpe(made_up_ranks(1)), []
    encode = codec.machine.encode
    monkeypatch.setattr(codec.pieces.machine, "encode", lambda piece: encoded.append(piece) or encode(piece))
    text = "a abcab abcab, abcab. (abcab) abcab,"
    assert codec.decode(codec.encode(text)) == text.encode()
    assert encoded.count(b" abcab") == 1 and len(encoded) == len(set(encoded))


def test_documents_with_odd_rows(spark, tmp_path):
    file = tmp_path / "ranks.tiktoken"
    file.write_text("".join(f"{base64.b64encode(t).decode()} {k}\n" for t, k in made_up_ranks(1).items()))
    rows = [(1, "abcabc é"), (1, "abcabc é"), (2, None), (3, ""), (4, "abc " * 9000)]
    schema = "doc_id long, text string"
    for given in (rows, []):
        folder = tmp_path / f"tables{len(given)}"
        spark.createDataFrame(given, schema).write.parquet(f"{folder}/documents.parquet")
        found = byte_bpe.encoded_documents(spark, str(folder), str(file))
        texts = spark.createDataFrame(given, schema).select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256))
        assert sorted(map(tuple, found.select("doc_id", "decoded_sha256").collect())) == sorted(map(tuple, texts.collect()))
        assert all((r.n_tokens == 0) == (r.doc_id in (2, 3)) for r in found.collect())


def test_results_of_a_batch_are_packed_one_by_one():
    """Never two texts at a time outside the packed bytes."""
    held = []

    class Part(bytes):
        def __del__(self):
            held.remove(1)

    def parts():
        for k in range(5):
            part = Part(b"x" * k)
            held.append(1)
            assert len(held) <= 2  # the one just packed goes when the next is taken
            yield part
            del part

    ends, data = byte_bpe._packed(parts())
    assert ends.tolist() == [0, 0, 1, 3, 6, 10] and data.to_pybytes() == b"x" * 10
