"""Document quality from raw bytes with a small convolutional network in numpy.

Each byte is looked up as a short vector. Learned filters run over chunks of
``WIDTH`` bytes that overlap by half and cover the whole document; the largest
response of each filter anywhere in the document is kept, and a logistic layer
combines them into one probability. Long documents pass in stretches, so memory
stays bounded.

The network is trained on the driver on at most ``SAMPLE`` labelled documents
of each class, chosen by a hash of their id and no longer than ``LONGEST``
bytes. Every document is scored in full. Null texts count as empty.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geolens.llm.common import python_workers, table

WIDTH, STRIDE = 24, 12
VECTOR, FILTERS = 6, 24
SAMPLE = 1500
LONGEST = 20_000
EPOCHS, BATCH, RATE = 12, 32, 0.01
STRETCH = 1 << 18


class ByteNetwork:
    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights = {
            "bytes": rng.normal(0, 0.5, (256, VECTOR)).astype("f4"),
            "filters": rng.normal(0, (2 / (WIDTH * VECTOR)) ** 0.5, (WIDTH * VECTOR, FILTERS)).astype("f4"),
            "bias": np.zeros(FILTERS, "f4"),
            "out": rng.normal(0, 0.3, FILTERS).astype("f4"),
            "shift": np.zeros(1, "f4"),
        }

    def chunks(self, text: bytes) -> np.ndarray:
        """Byte codes of the overlapping chunks; the last is filled up with blanks."""
        count = max(1, -(-(len(text) - WIDTH) // STRIDE) + 1)
        codes = np.frombuffer(text.ljust((count - 1) * STRIDE + WIDTH), "uint8")
        return np.lib.stride_tricks.sliding_window_view(codes, WIDTH)[::STRIDE]

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        w = self.weights
        return w["bytes"][chunks].reshape(len(chunks), -1) @ w["filters"] + w["bias"]

    def pooled(self, text: bytes) -> np.ndarray:
        best = np.zeros(FILTERS, "f4")
        for at in range(0, max(len(text) - WIDTH + STRIDE, 1), STRETCH // STRIDE * STRIDE):
            part = text[at : at + STRETCH // STRIDE * STRIDE + WIDTH - STRIDE]
            best = np.maximum(best, self.responses(self.chunks(part)).max(axis=0))
        return best

    def score(self, text: bytes) -> float:
        z = float(self.pooled(text) @ self.weights["out"] + self.weights["shift"][0])
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    def gradients(self, text: bytes, label: int, into: dict[str, np.ndarray]) -> None:
        w = self.weights
        chunks = self.chunks(text)
        found = self.responses(chunks)
        place = found.argmax(axis=0)
        best = np.maximum(found[place, np.arange(FILTERS)], 0)
        error = 1 / (1 + np.exp(-np.clip(best @ w["out"] + w["shift"][0], -30, 30))) - label
        back = error * w["out"] * (best > 0)
        into["out"] += error * best
        into["shift"] += error
        into["bias"] += back
        chosen = chunks[place]
        into["filters"] += (w["bytes"][chosen].reshape(FILTERS, -1) * back[:, None]).T
        np.add.at(into["bytes"], chosen, (w["filters"].T * back[:, None]).reshape(FILTERS, WIDTH, VECTOR))

    def train(self, texts: list[bytes], labels: list[int], epochs: int = EPOCHS, seed: int = 11) -> ByteNetwork:
        """Adam over small batches."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            rate = RATE * (1 - epoch / epochs)
            for at in range(0, len(order), BATCH):
                batch, step = order[at : at + BATCH], step + 1
                total = {k: np.zeros_like(v) for k, v in self.weights.items()}
                for i in batch:
                    self.gradients(texts[i], labels[i], total)
                for k, g in total.items():
                    g /= len(batch)
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    scaled = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
                    self.weights[k] -= (rate * scaled).astype("f4")
        return self


def held_out(id_col: str = "doc_id") -> Column:
    """Rows never used for training: a third, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def training_sample(docs: DataFrame, labels: DataFrame) -> list[tuple[bytes, int]]:
    """At most ``SAMPLE`` documents of each label, without held-out rows."""
    usable = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    short = docs.select("doc_id", "text").where(F.octet_length("text").between(1, LONGEST))
    ids = short.select("doc_id").join(usable, "doc_id").withColumn("_order", F.xxhash64("doc_id"))
    picked = [ids.where(F.col("quality") == q).orderBy("_order", "doc_id").limit(SAMPLE).drop("_order") for q in (0, 1)]
    rows = short.join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("doc_id", "text", "quality").collect()
    return [(r["text"].encode(), r["quality"]) for r in sorted(rows)]


def train_quality_model(docs: DataFrame, labels: DataFrame) -> ByteNetwork | None:
    """A network that tells labels 1 and 0 apart; ``None`` without usable rows of both."""
    sample = training_sample(docs, labels)
    if len({q for _, q in sample}) < 2:
        return None
    return ByteNetwork().train([t for t, _ in sample], [q for _, q in sample])


def with_scores(
    df: DataFrame, network: ByteNetwork | None, text_col: str = "text", score_col: str = "quality_score"
) -> DataFrame:
    """``df`` with ``score_col``, the probability that a text is good; 0.5 for all without a network."""
    if network is None:
        return df.withColumn(score_col, F.lit(0.5))
    python_workers(df.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([network.score(t.as_py() or b"") for t in texts], pa.float64())

    return df.withColumn(score_col, score.asNondeterministic()(F.col(text_col).cast("binary")))


def drop_rejected(df: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``df`` that the classifier accepts, with their columns unchanged.

    All rows stay if the labels do not hold both good and bad documents.
    """
    scored = with_scores(df, train_quality_model(df, labels), score_col="_quality_score")
    return scored.where("_quality_score >= 0.5").select(*df.columns)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a network trained on the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_scores(docs, train_quality_model(docs, table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
