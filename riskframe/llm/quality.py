"""Document quality by attention over passages.

A document is a bag of passages and only the bag has a label. Each passage is
encoded from its characters and word repetition; a gated attention layer learns
which passages decide, and the weighted passage representation is scored. The
model is small, trains on a bounded sample, and scores any number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.rows import row_key

PASSAGE_WORDS = 80
#: Inputs per passage: shares of the 256 byte values, then word length, distinct words, immediate repeats, size.
INPUTS = 260


def encode_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return (inputs per passage, passages per text) of whole texts; a text without words has one zero passage."""
    passages, extra, counts = [], [], []
    for text in texts:
        words = text.encode().split()
        counts.append(max(1, -(-len(words) // PASSAGE_WORDS)))
        for at in range(0, len(words) or 1, PASSAGE_WORDS):
            part = words[at:at + PASSAGE_WORDS]
            n = len(part)
            joined = b" ".join(part)
            passages.append(joined)
            extra.append((min(len(joined) / (n or 1) / 20, 2), len(set(part)) / (n or 1),
                          sum(map(bytes.__eq__, part, part[1:])) / (n or 1), n / PASSAGE_WORDS))
    sizes = np.fromiter(map(len, passages), np.int64, len(passages))
    owner = np.repeat(np.arange(len(passages)) * 256, sizes)
    seen = np.bincount(owner + np.frombuffer(b"".join(passages), np.uint8), minlength=256 * len(passages))
    shares = np.sqrt(seen.reshape(-1, 256) / np.maximum(sizes, 1)[:, None])
    return np.hstack([shares, np.array(extra).reshape(-1, 4)]).astype(np.float32), np.array(counts, np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Gated attention pooling: hidden = relu(x E + e), weight = softmax(a . (tanh(h V) * sigmoid(h U)))."""

    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, seed: int, hidden: int = 32, gate: int = 16) -> AttentionModel:
        rng = np.random.default_rng(seed)
        shapes = {"E": (INPUTS, hidden), "V": (hidden, gate), "U": (hidden, gate), "a": (gate,), "c": (hidden,)}
        weights = {k: rng.normal(0, s[0] ** -0.5, s).astype(np.float32) for k, s in shapes.items()}
        return cls(weights | {"e": np.zeros(hidden, np.float32), "b": np.zeros(1, np.float32)})

    def forward(self, x: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        w, starts = self.weights, np.concatenate([[0], np.cumsum(counts)[:-1]])
        h = np.maximum(x @ w["E"] + w["e"], 0)
        t, g = np.tanh(h @ w["V"]), _sigmoid(h @ w["U"])
        logit = (t * g) @ w["a"]
        share = np.exp(logit - np.repeat(np.maximum.reduceat(logit, starts), counts))
        share /= np.repeat(np.add.reduceat(share, starts), counts)
        pooled = np.add.reduceat(h * share[:, None], starts)
        return _sigmoid(pooled @ w["c"] + w["b"]), {"h": h, "t": t, "g": g, "share": share, "pooled": pooled}

    def gradients(self, x: np.ndarray, counts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w = self.weights
        p, s = self.forward(x, counts)
        starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
        error = ((p - y) / len(y)).astype(np.float32)
        from_pool = np.repeat(error, counts)[:, None] * w["c"]
        pull = (s["h"] * from_pool).sum(1)
        logit = s["share"] * (pull - np.repeat(np.add.reduceat(s["share"] * pull, starts), counts))
        t = logit[:, None] * w["a"] * s["g"] * (1 - s["t"] ** 2)
        g = logit[:, None] * w["a"] * s["t"] * s["g"] * (1 - s["g"])
        h = (from_pool * s["share"][:, None] + t @ w["V"].T + g @ w["U"].T) * (s["h"] > 0)
        return {"E": x.T @ h, "e": h.sum(0), "V": s["h"].T @ t, "U": s["h"].T @ g, "a": (s["t"] * s["g"]).T @ logit,
                "c": s["pooled"].T @ error, "b": error.sum(keepdims=True)}

    @classmethod
    def fit(cls, x: np.ndarray, counts: np.ndarray, y: np.ndarray, epochs: int = 20, batch: int = 128, rate: float = 0.005,
            seed: int = 7) -> AttentionModel:
        """Train with Adam on labelled bags."""
        model, rng = cls.start(seed), np.random.default_rng(seed)
        starts = np.concatenate([[0], np.cumsum(counts)])
        first = {k: np.zeros_like(v) for k, v in model.weights.items()}
        second = {k: np.zeros_like(v) for k, v in model.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for at in range(0, len(y), batch):
                step += 1
                bags = order[at:at + batch]
                rows = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in bags])
                for k, d in model.gradients(x[rows], counts[bags], y[bags]).items():
                    first[k] = 0.9 * first[k] + 0.1 * d
                    second[k] = 0.999 * second[k] + 0.001 * d * d
                    move = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
                    model.weights[k] = (model.weights[k] - rate * move).astype(np.float32)
        return model


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", max_documents: int = 4000) -> AttentionModel | None:
    """Learn to predict ``label_col`` (0 or 1) from text.

    Trains on at most ``max_documents`` labelled documents, drawn by a hash of
    the id so that every run takes the same ones; the bound keeps the sample in
    the memory of one machine. Null labels and ids are ignored. Returns None if
    no label meets a document.
    """
    sample = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(
        F.col(id_col).alias("id")).agg(F.max(label_col).cast("float").alias("label")).orderBy(
        F.xxhash64("id"), "id").limit(max_documents)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    chosen = texts.join(F.broadcast(sample), "id").select("id", "label", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                x, counts = encode_passages([t.as_py() or "" for t in part.column(2)])
                ends = np.cumsum(counts)
                blobs = [x[b - n:b].astype(np.float16).tobytes() for b, n in zip(ends, counts)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(blobs, pa.binary())],
                                                 ["id", "label", "inputs"])

    kind = texts.schema["id"].dataType.simpleString()
    rows = chosen.mapInArrow(encode, f"id {kind}, label float, inputs binary").toArrow().sort_by("id")
    if not len(rows):
        return None
    bags = [np.frombuffer(x, np.float16).reshape(-1, INPUTS) for x in rows["inputs"].to_pylist()]
    return AttentionModel.fit(np.concatenate(bags).astype(np.float32), np.array([len(x) for x in bags]),
                              rows["label"].to_numpy())


def quality_scores(docs: DataFrame, model: AttentionModel | None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Return (id, score) for each row of ``docs``; a higher score means label 1 is likelier.

    Whole texts are scored. Null and blank texts get the score of an empty
    passage. Without a model every score is 0.5.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                p = model.forward(*encode_passages([t.as_py() or "" for t in part.column(1)]))[0]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(p.astype(np.float64))], ["id", "score"])

    if model is None:
        return source.select("id", F.lit(0.5).alias("score"))
    return source.mapInArrow(score, f"id {kind}, score double")


def keep_good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", threshold: float = 0.5) -> DataFrame:
    """Return the rows of ``docs`` that a model trained on ``labels`` scores at ``threshold`` or above.

    Rows without an id are judged by no score and are kept.
    """
    model = train_quality_model(docs, labels, id_col, text_col, label_col)
    key = row_key(id_col, text_col)
    judged = docs.filter(F.col(id_col).isNotNull()).select(key.alias("key"), F.col(text_col).alias("text"))
    bad = quality_scores(judged, model, "key", "text").filter(F.col("score") < threshold).select(F.col("id").alias("__bad")).distinct()
    return docs.join(bad, key == F.col("__bad"), "left_anti")
