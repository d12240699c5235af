"""Text quality by attention-based multiple-instance learning.

Labels exist for whole texts only, but a text may be good in one place and junk
in another. Each passage is encoded on its own, a gated attention layer learns
from the labels of the texts which passages matter, and the text is scored by
the weighted mean of its passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.arrow import byte_views, slices, utf8
from quarry.session import storage_root

PASSAGE_BYTES = 512
PAIRS = 256  # buckets for pairs of neighbouring bytes
TRIPLES = 2048  # buckets for telling how varied a passage is
FEATURES = PAIRS + 6
HIDDEN = 32

# Labelled texts that one fit uses at most, and bytes of their passages'
# features (about as many as the texts have): they bound its memory.
FIT_TEXTS = 5000
FIT_BYTES = 1 << 26
_SCORE_BYTES = 1 << 20


def passages(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of the passages of UTF-8 texts that lie one after the other,
    and where each text's passages begin. An empty text has one empty passage."""
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    begins = np.concatenate(([0], np.cumsum(counts)))
    total = int(begins[-1])
    place = np.arange(len(values)) - np.repeat(offsets[:-1], sizes)
    owner = np.repeat(begins[:-1], sizes) + place // PASSAGE_BYTES
    length = np.maximum(np.bincount(owner, minlength=total), 1)[:, None]
    x = np.zeros((total, FEATURES), np.float32)
    if len(values) > 2:
        b = values.astype(np.int64)
        same = owner[2:] == owner[:-2]
        pair = (b[:-2] * 31 + b[1:-1] * 17) % PAIRS
        x[:, :PAIRS] = np.sqrt(np.bincount((owner[2:] * PAIRS + pair)[same], minlength=total * PAIRS).reshape(total, PAIRS) / length)
        triple = (b[:-2] * 961 + b[1:-1] * 31 + b[2:]) * 2654435761 % 4294967296 * TRIPLES // 4294967296
        seen = np.zeros(total * TRIPLES, bool)
        seen[(owner[2:] * TRIPLES + triple)[same]] = True
        x[:, PAIRS] = seen.reshape(total, TRIPLES).sum(1) / length[:, 0]
    upper, digit = (values >= 65) & (values <= 90), (values >= 48) & (values <= 57)
    letter = upper | ((values >= 97) & (values <= 122)) | (values >= 128)
    space = (values == 32) | ((values >= 9) & (values <= 13))
    for i, kind in enumerate((upper, digit, space, ~(letter | digit | space)), PAIRS + 1):
        x[:, i] = np.bincount(owner[kind], minlength=total) / length[:, 0]
    x[:, -1] = np.log1p(length[:, 0])
    return x, begins


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """Weights by name, and the mean and deviation of the features."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    deviation: np.ndarray

    def forward(self, x: np.ndarray, begins: np.ndarray) -> dict[str, np.ndarray]:
        w, owner = self.weights, np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        x = np.clip((x - self.mean) / self.deviation, -5, 5)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        view, gate = np.tanh(h @ w["view"]), _sigmoid(h @ w["gate"])
        e = (view * gate) @ w["attend"]
        e = np.exp(e - np.maximum.reduceat(e, begins[:-1])[owner])
        attention = e / np.add.reduceat(e, begins[:-1])[owner]
        pooled = np.add.reduceat(h * attention[:, None], begins[:-1], axis=0)
        score = _sigmoid(pooled @ w["score"] + w["score_bias"])
        return {"x": x, "h": h, "view": view, "gate": gate, "attention": attention, "pooled": pooled, "score": score, "owner": owner}

    def gradients(self, x: np.ndarray, begins: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy."""
        w, f = self.weights, self.forward(x, begins)
        owner, h, attention, view, gate = f["owner"], f["h"], f["attention"], f["view"], f["gate"]
        d_score = (f["score"] - labels) / len(labels)
        d_pooled = np.outer(d_score, w["score"])[owner]
        d_attention = (d_pooled * h).sum(1)
        d_e = attention * (d_attention - np.add.reduceat(attention * d_attention, begins[:-1])[owner])
        d_mix = np.outer(d_e, w["attend"])
        d_view, d_gate = d_mix * gate * (1 - view**2), d_mix * view * gate * (1 - gate)
        d_h = (d_pooled * attention[:, None] + d_view @ w["view"].T + d_gate @ w["gate"].T) * (1 - h**2)
        return {
            "encode": f["x"].T @ d_h,
            "encode_bias": d_h.sum(0),
            "view": h.T @ d_view,
            "gate": h.T @ d_gate,
            "attend": (view * gate).T @ d_e,
            "score": f["pooled"].T @ d_score,
            "score_bias": d_score.sum(),
        }


def fit_passages(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, seed: int = 7) -> Model:
    """Fit the model to texts given as the features of their passages."""
    rng = np.random.default_rng(seed)
    every = np.concatenate(bags).astype(np.float32)
    shapes = {"encode": (FEATURES, HIDDEN), "view": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "score": (HIDDEN,)}
    weights = {k: (rng.standard_normal(s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}
    weights |= {"encode_bias": np.zeros(HIDDEN, np.float32), "score_bias": np.float32(0)}
    model = Model(weights, every.mean(0), every.std(0) + 1e-3)
    first, second, step = {k: 0.0 for k in weights}, {k: 0.0 for k in weights}, 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), 64):
            some = order[at : at + 64]
            begins = np.concatenate(([0], np.cumsum([len(bags[i]) for i in some])))
            step += 1
            for k, g in model.gradients(np.concatenate([bags[i] for i in some]).astype(np.float32), begins, labels[some]).items():
                g = g + 1e-4 * weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g**2
                weights[k] = weights[k] - 0.003 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", _SCORE_BYTES):
            x, begins = passages(*byte_views(part.column("text")))
            bags = [x[a:b].astype(np.float16).tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(bags, pa.binary())], ["label", "bag"])


def fit(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", most_texts: int = FIT_TEXTS, most_bytes: int = FIT_BYTES
) -> Model:
    """Learn ``label`` (0 or 1) from labelled texts.

    At most ``most_texts`` labels, picked by a hash of their key, are used, and
    of their texts, in the order of another hash, those that begin within
    ``most_bytes`` of features. So the fit takes about the same memory for any
    corpus. All passages of these texts count. Rows with a NULL key or label are no
    examples; of several labels for a key the largest counts. Without any
    example the scores of all texts are alike.
    """
    storage_root(docs.sparkSession)
    chosen = (
        labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
        .dropna()
        .groupBy("key")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(most_texts)
    )
    texts = docs.select(F.col(key).alias("key"), utf8(text).alias("text")).join(F.broadcast(chosen), "key").select("label", "text")
    bags = texts.mapInArrow(_bags, "label double, bag binary").withColumn("order", F.xxhash64("bag")).checkpoint()
    # One task adds up the sizes of ``most_texts`` texts, not the features.
    sizes = bags.select("order", F.length("bag").alias("bytes")).orderBy("order").limit(most_texts)
    before = F.sum("bytes").over(Window.orderBy("order").rowsBetween(Window.unboundedPreceding, -1))
    fitting = sizes.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < most_bytes).count()
    rows = bags.orderBy("order", "label").select("label", "bag").limit(fitting).toArrow()
    if not rows.num_rows:
        return fit_passages([np.zeros((1, FEATURES))], np.array([0.5]))
    features = [np.frombuffer(x, np.float16).reshape(-1, FEATURES) for x in rows.column("bag").to_pylist()]
    return fit_passages(features, rows.column("label").to_numpy())


def _scores(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", _SCORE_BYTES):
            score = model.forward(*passages(*byte_views(part.column("text"))))["score"]
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(score.astype(np.float64))], ["key", "score"])


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, score)`` for every row: from 0 to 1, higher for texts that look
    more like those labelled 1. All passages of a text count. NULL and empty
    texts get the score of an empty passage. Extra columns are ignored."""
    source = docs.select(F.col(key).alias("key"), utf8(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(lambda b: _scores(b, model), f"key {kind}, score double").withColumnRenamed("key", key)
