"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of ``WINDOW`` bytes. Filters of several widths slide
over each window, the greatest response of each filter is kept, and a softmax
layer turns these into a probability for each language. A document's answer
is the mean over all its windows. The network is trained in numpy on an equal
number of distinct texts of each language, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentiongraph.llm.texts import ragged, slices, text_bytes

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
LANGUAGE_TEXTS = 1000  # of each language, or all that it has
SAMPLE_CHARS = 1500
STEPS = 1500
BATCH = 64
UNKNOWN = "und"


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, the last of each filled up with zeros, and their text numbers."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    per_text = -(-sizes // WINDOW)
    out = np.zeros((int(per_text.sum()), WINDOW), np.uint8)
    first = (np.cumsum(per_text) - per_text) * WINDOW
    out.ravel()[ragged(first, sizes)] = data
    return out, np.repeat(np.arange(len(sizes)), per_text)


class ByteNetwork:
    """Filters are tables: one row of weights for each byte value and place."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.taps = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.weights = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _pool(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        best, places = [], []
        for taps in self.taps:
            n = WINDOW - len(taps) + 1
            out = taps[0][x[:, :n]]
            for k in range(1, len(taps)):
                out += taps[k][x[:, k : k + n]]
            places.append(out.argmax(axis=1))
            best.append(np.take_along_axis(out, places[-1][:, None], axis=1)[:, 0])
        return np.maximum(np.concatenate(best, axis=1), 0), places

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled @ self.weights + self.bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        parts = [self._softmax(self._pool(x[lo : lo + 1024])[0]) for lo in range(0, len(x), 1024)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def train(self, x: np.ndarray, y: np.ndarray, seed: int = 7) -> None:
        """Adam on the cross entropy; languages are drawn equally often."""
        rng = np.random.default_rng(seed)
        params = [*self.taps, self.weights, self.bias]
        mean, square = ([np.zeros_like(p) for p in params] for _ in range(2))
        by_language = [np.flatnonzero(y == k) for k in range(len(self.languages))]
        for step in range(1, STEPS + 1):
            own = rng.integers(0, len(by_language), BATCH)
            rows = np.array([by_language[k][rng.integers(len(by_language[k]))] for k in own])
            pooled, places = self._pool(x[rows])
            error = self._softmax(pooled)
            error[np.arange(BATCH), own] -= 1
            error /= BATCH
            back = (error @ self.weights.T) * (pooled > 0)
            grads = []
            for i, taps in enumerate(self.taps):
                grad, own_back = np.zeros_like(taps), back[:, i * FILTERS : (i + 1) * FILTERS]
                for k in range(len(taps)):
                    np.add.at(grad[k], (x[rows[:, None], places[i] + k], np.arange(FILTERS)), own_back)
                grads.append(grad)
            grads += [pooled.T @ error, error.sum(axis=0)]
            rate = 0.01 * (1 - step / (STEPS + 1))
            for p, g, m, s in zip(params, grads, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)


def fit(labelled: DataFrame) -> ByteNetwork | None:
    """Train on ``text, lang`` rows: stretches of ``SAMPLE_CHARS`` characters from
    anywhere in ``LANGUAGE_TEXTS`` distinct texts of each language. None if no
    row has both."""
    order = F.xxhash64("text")
    at = F.pmod(order, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL AND text RLIKE '\\\\p{L}'").select("lang", "text", order.alias("order"))
    # Only hashes are dealt out to find the distinct texts.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    chosen = known.select("lang", "order").distinct().withColumn("place", place).where(F.col("place") <= LANGUAGE_TEXTS)
    rows = (
        known.join(F.broadcast(chosen.select("lang", "order")), ["lang", "order"], "left_semi")
        .select("lang", "order", F.substr("text", at, F.lit(SAMPLE_CHARS)).alias("text"))
        .groupBy("lang", "order")
        .agg(F.min("text").alias("text"))
        .orderBy("order", "lang")
        .collect()
    )
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    x, doc = windows_of(pa.array([r.text for r in rows], pa.string()))
    network = ByteNetwork(languages)
    network.train(x, np.array([languages.index(r.lang) for r in rows])[doc])
    return network


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row, from the whole text alone.

    A null text or one without a letter is ``UNKNOWN`` with score 0, and so is
    all if there is no network. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            net, letters = shared.value, batch.column("letters").to_numpy(zero_copy_only=False)
            names, scores = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            if net:
                x, doc = windows_of(batch.column("text"))
                total = np.zeros((len(batch), len(net.languages)))
                np.add.at(total, doc, net.probabilities(x))
                total /= np.maximum(np.bincount(doc, minlength=len(batch)), 1)[:, None]
                names[letters] = np.array(net.languages, object)[total.argmax(axis=1)][letters]
                scores[letters] = np.minimum(total.max(axis=1), 1)[letters]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", letters).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
