"""Language identification by a bidirectional gated recurrent network.

The network reads the bytes of a text in windows, forwards and backwards, and
gives every byte a distribution over the languages. A document's distribution
is the mean over all its bytes. It is trained here, in numpy, by
backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import crc_mod
from fleetlens.llm.texts import text_chunks
from fleetlens.sources.tables import read_table

WINDOW, HIDDEN = 64, 8
#: Training reads at most this many documents and windows of each.
TRAINING_ROWS, TRAINING_WINDOWS = 1_500, 12
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


class ByteGru:
    """One direction: update gate, reset gate and candidate for each byte."""

    def __init__(self, draw: np.random.Generator):
        self.bytes = draw.normal(0, 0.3, (3 * HIDDEN, 256)).astype(np.float32)
        self.state = draw.normal(0, 0.3, (3 * HIDDEN, HIDDEN)).astype(np.float32)

    def forward(self, windows: np.ndarray, keep: bool = False):
        """Hidden states of all positions (position, unit, window); ``keep``
        adds what the backward pass needs."""
        length, n = windows.shape
        h, out, kept = np.zeros((HIDDEN, n), np.float32), [], []
        for t in range(length):
            a = self.bytes[:, windows[t]]
            u = self.state @ h
            gates = np.tanh((a[:2 * HIDDEN] + u[:2 * HIDDEN]) * np.float32(0.5))
            gates += 1
            gates *= np.float32(0.5)
            update, reset = gates[:HIDDEN], gates[HIDDEN:]
            new = np.tanh(a[2 * HIDDEN:] + reset * u[2 * HIDDEN:])
            if keep:
                kept.append((h, update, reset, new, u[2 * HIDDEN:]))
            h = new + update * (h - new)
            out.append(h)
        return np.stack(out), kept

    def backward(self, windows: np.ndarray, kept: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Gradients of both weight tables, through time."""
        by_state, after = np.zeros_like(self.state), np.zeros_like(slopes[0])
        pushed = np.empty((len(windows), 3 * HIDDEN, windows.shape[1]), np.float32)
        for t in reversed(range(len(windows))):
            h, update, reset, new, u = kept[t]
            g = slopes[t] + after
            inner = g * (1 - update) * (1 - new * new)
            pushed[t, :HIDDEN] = g * (h - new) * update * (1 - update)
            pushed[t, HIDDEN:2 * HIDDEN] = inner * u * reset * (1 - reset)
            pushed[t, 2 * HIDDEN:] = inner
            to_state = pushed[t].copy()
            to_state[2 * HIDDEN:] *= reset
            by_state += to_state @ h.T
            after = g * update + self.state.T @ to_state
        flat = windows.ravel()
        by_byte = np.stack([np.bincount(flat, pushed[:, k].ravel(), 256)
                            for k in range(3 * HIDDEN)])
        return [by_byte.astype(np.float32), by_state]


class LanguageModel:
    """Both directions and the output layer."""

    def __init__(self, languages: list[str], seed: int = 3):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.back = ByteGru(draw), ByteGru(draw)
        self.out = draw.normal(0, 0.1, (len(languages), 2 * HIDDEN)).astype(np.float32)
        self.bias = np.zeros((len(languages), 1), np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.ahead.bytes, self.ahead.state, self.back.bytes, self.back.state,
                self.out, self.bias]

    def positions(self, windows: np.ndarray, keep: bool = False):
        """The distribution at every position: (position, language, window)."""
        ahead, kept = self.ahead.forward(windows, keep)
        back, kept_back = self.back.forward(windows[::-1], keep)
        states = np.concatenate([ahead, back[::-1]], axis=1)
        scores = np.exp(np.clip(self.out @ states + self.bias, -60, 60))
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, states, kept, kept_back

    def learn(self, windows: np.ndarray, labels: np.ndarray, steps: int = 250,
              batch: int = 256, rate: float = 0.01) -> None:
        """Cross-entropy at every position, minimised with Adam."""
        draw = np.random.default_rng(5)
        first = [np.zeros_like(w) for w in self.weights()]
        second = [np.zeros_like(w) for w in self.weights()]
        for step in range(1, steps + 1):
            chosen = draw.integers(0, len(windows), batch)
            part = np.ascontiguousarray(windows[chosen].T)
            scores, states, kept, kept_back = self.positions(part, keep=True)
            scores[:, labels[chosen], np.arange(batch)] -= 1
            scores /= scores.shape[0] * batch
            slopes = self.out.T @ scores
            grads = [*self.ahead.backward(part, kept, slopes[:, :HIDDEN]),
                     *self.back.backward(part[::-1], kept_back, slopes[::-1, HIDDEN:]),
                     np.einsum("tkn,thn->kh", scores, states),
                     scores.sum(axis=(0, 2))[:, None]]
            size = np.sqrt(sum(float((g * g).sum()) for g in grads))
            pace = rate * min(1.0, 2.5 * (1 - step / (steps + 1)))
            for w, g, m, v in zip(self.weights(), grads, first, second, strict=True):
                g = g / max(1.0, size)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    def documents(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The mean distribution over all bytes of each text of a chunk."""
        windows, owner, inside = cut(data, offsets)
        sums = np.zeros((len(offsets) - 1, len(self.languages)))
        for k in range(0, len(windows), 4096):
            scores = self.positions(np.ascontiguousarray(windows[k:k + 4096].T))[0]
            held = np.arange(WINDOW)[:, None] < inside[k:k + 4096]
            np.add.at(sums, owner[k:k + 4096], np.einsum("tkn,tn->nk", scores, held))
        return sums / np.maximum(np.diff(offsets), 1)[:, None]


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of a chunk's texts, the text each belongs to, and its bytes. The
    last window of a text is filled up with spaces."""
    sizes = np.diff(offsets)
    number = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), number)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    begins = offsets[:-1][owner] + nth * WINDOW
    inside = np.minimum(sizes[owner] - nth * WINDOW, WINDOW)
    at = begins[:, None] + np.arange(WINDOW)
    windows = data[np.minimum(at, len(data) - 1)] if len(data) else np.zeros((0, WINDOW), np.uint8)
    return np.where(np.arange(WINDOW) < inside[:, None], windows, 32), owner, inside


def train(docs: DataFrame, held_out: Column | None = None,
          rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Fit on texts with a known ``lang`` outside ``held_out``: at most ``rows``
    documents, dealt to the languages in turn, so that rare ones are learnt too.
    In a language, hashed ids say which come first. None if there are none."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()
                       & F.col("doc_id").isNotNull())
    if held_out is not None:
        known = known.where(~held_out)
    order = [F.xxhash64("doc_id", F.lit(7)), F.col("doc_id")]
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    chosen = known.select("doc_id", "lang").withColumn("turn", turn).where(
        F.col("turn") <= rows).orderBy("turn", *order).limit(rows)
    found = known.select("doc_id", "text", "lang").join(
        F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"]).toPandas()
    found = found.sort_values(["doc_id", "lang", "text"]).drop_duplicates(["doc_id", "lang"])
    found = found[[bool(_LETTER.search(x)) for x in found["text"]]]
    if not len(found):
        return None
    languages = sorted(found["lang"].unique())
    windows, labels = [], []
    for text, lang in zip(found["text"], found["lang"], strict=True):
        data = np.frombuffer(text.encode(), np.uint8)
        own = cut(data, np.array([0, len(data)]))[0]
        own = own[np.linspace(0, len(own) - 1, min(TRAINING_WINDOWS, len(own))).astype(int)]
        windows.append(own)
        labels += [languages.index(lang)] * len(own)
    windows, labels = np.concatenate(windows), np.array(labels)
    # Every language is met equally often.
    most = np.bincount(labels).max()
    order = np.concatenate([np.resize(np.flatnonzero(labels == k), most)
                            for k in range(len(languages))])
    model = LanguageModel(languages)
    model.learn(windows[order], labels[order])
    return model


def languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document.

    A fifth of the ids, by checksum, never serves for training. Null texts and
    texts without a letter are ``und`` with score 0, and so is every text when
    no document has a language to learn from. Rows that repeat an id are read
    each; a null id is not held out. Other columns are ignored; an empty table
    gives an empty result.
    """
    held_out = crc_mod("doc_id", 5) == 0
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, held_out))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(1)):
                texts = batch.column(1).slice(first, last - first).to_pylist()
                readable = [model is not None and bool(_LETTER.search(x or "")) for x in texts]
                names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if any(readable):
                    found = model.documents(data, offsets)
                    scores = np.where(readable, np.clip(found.max(axis=1), 0, 1), 0.0)
                    names = [model.languages[k] if ok else UNKNOWN
                             for k, ok in zip(found.argmax(axis=1), readable, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(names, pa.string()),
                     pa.array(scores)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of the stored documents, learnt from their own labels."""
    return languages(read_table(spark, root, "documents"))
