"""Language of texts by a small bidirectional gated recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from kestrel.llm.texthash import text_chunks

#: Bytes that are read in one go from a blank state; longer texts are cut.
WINDOW = 64
#: Windows that advance side by side.
BATCH = 2048
#: Characters of an excerpt that the network learns from.
EXCERPT = 320
SIGNS = np.arange(256, dtype=np.uint8)
SIGNS[65:91] += 32  # A-Z are read as a-z
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


@dataclass
class Network:
    """For each direction a byte's share of the gates (``table``) and the state's
    (``inner``): update, reset and new state. ``out`` and ``bias`` give the classes."""

    table: list[np.ndarray]
    inner: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray
    classes: list[str]


def _squash(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def read_direction(table: np.ndarray, inner: np.ndarray, data: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (steps x units x windows) over ``data`` (steps x windows)."""
    units = inner.shape[1]
    state = np.zeros((units, data.shape[1]), np.float32)
    states = np.empty((len(data), units, data.shape[1]), np.float32)
    for t, signs in enumerate(data):
        gates, past = np.take(table, signs, axis=1), inner @ state
        both = _squash(gates[: 2 * units] + past[: 2 * units])
        update, reset = both[:units], both[units:]
        new = np.tanh(gates[2 * units :] + reset * past[2 * units :])
        if trace is not None:
            trace.append((state, past[2 * units :], update, reset, new))
        state = new + update * (state - new)
        states[t] = state
    return states


def position_scores(network: Network, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class probabilities (steps x classes x windows) of every position, and the
    states they come from."""
    ahead = read_direction(network.table[0], network.inner[0], data)
    back = read_direction(network.table[1], network.inner[1], data[::-1])[::-1]
    states = np.concatenate([ahead, back], axis=1)
    raw = network.out @ states + network.bias[:, None]
    raw = np.exp(raw - raw.max(axis=1, keepdims=True))
    return raw / raw.sum(axis=1, keepdims=True), states


def gradients(network: Network, data: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Loss over all letters and its slopes, by backpropagation through time.
    ``labels`` holds the class of each window."""
    traces: list[list] = [[], []]
    ahead = read_direction(network.table[0], network.inner[0], data, traces[0])
    back = read_direction(network.table[1], network.inner[1], data[::-1], traces[1])[::-1]
    states = np.concatenate([ahead, back], axis=1)
    raw = network.out @ states + network.bias[:, None]
    raw = np.exp(raw - raw.max(axis=1, keepdims=True))
    chance = raw / raw.sum(axis=1, keepdims=True)
    weight = LETTERS[data].astype(np.float32)
    weight /= max(weight.sum(), 1.0)
    columns = np.arange(data.shape[1])
    loss = -float((np.log(chance[:, labels, columns] + 1e-12) * weight).sum())
    miss = chance * weight[:, None, :]
    miss[:, labels, columns] -= weight
    slopes = [np.einsum("tcb,tub->cu", miss, states, optimize=True), miss.sum(axis=(0, 2))]
    pull = network.out.T @ miss
    units = network.inner[0].shape[1]
    for k, (trace, signs) in enumerate(((traces[0], data), (traces[1], data[::-1]))):
        part = pull[:, :units] if k == 0 else pull[::-1, units:]
        table, inner = np.zeros((256, 3 * units), np.float32), np.zeros_like(network.inner[k])
        later = np.zeros_like(part[0])
        for t in range(len(signs) - 1, -1, -1):
            state, past, update, reset, new = trace[t]
            now = part[t] + later
            of_new = now * (1 - update) * (1 - new * new)
            of_update = now * (state - new) * update * (1 - update)
            of_reset = of_new * past * reset * (1 - reset)
            through = np.concatenate([of_update, of_reset, of_new * reset])
            inner += through @ state.T
            later = now * update + network.inner[k].T @ through
            np.add.at(table, signs[t], np.concatenate([of_update, of_reset, of_new]).T)
        slopes += [table.T, inner]
    return loss, slopes


def fit_network(texts: list[bytes], languages: list[str], units: int = 8, steps: int = 300, batch: int = 192, seed: int = 3) -> Network:
    """Train on windows of labelled texts, as many of each language, with Adam."""
    classes = sorted(set(languages))
    rng = np.random.default_rng(seed)
    draw = lambda *shape, size: rng.normal(0, size, shape).astype(np.float32)
    table = [draw(3 * units, 256, size=0.3) for _ in range(2)]
    inner = [draw(3 * units, units, size=units**-0.5) for _ in range(2)]
    network = Network(table, inner, draw(len(classes), 2 * units, size=0.3), np.zeros(len(classes), np.float32), classes)
    if len(classes) < 2:
        return network
    texts = [t.ljust(WINDOW) for t in texts]
    windows = [np.stack([SIGNS[np.frombuffer(t[i : i + WINDOW], np.uint8)] for t, name in zip(texts, languages) if name == c for i in range(0, len(t) - WINDOW + 1, WINDOW // 2)]) for c in classes]
    weights = [network.out, network.bias, table[0], inner[0], table[1], inner[1]]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        labels = rng.integers(0, len(classes), batch)
        data = np.stack([windows[c][rng.integers(len(windows[c]))] for c in labels]).T
        data[np.arange(WINDOW)[:, None] >= rng.integers(8, 2 * WINDOW, batch)] = 32  # some short texts
        _, slopes = gradients(network, data, labels)
        rate = 0.03 * (1 - step / (steps + 1))
        for w, g, m, s in zip(weights, slopes, means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return network


def learn_languages(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = 4000) -> Network:
    """Train on an excerpt of at most ``sample`` texts of each language, so that
    rare ones are learned too.

    ``learn`` says which documents may be learned from. The choice, and where the
    excerpt of ``EXCERPT`` characters begins, follow a hash of the id.
    """
    known = docs.where(learn & F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    known = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("order"))
    # more than are needed of each language, but few enough to be sorted
    share = (2 * sample + 50) / F.count("*")
    near = known.join(F.broadcast(known.groupBy("lang").agg(share.alias("share"))), "lang").where(F.pmod("order", F.lit(1 << 40)) < F.col("share") * (1 << 40))
    start = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1)
    excerpt = F.substr("text", start.cast("int") + 1, F.lit(EXCERPT)).cast("binary")
    place = F.row_number().over(W.partitionBy("lang").orderBy("order", "text"))
    rows = near.select("lang", excerpt.alias("text"), "order").withColumn("place", place).where(F.col("place") <= sample).orderBy("order", "text").collect()
    return fit_network([bytes(r["text"]) for r in rows], [r["lang"] for r in rows])


def pooled_scores(network: Network, texts: list[bytes]) -> np.ndarray:
    """Mean class probability over the letters of each text (texts x classes)."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts], np.int64)
    parts = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(texts)), parts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(np.cumsum(lengths) - lengths, parts) + nth * WINDOW
    size = np.minimum(lengths[owner] - nth * WINDOW, WINDOW)
    total = np.zeros((len(texts), len(network.classes)))
    letters = np.zeros(len(texts))
    steps = np.arange(WINDOW)[:, None]
    for first in range(0, len(owner), BATCH):
        some = slice(first, first + BATCH)
        inside = steps < size[some]
        signs = np.where(inside, SIGNS[data[np.minimum(begin[some] + steps, len(data) - 1)]], 32)
        chance, _ = position_scores(network, signs)
        counted = LETTERS[signs] & inside
        sums = np.einsum("tcb,tb->bc", chance, counted.astype(np.float32))
        np.add.at(total, owner[some], sums)
        np.add.at(letters, owner[some], counted.sum(axis=0))
    return total / np.maximum(letters, 1)[:, None]


def identify_languages(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` of every whole text.

    The network labels every byte; the probabilities of a text's letters are
    averaged. A text without letters, an empty or a null one is ``und`` with score
    0, and so is every text if the network knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for keys, texts in text_chunks(batches):
            names, scores = ["und"] * len(keys), [0.0] * len(keys)
            worded = [i for i, t in enumerate(texts) if any(map(str.isalpha, t[:64].decode(errors="ignore"))) or any(map(str.isalpha, t.decode(errors="ignore")))]
            if worded and network.classes:
                pooled = pooled_scores(network, [texts[i] for i in worded])
                for i, best, row in zip(worded, pooled.argmax(axis=1), pooled):
                    names[i], scores[i] = network.classes[best], min(1.0, float(row[best]))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc", "lang_pred", "score"])

    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "doc long, lang_pred string, score double").withColumnRenamed("doc", id_col)
