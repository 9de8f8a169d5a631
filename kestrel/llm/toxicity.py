"""Toxic spans by a linear-chain conditional random field, and scores from them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.texthash import SIGNS, HashedText, joined, mix, text_chunks

#: Bytes of a word's start that are features beside the whole word.
PREFIXES = (3, 4, 5, 6, 8)
WINDOW = 64
SCORED = "doc long, score double, span_starts array<long>, span_ends array<long>"


@dataclass
class Tagger:
    """Weights of the field (states: 0 clean, 1 toxic) and of the document score."""

    features: np.ndarray  # sorted hashes
    weights: np.ndarray  # evidence for state 1
    bias: float
    steps: np.ndarray  # from state, to state
    score: np.ndarray  # constant, largest marginal, log of one plus their sum


@dataclass
class Words:
    """The words of some texts: text, byte range and feature hashes of each."""

    doc: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    features: np.ndarray  # words x (1 + prefixes); short words repeat the whole word
    data: np.ndarray
    starts: np.ndarray


def read_words(texts: list[bytes]) -> Words:
    data, starts = joined(texts)
    hashed = HashedText(data, fold=True)
    begin, end = hashed.words(SIGNS)
    features = [hashed.ranges(begin, end)]
    for n in PREFIXES:
        features.append(np.where(end - begin > n, mix(hashed.ranges(begin, np.minimum(begin + n, end)) + np.uint64(n)), features[0]))
    return Words(np.searchsorted(starts, begin, "right") - 1, begin, end, np.stack(features, axis=1), hashed.bytes, starts)


def evidence(words: Words, features: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    """What each word says for the toxic state; its features count once each."""
    if not len(features):
        return np.full(len(words.doc), bias)
    at = np.minimum(np.searchsorted(features, words.features), len(features) - 1)
    known = features[at] == words.features
    known[:, 1:] &= words.features[:, 1:] != words.features[:, :1]
    return bias + np.where(known, weights[at], 0.0).sum(axis=1)


def run_chain(maps: np.ndarray) -> np.ndarray:
    """Odds after each of n steps, where step (a, b, c, d) turns odds x into
    (a x + b) / (c x + d).

    The steps are cut into about sqrt(n) blocks that advance side by side: first
    each block's steps are joined into one, which gives the odds at which the next
    block begins, then the blocks are run from there.
    """
    n = len(maps)
    length = max(1, int(np.sqrt(n)))
    blocks = -(-n // length)
    steps = np.tile(np.array([1.0, 0.0, 0.0, 1.0]), (blocks * length, 1))
    steps[:n] = maps
    a, b, c, d = np.ascontiguousarray(steps.reshape(blocks, length, 4).transpose(2, 1, 0))
    p, q, r, s = a[0], b[0], c[0], d[0]
    for k in range(1, length):
        p, q, r, s = a[k] * p + b[k] * r, a[k] * q + b[k] * s, c[k] * p + d[k] * r, c[k] * q + d[k] * s
        size = p + q + r + s
        p, q, r, s = p / size, q / size, r / size, s / size
    odds, x = np.empty((length, blocks)), 1.0
    entry = np.empty(blocks)
    for i, (p1, q1, r1, s1) in enumerate(zip(p.tolist(), q.tolist(), r.tolist(), s.tolist())):
        entry[i] = x
        x = (p1 * x + q1) / (r1 * x + s1)
    for k in range(length):
        entry = (a[k] * entry + b[k]) / (c[k] * entry + d[k])
        odds[k] = entry
    return odds.T.reshape(-1)[:n]


def chain_odds(signal: np.ndarray, doc: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word the odds of the toxic state from the words up to it, and those
    from the words after it. The chain begins anew with every text."""
    gain, t = np.exp(np.clip(signal, -30, 30)), np.exp(steps)
    begins = np.r_[True, doc[1:] != doc[:-1]]
    ends = np.r_[begins[1:], True]
    one, none = np.ones(len(gain)), np.zeros(len(gain))
    forward = np.stack([gain * t[1, 1], gain * t[0, 1], one * t[1, 0], one * t[0, 0]], axis=1)
    forward[begins] = np.stack([none, gain, none, one], axis=1)[begins]
    after = np.r_[gain[1:], 1.0]
    backward = np.stack([after * t[1, 1], one * t[1, 0], after * t[0, 1], one * t[0, 0]], axis=1)
    backward[ends] = [0.0, 1.0, 0.0, 1.0]
    return run_chain(forward), run_chain(backward[::-1])[::-1]


def marginals(signal: np.ndarray, doc: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Chance that each word is toxic, given its whole text."""
    if not len(signal):
        return np.zeros(0)
    forward, backward = chain_odds(signal, doc, steps)
    return forward * backward / (1 + forward * backward)


def slopes_of_likelihood(signal: np.ndarray, doc: np.ndarray, steps: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the log-likelihood of the states ``truth``: for the signal of each
    word, and for ``steps``, from the joint chances of neighbouring states."""
    forward, backward = chain_odds(signal, doc, steps)
    odds = forward * backward
    inner = np.flatnonzero(doc[1:] == doc[:-1])
    before = np.stack([np.ones(len(inner)), forward[inner]])
    after = np.stack([np.ones(len(inner)), np.exp(np.clip(signal[inner + 1], -30, 30)) * backward[inner + 1]])
    joint = before[:, None] * np.exp(steps)[:, :, None] * after[None]
    joint /= joint.sum(axis=(0, 1))
    held = np.bincount(2 * truth[inner].astype(int) + truth[inner + 1].astype(int), minlength=4).reshape(2, 2)
    return truth - odds / (1 + odds), held - joint.sum(axis=2)


def telling_features(words: list[Words], toxic: np.ndarray, min_gain: float = 12.0) -> tuple[np.ndarray, np.ndarray]:
    """Features found in far more toxic than clean texts, by a likelihood-ratio
    test on the texts that hold them, and how sure each is."""
    held, bads, counts, first = [], [], [], 0
    for part in words:
        doc = np.repeat(part.doc, part.features.shape[1])
        once = np.unique(part.features.ravel() ^ mix(doc.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
        features, which = np.unique(part.features.ravel()[once], return_inverse=True)
        held.append(features)
        bads.append(np.bincount(which, toxic[first + doc[once]], len(features)))
        counts.append(np.bincount(which, minlength=len(features)))
        first += len(part.starts) - 1
    features, which = np.unique(np.concatenate(held), return_inverse=True)
    bad = np.bincount(which, np.concatenate(bads), len(features))
    good = np.bincount(which, np.concatenate(counts), len(features)) - bad
    share = toxic.mean()
    n = bad + good
    log_ratio = lambda x, expected: x * np.log(np.maximum(x, 1e-9) / expected)
    gain = 2 * (log_ratio(bad, n * share) + log_ratio(good, n * (1 - share)))
    telling = (gain >= min_gain) & (bad * (1 - share) >= 10 * good * share)
    return features[telling], gain[telling]


def fit_tagger(texts: list[bytes], toxic: np.ndarray, epochs: int = 40, rate: float = 0.5, clean_windows: float = 1.0) -> Tagger:
    """Learn from texts marked as toxic or clean.

    Words of toxic texts that carry a telling feature are labelled toxic, all
    others clean. The field is fitted to these labels by gradient ascent on the
    likelihood of their sequences, and the document score to the texts' marks.
    It reads all windows of ``WINDOW`` words that hold a toxic one, and for each of
    them ``clean_windows`` others, chosen at random.
    """
    words, size, part = [], 0, []
    for i, text in enumerate(texts):
        part.append(text)
        size += len(text)
        if size > 1 << 20 or i == len(texts) - 1:
            words.append(read_words(part))
            size, part = 0, []
    toxic = np.asarray(toxic, float)
    if not len(texts) or toxic.min() == toxic.max():
        rate_of = float(toxic.mean()) if len(texts) else 0.0
        return Tagger(np.zeros(0, np.uint64), np.zeros(0), -5.0, np.zeros((2, 2)), np.array([np.log((rate_of + 1e-3) / (1 - rate_of + 1e-3)), 0.0, 0.0]))
    features, _ = telling_features(words, toxic)

    active, labels, first = [], [], 0
    for part in words:
        at = np.minimum(np.searchsorted(features, part.features), max(len(features) - 1, 0))
        known = (features[at] == part.features) if len(features) else np.zeros(part.features.shape, bool)
        known[:, 1:] &= part.features[:, 1:] != part.features[:, :1]
        marked = known.any(axis=1) & (toxic[first + part.doc] > 0)
        rest = -len(marked) % WINDOW  # filled up with clean words
        active.append(np.pad(np.where(known, at, len(features)), ((0, rest), (0, 0)), constant_values=len(features)).astype(np.int32).reshape(-1, WINDOW, known.shape[1]))
        labels.append(np.pad(marked, (0, rest)).reshape(-1, WINDOW))
        first += len(part.starts) - 1
    active, labels = np.concatenate(active), np.concatenate(labels)
    rng = np.random.default_rng(7)
    with_toxic = np.flatnonzero(labels.any(axis=1))
    without = rng.permutation(np.flatnonzero(~labels.any(axis=1)))[: max(int(clean_windows * len(with_toxic)), 100)]
    chosen = np.r_[with_toxic, without]
    active, labels = active[chosen], labels[chosen].astype(float)
    weights, bias, steps = np.zeros(len(features) + 1), -3.0, np.zeros((2, 2))
    squares = [np.full(len(weights), 1e-6), 1e-6, np.full((2, 2), 1e-6)]
    doc = np.repeat(np.arange(len(labels)), WINDOW)
    truth = labels.ravel()
    for _ in range(epochs if len(labels) else 0):
        miss, pairs = slopes_of_likelihood(bias + weights[active].sum(axis=2).ravel(), doc, steps, truth)
        slopes = [np.bincount(active.ravel(), np.repeat(miss, active.shape[2]), len(weights)) / len(labels) - 1e-4 * weights, miss.mean(), pairs / len(truth) - 1e-3 * steps]
        slopes[0][-1] = 0.0
        for i, g in enumerate(slopes):
            squares[i] = squares[i] + g * g
        weights += rate * slopes[0] / np.sqrt(squares[0])
        bias += rate * slopes[1] / np.sqrt(squares[1])
        steps += rate * slopes[2] / np.sqrt(squares[2])
    tagger = Tagger(features, weights[:-1], float(bias), steps, np.zeros(3))

    rows = np.concatenate([document_measures(part, tagger)[0] for part in words])
    score = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ score, -30, 30)))
        slope = rows.T @ (toxic - p) - 0.01 * score
        score += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(3), slope)
    tagger.score = score
    return tagger


def document_measures(words: Words, tagger: Tagger) -> tuple[np.ndarray, np.ndarray]:
    """For each text a constant, its largest marginal and the log of one plus the
    sum of those over one half; and all marginals."""
    n = len(words.starts) - 1
    chance = marginals(evidence(words, tagger.features, tagger.weights, tagger.bias), words.doc, tagger.steps)
    largest = np.zeros(n)
    np.maximum.at(largest, words.doc, chance)
    total = np.bincount(words.doc, np.where(chance >= 0.5, chance, 0.0), n)
    return np.stack([np.ones(n), largest, np.log1p(total)], axis=1), chance


def learn_tagger(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = 1200) -> Tagger:
    """Fit on at most ``sample`` toxic and three times as many clean texts.

    ``learn`` says which documents may be learned from; among them the choice is
    by a hash of the id, and only the texts of those chosen are read whole. Documents
    without a label are not used; without any the score is the same for all texts.
    """
    marks = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("mark"))
    known = docs.where(learn).select(F.col(id_col).alias("id")).distinct().join(marks, "id").withColumn("order", F.pmod(F.xxhash64("id"), F.lit(1 << 40)))
    most = {0: 3 * sample, 1: sample}
    chosen = []
    for mark, n in known.groupBy("mark").count().collect():
        # more than are needed, but few enough to be sorted
        near = known.where((F.col("mark") == mark) & (F.col("order") < (1 << 40) * (2 * most[mark] + 50) / n))
        chosen += near.orderBy("order", "id").limit(most[mark]).select("id", "mark", "order").collect()
    ids = docs.sparkSession.createDataFrame(chosen, known.select("id", "mark", "order").schema)
    text = F.coalesce(text_col, F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).join(F.broadcast(ids), "id").dropDuplicates(["id"]).collect()  # four times sample at most
    rows.sort(key=lambda r: (r["mark"], r["order"], r["id"]))
    return fit_tagger([bytes(r["text"]) for r in rows], np.array([r["mark"] for r in rows], float))


def score_toxicity(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text and point out its toxic spans.

    Returns ``id_col``, ``score`` (0 to 1) and the code-point offsets at which runs
    of toxic words start and end. Null and empty texts have no spans and the score
    of a text without toxic words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = shared.value
        for keys, texts in text_chunks(batches):
            words = read_words(texts)
            rows, chance = document_measures(words, tagger)
            scores = 1 / (1 + np.exp(-np.clip(rows @ tagger.score, -30, 30)))
            toxic = np.r_[False, chance >= 0.5, False]
            apart = np.r_[True, words.doc[1:] != words.doc[:-1], True] if len(words.doc) else np.ones(1, bool)
            first = np.flatnonzero(toxic[1:-1] & (~toxic[:-2] | apart[:-1])) if len(words.doc) else np.zeros(0, int)
            last = np.flatnonzero(toxic[1:-1] & (~toxic[2:] | apart[1:])) if len(words.doc) else np.zeros(0, int)
            spans: list[tuple[list, list]] = [([], []) for _ in keys]
            if len(first):
                points = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]
                for d, a, b in zip(words.doc[first].tolist(), words.begin[first], words.end[last]):
                    spans[d][0].append(int(points[a] - points[words.starts[d]]))
                    spans[d][1].append(int(points[b] - points[words.starts[d]]))
            lists = [pa.array([s[i] for s in spans], pa.list_(pa.int64())) for i in range(2)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(scores), *lists], names=["doc", "score", "span_starts", "span_ends"])

    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, SCORED).withColumnRenamed("doc", id_col)
