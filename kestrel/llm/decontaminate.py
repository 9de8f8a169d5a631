"""Benchmark passages in a corpus, by latent semantic retrieval."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import saved
from kestrel.llm.texthash import SIGNS, HashedText, joined, text_chunks

#: Words of a block; two neighbouring blocks are a passage, and so overlap.
BLOCK = 32
#: Bytes of encoded text that are worked on in one go; their matrices fit a core's cache.
CHUNK = 1 << 14
#: Parts in which the tasks' sums are added up.
SLICES = 32
FOUND = "doc long, item string, cosine double, shared double, answered double, first_word long, last_word long"


def text_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, without case and signs, and the text each is from."""
    data, starts = joined(texts)
    hashed = HashedText(data, fold=True)
    begin, end = hashed.words(SIGNS)
    return hashed.ranges(begin, end), np.searchsorted(starts, begin, "right") - 1


@dataclass
class Item:
    """A benchmark text, or a part of a long one, as hashed words."""

    name: str
    words: list[int]
    answer: list[int] = field(default_factory=list)


@dataclass
class Terms:
    """The words by which passages are compared: all of the benchmark."""

    hashes: np.ndarray  # sorted

    def of(self, words: np.ndarray) -> np.ndarray:
        """The number of each word's term, or -1."""
        ends = np.zeros(1 << 16, bool)
        ends[self.hashes & np.uint64(0xFFFF)] = True
        maybe = np.flatnonzero(ends[words & np.uint64(0xFFFF)])  # spares most words the search
        at = np.minimum(np.searchsorted(self.hashes, words[maybe]), len(self.hashes) - 1)
        found = np.full(len(words), -1)
        found[maybe] = np.where(self.hashes[at] == words[maybe], at, -1)
        return found


def read_items(benchmark: DataFrame, id_col: str, text_col: str, answer_col: str | None) -> list[Item]:
    """The items, cut to parts of two blocks at most. Texts without words have none."""
    rows = benchmark.select(F.col(id_col).cast("string"), text_col, *([answer_col] if answer_col else [])).collect()
    items = []
    for row in rows:
        words = text_words([(row[1] or "").encode()])[0].tolist()
        answer = text_words([(row[2] or "").encode()])[0].tolist() if answer_col else []
        n = max(1, round(len(words) / (2 * BLOCK)))
        parts = [words[len(words) * i // n : len(words) * (i + 1) // n] for i in range(n)]
        items += [Item(row[0], part, [w for w in answer if w in set(part)]) for part in parts if part]
    return items


def longest_common(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, a bit for each word of ``item``."""
    where: dict[int, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    state = full = (1 << len(item)) - 1
    for word in text:
        if word in where:
            met = state & where[word]
            state = (state + met) | (state - met)
    return len(item) - (state & full).bit_count()


def term_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Ids of some texts, the terms of all their words (-1: none) and each word's text."""
    for keys, rows in text_chunks(batches, CHUNK):
        term = np.frombuffer(b"".join(rows), np.int32)
        yield keys, term, np.repeat(np.arange(len(rows)), [len(r) // 4 for r in rows])


def block_terms(term: np.ndarray, doc: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its block, numbered over all texts, and the distinct pairs of
    block and term."""
    first = np.r_[0, np.flatnonzero(np.diff(doc)) + 1] if len(doc) else np.zeros(0, int)
    position = np.arange(len(doc)) - np.repeat(first, np.diff(np.r_[first, len(doc)]))
    block = np.cumsum(position % BLOCK == 0) - 1
    known = term >= 0
    pairs = np.unique(block[known] * n_terms + term[known])
    return block, pairs // n_terms, pairs % n_terms


def summed(encoded: DataFrame, add: Callable[[np.ndarray, np.ndarray, np.ndarray], None], shape: tuple[int, ...]) -> np.ndarray:
    """Let ``add(total, term, doc)`` add up every text. The tasks' sums are added in
    ``SLICES`` parts on the cluster, so the driver gets one array of ``shape``, which
    follows the benchmark and not the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for _, term, doc in term_chunks(batches):
            add(total, term, doc)
        parts = [x.astype(np.float32).tobytes() for x in np.array_split(total.ravel(), SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], names=["slice", "total"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[i] = totals.get(i, 0) + np.frombuffer(part, np.float32).astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())], names=["slice", "total"])

    schema = "slice int, total binary"
    parts = sorted(encoded.mapInArrow(run, schema).repartition("slice").mapInArrow(merge, schema).collect())
    return np.concatenate([np.frombuffer(p.total) for p in parts]).reshape(shape) if parts else np.zeros(shape)


def unit_blocks(block: np.ndarray, blocks: np.ndarray, held: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The TF-IDF rows of all blocks, scaled to length one, as a matrix over the terms
    that occur, and these terms."""
    terms = np.flatnonzero(np.bincount(held, minlength=len(weights)))
    column = np.zeros(len(weights), int)
    column[terms] = np.arange(len(terms))
    rows = np.zeros((block[-1] + 1 if len(block) else 0, len(terms)), np.float32)
    norms = np.sqrt(np.bincount(blocks, weights[held] ** 2, len(rows)))
    rows[blocks, column[held]] = weights[held] / norms[blocks]
    return rows, terms


def least_cosines(items: list[list[int]], weights: np.ndarray, min_shared: float) -> np.ndarray:
    """The least cosine that an item can have with a part of it that holds
    ``min_shared`` of its words, which is the part of the words that weigh least."""
    least = np.zeros(len(items))
    for i, words in enumerate(items):
        terms, times = np.unique(words, return_counts=True)
        squares = np.sort(np.repeat(weights[terms] ** 2 / times, times)).cumsum()
        least[i] = np.sqrt(np.interp(min_shared * len(words), np.arange(len(words) + 1), np.r_[0, squares]) / squares[-1])
    return least


def highest_cosines(held: np.ndarray, weights: np.ndarray, basis: np.ndarray, latent: np.ndarray, lengths: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """The highest cosine that each item can have with the part of it that a text
    holds, as far as the latent space tells.

    ``held`` says which terms (columns) are in a text. The product of text and item is
    that of their latent vectors and that of what the space leaves out, of which only
    the lengths are known. ``lengths`` are those of the items, and ``inside`` the shares
    of them that lie in the space.
    """
    texts = held @ (weights[:, None] * basis)
    outside = np.sqrt(np.maximum(held @ weights**2 - np.square(texts).sum(axis=1), 0))
    product = texts @ (latent * inside[:, None]).T + outside[:, None] * np.sqrt(np.maximum(1 - inside**2, 0))
    return np.sqrt(np.maximum(product / lengths, 0))


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def latent_items(items: list[list[int]], weights: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The items' latent vectors, scaled to length one, their lengths over all terms,
    and the share of each length that lies in the latent space."""
    latent = np.array([weights[t] @ basis[t] for t in map(np.unique, items)])
    lengths = np.array([np.linalg.norm(weights[t]) for t in map(np.unique, items)])
    return unit(latent), lengths, np.minimum(np.linalg.norm(latent, axis=1) / lengths, 1)


def latent_terms(encoded: DataFrame, weights: np.ndarray, rank: int, rounds: int = 2, seed: int = 7) -> np.ndarray:
    """A basis (terms x rank) of the leading right singular vectors of the corpus's
    TF-IDF blocks, by randomised subspace iteration: each round is one pass that
    multiplies the rows, then their transpose, with what the last one gave. Only
    the space counts for cosines, so the vectors aren't turned to the axes."""
    n = len(weights)
    rank = min(rank, n)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(n, rank)))[0]
    for _ in range(rounds):
        shared = encoded.sparkSession.sparkContext.broadcast((weights, basis.astype(np.float32)))

        def add(total: np.ndarray, term: np.ndarray, doc: np.ndarray) -> None:
            weights, basis = shared.value
            rows, terms = unit_blocks(*block_terms(term, doc, n), weights)
            total[terms] += rows.T @ (rows @ basis[terms])

        product = summed(encoded, add, (n, rank))
        basis = np.linalg.qr(product)[0] if product.any() else basis
    return basis


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", answer_col: str | None = None, rank: int = 96, min_shared: float = 0.6,
    min_answered: float = 0.5, items_at_once: int = 4096,
) -> DataFrame:
    """Documents that hold a benchmark item, or most of its words in their order.

    Passages of all texts and the items are weighted by TF-IDF and projected to
    the ``rank`` leading singular directions of the corpus. Passages are candidates
    unless their latent vector rules out that they hold ``min_shared`` of an item's
    words (``highest_cosines`` under ``least_cosines``), so none is lost. Then the
    longest common subsequence must cover ``min_shared`` of the item's words and
    ``min_answered`` of its answer (of its rarest third without ``answer_col``).

    Returns a row for each document and item: ``id_col``, ``item``, ``cosine``,
    ``shared``, ``answered`` and the range of words looked at. The benchmark is
    the query set: it is read on the driver and compared in blocks of
    ``items_at_once`` with all texts. Null and empty texts match nothing.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    every = read_items(benchmark, item_id_col, item_text_col, answer_col)
    found = None
    for first in range(0, len(every), items_at_once):
        part = _search(source, every[first : first + items_at_once], rank, min_shared, min_answered)
        found = part if found is None else found.unionByName(part)
    found = source.sparkSession.createDataFrame([], FOUND) if found is None else found
    return found.withColumnRenamed("doc", id_col)


def _encoded(source: DataFrame, hashes: np.ndarray) -> DataFrame:
    """Each text as the terms of its words, so that words are hashed once. Texts
    without any term are left out, as they can't hold an item."""
    shared = source.sparkSession.sparkContext.broadcast(Terms(hashes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_chunks(batches, 1 << 18):
            words, doc = text_words(texts)
            term = shared.value.of(words).astype(np.int32)
            ends = np.searchsorted(doc, np.arange(len(keys) + 1))
            some = [i for i in range(len(keys)) if (term[ends[i] : ends[i + 1]] >= 0).any()]
            rows = [term[ends[i] : ends[i + 1]].tobytes() for i in some]
            yield pa.RecordBatch.from_arrays([pa.array([keys[i] for i in some], pa.int64()), pa.array(rows, pa.binary())], names=["doc", "terms"])

    return saved(source.mapInArrow(run, "doc long, terms binary"), "benchmark-words")


def _search(source: DataFrame, items: list[Item], rank: int, min_shared: float, min_answered: float) -> DataFrame:
    hashes = np.array(sorted({w for item in items for w in item.words}), np.uint64)
    n = len(hashes)
    encoded = _encoded(source, hashes)

    def count(total: np.ndarray, term: np.ndarray, doc: np.ndarray) -> None:
        block, _, held = block_terms(term, doc, n)
        total[:-1] += np.bincount(held, minlength=n)
        total[-1] += block[-1] + 1 if len(block) else 0

    counts = summed(encoded, count, (n + 1,))
    weights = np.log((counts[-1] + 2) / (counts[:-1] + 1))
    basis = latent_terms(encoded, weights, rank)
    number = {h: i for i, h in enumerate(hashes.tolist())}
    numbered = [[number[w] for w in item.words] for item in items]
    answers = []
    for item, words in zip(items, numbered):
        rare = set(sorted(words, key=lambda t: -weights[t])[: max(1, len(words) // 3)])
        answers.append([number[w] for w in item.answer] or [t for t in words if t in rare])
    least = least_cosines(numbered, weights, min_shared)
    times = np.zeros((n, len(items)), np.float32)
    for i, words in enumerate(numbered):
        np.add.at(times[:, i], words, 1)
    needed = np.array([min_shared * len(words) for words in numbered])
    names = [item.name for item in items]
    latent = [x.astype(np.float32) for x in latent_items(numbered, weights, basis)]
    shared = source.sparkSession.sparkContext.broadcast((names, numbered, answers, weights.astype(np.float32), basis.astype(np.float32), latent, least, times, needed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, numbered, answers, weights, basis, latent, least, times, needed = shared.value
        for keys, term, doc in term_chunks(batches):
            block, blocks, held = block_terms(term, doc, n)
            if not len(blocks):
                continue
            # passage p is block p and the next one, if that is of the same text
            begins = np.searchsorted(block, np.arange(block[-1] + 2))
            texts = doc[begins[:-1]]
            same = lambda step: (texts[step:] == texts[:-step])[:, None]
            rows, terms = unit_blocks(block, blocks, held, weights)
            some = basis[terms]
            # no subsequence is longer than the number of the item's words around
            has = (rows > 0).astype(np.float32)
            near = has.copy()
            near[1:] = np.maximum(near[1:], same(1) * has[:-1])
            for step in (1, 2):
                near[:-step] = np.maximum(near[:-step], same(step) * has[step:])
            around = near @ times[terms]
            highest = highest_cosines(near, weights[terms], some, *latent)
            row, i = np.nonzero((highest >= least - 1e-3) & (around >= needed - 1e-3))
            best: dict[tuple[int, str], tuple] = {}
            for p, i in zip(row, i):
                near = [q for q in range(max(p - 1, 0), min(p + 3, len(texts))) if texts[q] == texts[p]]
                a, b = begins[near[0]], begins[near[-1] + 1]
                words = term[a:b].tolist()
                found = longest_common(numbered[i], words) / len(numbered[i])
                answered = longest_common(answers[i], words) / len(answers[i])
                if found >= min_shared and answered >= min_answered:
                    text = texts[p]
                    passage = unit((rows[p : p + 2][texts[p : p + 2] == text] @ some).sum(axis=0, keepdims=True))[0]
                    start = np.searchsorted(doc, text)
                    new = (found, float(passage @ latent[0][i]), answered, int(a - start), int(b - start))
                    best[text, names[i]] = max(new, best.get((text, names[i]), new))
            if best:
                rows = [(keys[t], name, c, s, w, a, b) for (t, name), (s, c, w, a, b) in best.items()]
                kinds = [pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.float64(), pa.int64(), pa.int64()]
                arrays = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(arrays, names=[x.split()[0] for x in FOUND.split(", ")])

    return encoded.mapInArrow(run, FOUND)
