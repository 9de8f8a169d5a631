"""Byte-level BPE: whole texts to token ids with their offsets, and back."""

from __future__ import annotations

import base64
import heapq
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.texthash import joined, text_chunks

#: Kinds of code points. An apostrophe that a contraction follows has the last two:
#: one for 's, 't, 'm and 'd, one for 're, 've and 'll.
LETTER, NUMBER, SIGN, LAST_SPACE, LAST_BLANK, BLANK, END, SHORT, LONG = range(9)
#: What the unit is that a code point belongs to. A space opens the unit after it;
#: "one more" and "two more" are letters of a contraction that are still to come.
FRESH, LETTERS, NUMBERS, SIGNS, SPACE, BLANKS, ONE_MORE, TWO_MORE = range(8)
#: The code points with Unicode's property White_Space.
WHITE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Letters and numbers of Unicode 16, which Python 3.13 doesn't know yet: first and
#: last code point.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NEW_NUMBERS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]
#: Longer pieces are merged anew each time, and no more are kept, which bounds the
#: cache to some 200 MB.
CACHED_BYTES = 64
CACHED_PIECES = 1 << 20


@cache
def kinds() -> np.ndarray:
    """``LETTER``, ``NUMBER``, ``SIGN`` or ``BLANK`` for every code point."""
    table = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)], np.uint8)
    for kind, ranges in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first, last in ranges:
            table[first : last + 1] = kind
    table[WHITE] = BLANK
    return table


def _steps() -> tuple[np.ndarray, np.ndarray]:
    """For each kind and state: the next state, and whether a unit begins there."""
    after, begins = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for kind, state in ((LETTER, LETTERS), (NUMBER, NUMBERS), (SIGN, SIGNS), (SHORT, SIGNS), (LONG, SIGNS)):
        after[kind] = state
        begins[kind, [state, SPACE]] = False
    for kind, rest in ((SHORT, ONE_MORE), (LONG, TWO_MORE)):
        after[kind, begins[kind]] = rest
    after[LETTER, [TWO_MORE, ONE_MORE]] = ONE_MORE, FRESH
    begins[LETTER, [TWO_MORE, ONE_MORE]] = False
    after[BLANK], begins[BLANK, BLANKS] = BLANKS, False
    after[LAST_SPACE] = SPACE
    return after, begins


@cache
def transitions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions from state to state that sequences of kinds give (the first
    nine are the kinds' own), what one after another gives, and where units begin."""
    after, begins = _steps()
    found = [tuple(row) for row in after.tolist()]
    known = {f: i for i, f in reversed(list(enumerate(found)))}
    for f in found:  # grows while it is read
        for kind in after:
            g = tuple(kind[list(f)].tolist())
            if g not in known:
                known[g] = len(found)
                found.append(g)
    functions = np.array(found, np.uint8)
    then = np.array([[known[tuple(kind[f].tolist())] for kind in after] for f in functions], np.uint8)
    return functions, then, begins


def unit_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the units begin that are encoded one by one: contractions, and runs of
    letters, numbers or signs, each with a space before it, and white space.

    ``points`` holds code points of texts with one more after each, at ``ends``;
    these begin a unit too. Every code point is a function from the state before it
    to the one after. Functions can be joined in any grouping, so the row is cut
    into about sqrt(n) blocks that advance side by side: first each block's
    functions become one, which gives the state at which the next block begins.
    """
    kind = kinds()[points]
    kind[ends] = END
    following = np.r_[kind[1:], np.uint8(END)]
    last = (kind == BLANK) & (following != BLANK) & (following != END)
    kind[last] = np.where(points[last] == 32, LAST_SPACE, LAST_BLANK)
    quote = np.flatnonzero(points == 39)
    if len(quote):
        near = np.r_[points, [0, 0]]
        one, two = near[quote + 1], near[quote + 2]
        kind[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pair = np.isin(one, [ord("r"), ord("v")]) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        kind[quote[pair]] = LONG

    functions, then, begins = transitions()
    length = max(1, int(len(kind) ** 0.5))
    blocks = -(-len(kind) // length)
    steps = np.full(blocks * length, END, np.uint8)
    steps[: len(kind)] = kind
    steps = np.ascontiguousarray(steps.reshape(blocks, length).T)
    whole = steps[0]
    for step in steps[1:]:
        whole = then[whole, step]
    state, entry = FRESH, np.empty(blocks, np.uint8)
    for i, f in enumerate(functions[whole].tolist()):
        entry[i] = state
        state = f[state]
    found = np.empty(steps.shape, bool)
    for i, step in enumerate(steps):
        found[i] = begins[step, entry]
        entry = functions[step, entry]
    return np.flatnonzero(found.T.reshape(-1)[: len(kind)])


class PairMerges(dict):
    """Token ids of pieces of text as rows of 32-bit numbers, merged when first
    asked for. Python workers keep it from one task to the next."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.table = token_table(ranks)

    def __missing__(self, piece: bytes) -> bytes:
        known = self.ranks.get(piece)
        ids = array("i", self.merged(piece) if known is None else [known]).tobytes()
        if len(piece) <= CACHED_BYTES:
            self[piece] = ids
        return ids

    def merged(self, piece: bytes) -> list[int]:
        """Join the neighbours whose union has the lowest rank, the first of equal
        ones, until none has any."""
        rank, n = self.ranks.get, len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n))  # of the part that begins there
        waiting = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, i, j = heapq.heappop(waiting)
            middle = end[i]
            if middle <= i or middle >= j or end[middle] != j:
                continue  # one of the two has been joined since
            end[i], end[middle] = j, 0
            if j < n:
                before[j] = i
                if (r := rank(piece[i : end[j]])) is not None:
                    heapq.heappush(waiting, (r, i, end[j]))
            if i and (r := rank(piece[before[i] : j])) is not None:
                heapq.heappush(waiting, (r, before[i], j))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file with a base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encode_texts(texts: list[bytes], merges: PairMerges) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of all texts in a row, the byte of its text at which each token
    begins, and where each text's ids begin (and the last ones end)."""
    data, starts = joined(texts)
    data += b"\n"
    points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
    place = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    edges = place[unit_starts(points, np.searchsorted(place, starts[1:] - 1))]
    pieces = [data[a:b] for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(data)])]
    for i in np.searchsorted(edges, starts[1:] - 1).tolist():
        pieces[i] = b""  # what stands between two texts
    ids = np.frombuffer(b"".join(map(merges.__getitem__, pieces)), np.int32)
    size = merges.table[2][ids]
    begin = np.cumsum(size) - size
    first_byte = np.r_[0, np.cumsum([len(t) for t in texts])]
    first = np.searchsorted(begin, first_byte)
    return ids, (begin - np.repeat(first_byte[:-1], np.diff(first))).astype(np.int32), first


def decode_ids(ids: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> bytes:
    """Put the bytes of each token where its offset says, counted from the first."""
    if not len(ids):
        return b""
    size = sizes[ids]
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    out = np.empty(int(offsets[-1] - offsets[0] + size[-1]), np.uint8)
    out[np.repeat(offsets - offsets[0], size) + within] = vocabulary[np.repeat(begin[ids], size) + within]
    return out.tobytes()


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text by byte-pair ranks, without special tokens.

    Returns ``id_col``, ``ids`` and ``offsets``, the byte of the UTF-8 text at which
    each token begins, in the order of the text. A null text is an empty one and has
    no ids; rows with the same id are encoded each for itself; an empty table gives
    no rows. Texts of any length are read whole, and other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PairMerges(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = shared.value
        for keys, texts in text_chunks(batches):
            ids, offsets, first = encode_texts(texts, merges)
            lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(x, pa.int32())) for x in (ids, offsets)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *lists], names=["doc", "ids", "offsets"])
            if len(merges) > CACHED_PIECES:
                merges.clear()

    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "doc long, ids array<int>, offsets array<int>").withColumnRenamed("doc", id_col)


def token_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, and by id where each begins and its size."""
    begin, sizes = (np.zeros(max(ranks.values(), default=-1) + 1, np.int64) for _ in range(2))
    at = 0
    for token, i in ranks.items():
        begin[i], sizes[i] = at, len(token)
        at += len(token)
    return np.frombuffer(b"".join(ranks), np.uint8), begin, sizes


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``ids``, and ``decoded``, the bytes that ``ids`` and ``offsets``
    stand for. Part of a text's ids (with their offsets) gives that part. Null
    lists are empty ones."""
    shared = encoded.sparkSession.sparkContext.broadcast(token_table(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            texts = [decode_ids(*(np.array([]) if x.values is None else x.values.to_numpy() for x in pair), *table) for pair in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.binary())], names=["doc", "ids", "decoded"])

    source = encoded.select(F.col(id_col).cast("long").alias("doc"), "ids", "offsets")
    return source.mapInArrow(run, "doc long, ids array<int>, decoded binary").withColumnRenamed("doc", id_col)
