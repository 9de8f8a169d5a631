"""Harmonic packing of tokenized documents into training sequences."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The pattern by which such a tokenizer splits text into units that it encodes
#: one by one: contractions, words, numbers, signs and gaps.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def byte_ranks(definition: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The vocabulary of a byte-level BPE tokenizer file as bytes and ids, and the
    ids of its added tokens, which stand for themselves wherever a text holds them.

    Such files write each byte as a printable character: the printable ones of
    Latin-1 as they are, the others from U+0100 on.
    """
    model = json.loads(definition)
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"].get("merges", [])]
    vocab = model["model"]["vocab"]
    ids = [vocab["".join(m)] for m in merges]
    if (model.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or ids != sorted(ids) or model.get("normalizer"):
        raise ValueError("expected a byte-level BPE tokenizer whose ids follow its merges")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    added = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    if any(t.get(option) for t in model.get("added_tokens", []) for option in ("single_word", "lstrip", "rstrip")):
        raise ValueError("expected added tokens that are matched as they are")
    return {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in added}, added


def size_classes(capacity: int) -> list[int]:
    """The lengths ``capacity // k``, of which k fill a sequence, largest first."""
    return sorted({capacity // k for k in range(1, capacity + 1)}, reverse=True)


def cut(n: int, classes: list[int]) -> list[int]:
    """Lengths of the pieces of a document of ``n`` tokens: always the largest
    class that fits, so few pieces and none between two classes."""
    pieces = [classes[0]] * (n // classes[0])
    n %= classes[0]
    for size in classes[1:]:
        while n >= size:
            pieces.append(size)
            n -= size
    return pieces


def fill_last(open_pieces: list[tuple], capacity: int) -> list[list[tuple]]:
    """Best fit, largest first, for the few pieces that filled no sequence."""
    bins: list[list] = []
    for piece in sorted(open_pieces, key=lambda p: -p[2]):
        fits = [b for b in bins if b[0] >= piece[2]]
        target = min(fits, key=lambda b: b[0]) if fits else None
        if target is None:
            bins.append(target := [capacity, []])
        target[0] -= piece[2]
        target[1].append(piece)
    return [b[1] for b in bins]


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file on the driver, or its JSON
    text. Each document's ids end with ``end_id`` and are cut into pieces whose
    lengths are ``capacity // k``. Every task keeps one open sequence for each
    length and closes it after exactly k pieces, whatever other tasks do; the
    pieces left at its end (under ``capacity`` tokens a length) are packed by
    best fit. Nothing is shuffled, and a task holds only its open sequences.

    Returns a row per piece: the document, the ids before it (``start``), its
    ``length`` and ``ids`` (little-endian 32-bit), the document's token count, and
    where it stands: ``sequence_id`` and the gapless ``offset`` in it. A null text
    is an empty one, which has only ``end_id``; an empty table gives no rows.
    """
    definition = tokenizer
    if not tokenizer.lstrip().startswith("{"):
        with open(tokenizer, encoding="utf-8") as f:
            definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(byte_ranks(definition))
    classes = size_classes(capacity)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, added = shared.value
        encoding = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)
        waiting: dict[int, list[tuple]] = {size: [] for size in classes}
        rows: list[tuple] = []
        next_id = TaskContext.get().partitionId() << 33

        def close(pieces: list[tuple]) -> None:
            nonlocal next_id
            offset = 0
            for piece in pieces:
                rows.append((*piece, next_id, offset))
                offset += piece[2]
            next_id += 1

        def flushed() -> pa.RecordBatch:
            arrays = [pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(zip(*rows[:2000]))]
            del rows[:2000]
            return pa.RecordBatch.from_arrays(arrays, names=[x.split()[0] for x in PIECES.split(", ")])

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*encoding.encode(text.as_py() or "", allowed_special="all"), end_id], "<u4").tobytes()
                start, total = 0, len(ids) // 4
                for size in cut(total, classes):
                    bin_ = waiting[size]
                    bin_.append((doc.as_py(), start, size, ids[4 * start : 4 * (start + size)], total))
                    start += size
                    if len(bin_) == capacity // size:
                        close(bin_)
                        bin_.clear()
                while len(rows) >= 2000:
                    yield flushed()
        for pieces in fill_last([p for bin_ in waiting.values() for p in bin_], capacity):
            close(pieces)
        while rows:
            yield flushed()

    out = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).mapInArrow(pack, PIECES)
    return out.withColumnRenamed("doc", id_col)
