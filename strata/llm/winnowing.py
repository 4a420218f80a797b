"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed by a rolling hash, and of every
``window`` hashes in a row the smallest is kept, the rightmost on a tie.  Two
texts that share ``gram + window - 1`` characters in a row therefore share a
kept hash, and the positions tell where.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from strata.llm.common import staged, text_blocks

GRAM = 16
WINDOW = 16
_BASE = 0x2545F4914F6CDD1D
_WORD = (1 << 64) - 1


def rolling(points: np.ndarray, gram: int) -> np.ndarray:
    """A 32-bit polynomial hash of every run of ``gram`` code points, built by
    joining runs of doubling length."""
    run, size = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    out, done = None, 0
    while True:
        if gram & size:
            if out is None:
                out = run
            else:
                ends = run[done:]
                out = out[:len(ends)] * np.uint64(pow(_BASE, size, _WORD + 1)) + ends
            done += size
        if done == gram:
            out = out[:len(points) - gram + 1]
            return (out ^ out >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)
        run = run[:-size] * np.uint64(pow(_BASE, size, _WORD + 1)) + run[size:]
        size *= 2


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes and their positions (in characters), by position.

    A text shorter than ``gram`` is one run, one with fewer than ``window``
    runs keeps its smallest hash, and an empty text keeps none.
    """
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if not len(points):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    hashes = rolling(points, min(gram, len(points)))
    # A later position gives a smaller key, so ties go to the right.
    turned = (_WORD >> 32) - np.arange(len(hashes), dtype=np.int64)
    least = hashes << np.uint64(32) | turned.astype(np.uint64)
    wanted, size = min(window, len(hashes)), 1
    while size < wanted:
        step = min(size, wanted - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    kept = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return (kept >> np.uint64(32)).astype(np.uint32), (_WORD >> 32) - (kept & np.uint64(_WORD >> 32)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two sets of kept hashes (Jaccard); 1 if both are
    empty."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) + len(b) else 1.0


def digest(kept: tuple[np.ndarray, np.ndarray]) -> str:
    """A fingerprint's hashes and positions as 32 hexadecimal digits."""
    return xxhash.xxh3_128_hexdigest(kept[0].astype("<u4").tobytes() + kept[1].astype("<i8").tobytes())


def fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``hashes`` and ``positions`` of each row's whole text; NULL
    and empty texts have none, and repeated rows give repeated results."""
    def run(batches):
        for block, texts in text_blocks(batches):
            kept = [winnow(t, gram, window) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([k[0].astype(np.int64) for k in kept], pa.list_(pa.int64())),
                 pa.array([k[1] for k in kept], pa.list_(pa.int64()))], names=["doc_id", "hashes", "positions"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(
        run, "doc_id long, hashes array<long>, positions array<long>")


EDITS = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                   ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                   ("near_edited", pa.float64()), ("near_next", pa.float64())])
# What a range of documents leaves open: its last document, which needs the
# first text of the next range.
_OPEN = pa.schema([("place", pa.int32()), ("last_text", pa.string()), ("first_text", pa.string())])


def _compare(doc_id: int | None, text: str, following: str, kept, kept_next, gram: int, window: int) -> tuple:
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    kept_edited = winnow(edited, gram, window)
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), digest(kept), digest(kept_edited),
            likeness(kept[0], kept_edited[0]), likeness(kept[0], kept_next[0]))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def edit_resistance(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """How far each document's fingerprint survives a large edit.

    For every row of ``docs`` (``doc_id``, ``text``) the last half of its
    characters, rounded down, is replaced by as many from the start of the
    next document by ``doc_id`` (after the last: the first).  Returns the
    columns of ``EDITS``; ``near_edited`` and ``near_next`` are the likeness of
    the document's fingerprint to the edited text's and the next document's.

    NULL texts are empty; rows that share a ``doc_id`` follow each other by
    text; a single row is its own next document; an empty table gives an empty
    result.  Texts are shuffled once, by ranges of ``doc_id``.  The last
    document of a range meets the first of the next range in a second, small
    step with one row a range.
    """
    both = pa.schema([*EDITS, *_OPEN])

    def within(batches):
        first = last = kept = None
        for block, texts in text_blocks(batches):
            rows = []
            for doc_id, text in zip(block.column("doc_id").to_pylist(), texts):
                kept_next = winnow(text, gram, window)
                if last is None:
                    first = text
                else:
                    rows.append((*_compare(*last, text, kept, kept_next, gram, window), None, None, None))
                last, kept = (doc_id, text), kept_next
            if rows:
                yield _batch(rows, both)
        if last is not None:
            place = TaskContext.get().partitionId()
            yield _batch([(last[0], *[None] * 6, place, last[1], first)], both)

    def between(batches):
        for batch in batches:
            yield _batch([_compare(r["doc_id"], r["last_text"], r["next_text"], winnow(r["last_text"], gram, window),
                                   winnow(r["next_text"], gram, window), gram, window) for r in batch.to_pylist()], EDITS)

    ordered = (docs.select(docs["doc_id"].cast("long"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    found = staged(ordered.mapInArrow(within, from_arrow_schema(both)), "edits")
    ends = found.filter("place is not null").select("doc_id", *_OPEN.names)
    places = sorted(r.place for r in ends.select("place").collect())
    after = docs.sparkSession.createDataFrame(list(zip(places, places[1:] + places[:1])), "place int, next_place int")
    pairs = ends.join(after, "place").join(
        ends.select(F.col("place").alias("next_place"), F.col("first_text").alias("next_text")), "next_place")
    return (found.filter("place is null").select(EDITS.names)
            .union(pairs.select("doc_id", "last_text", "next_text").mapInArrow(between, from_arrow_schema(EDITS))))
