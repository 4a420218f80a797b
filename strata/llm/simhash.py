"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two 64-bit fingerprints that differ in at most 2r bits meet at a value that
differs from either in at most r bits.  So every distinct fingerprint emits
all variants within r bits, and equal variants bring close pairs together.

The variants of a fingerprint share few leading parts: with r = 2 and the
first t bits as the part, 2,081 variants have 1 + t + t(t-1)/2 parts.  The
shuffle therefore carries the fingerprint once per part, and the task of a
part writes out the variants that begin with it.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import staged, text_blocks
from strata.llm.components import components, local_roots

BITS = 64
SEED = 42
VARIANTS_PER_TASK = 6_000_000


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    A bit is set where more than half of the shingles' hashes have it.  Words
    lie between ASCII white space, with A to Z in lower case.  A shorter text
    is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())],
                      np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    packed = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(packed.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed long) of each whole text."""
    def run(batches):
        for block, texts in text_blocks(batches):
            found = pa.array([fingerprint(t, shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), found], names=["doc_id", "fingerprint"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


@functools.lru_cache(maxsize=64)
def flips(bits: int, most: int) -> np.ndarray:
    """All masks of the low ``bits`` bits with at most ``most`` set."""
    return np.array([sum(1 << i for i in chosen) for n in range(most + 1)
                     for chosen in itertools.combinations(range(bits), n)], np.uint64)


def _volume(bits: int, most: int) -> int:
    """How many masks ``flips`` gives."""
    return sum(math.comb(bits, n) for n in range(most + 1))


def _meeting(prints: np.ndarray, spent: np.ndarray, part_bits: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``prints`` whose variants meet within one part.

    Reaching the part costs each fingerprint ``spent`` of its flips.  Equal
    variants are found by sorting, and each is tied to the first that has it.
    """
    low_bits = BITS - part_bits
    low = prints & np.uint64((1 << low_bits) - 1)
    variants, owners = [], []
    for used in range(radius + 1):
        own = np.flatnonzero(spent == used)
        masks = flips(low_bits, radius - used)
        variants.append((low[own][:, None] ^ masks).ravel())
        owners.append((own, len(masks)))
    variants = np.concatenate(variants)
    in_order = np.sort(variants)
    shared = np.unique(in_order[1:][in_order[1:] == in_order[:-1]])
    del in_order
    # A small bitmap rules out nearly all variants before the exact search.
    mix = lambda v: (v * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(BITS - 24)
    marked = np.zeros(1 << 24, bool)
    marked[mix(shared)] = True
    at = np.flatnonzero(marked[mix(variants)])
    if len(shared):
        at = at[shared[np.minimum(np.searchsorted(shared, variants[at]), len(shared) - 1)] == variants[at]]
    variants = variants[at]
    sizes = [len(own) * n for own, n in owners]
    group = np.searchsorted(np.cumsum(sizes), at, side="right")
    owner = np.empty(len(at), np.int64)
    for g, (own, n) in enumerate(owners):
        here = group == g
        owner[here] = own[(at[here] - sum(sizes[:g])) // n]
    order = np.lexsort((owner, variants))
    variants, owner = variants[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], variants[1:] != variants[:-1]])) if len(at) else at
    first = np.repeat(owner[starts], np.diff(starts, append=len(at)))
    pairs = np.unique(first[first != owner] * len(prints) + owner[first != owner])
    return pairs // len(prints), pairs % len(prints)


def _pairs_of_part(prints: np.ndarray, rows: np.ndarray, part_bits: int, part: int, radius: int,
                   most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of one part, in turns of at most about ``most`` variants: a
    part that a large group of close fingerprints overfills is cut into its
    sub-parts, one after the other."""
    spent = np.bitwise_count((prints[rows] >> np.uint64(BITS - part_bits)) ^ np.uint64(part))
    rows, spent = rows[spent <= radius], spent[spent <= radius]
    volumes = np.array([_volume(BITS - part_bits, radius - used) for used in range(radius + 1)])
    if volumes[spent].sum() > most and part_bits < 56:
        for k in range(16):
            yield from _pairs_of_part(prints, rows, part_bits + 4, part << 4 | k, radius, most)
    elif len(rows) > 1:
        a, b = _meeting(prints[rows], spent, part_bits, radius)
        yield rows[a], rows[b]


def _links_of_part(table: pa.Table, part_bits: int, radius: int, most: int) -> pa.Table:
    """Links between the fingerprints whose variants begin with one part.

    Every pair is verified.  One link per fingerprint and local group is
    returned, which keeps what is connected without listing all pairs.
    """
    table = table.sort_by("node")
    node = table["node"].to_numpy()
    prints = table["fingerprint"].to_numpy().view(np.uint64)
    a = b = np.zeros(0, np.int64)
    for found in _pairs_of_part(prints, np.arange(len(prints)), part_bits, table["part"][0].as_py(), radius, most):
        near = np.bitwise_count(prints[found[0]] ^ prints[found[1]]) <= 2 * radius
        a, b = np.concatenate([a, found[0][near]]), np.concatenate([b, found[1][near]])
    root = local_roots(len(node), a, b)
    tied = np.flatnonzero(root != np.arange(len(node)))
    return pa.table({"a": node[root[tied]], "b": node[tied]})


def near_links(nodes: DataFrame, max_distance: int, most: int = 4 * VARIANTS_PER_TASK) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``nodes`` (``node``,
    ``fingerprint``, both distinct) within ``max_distance`` bits, an even
    number.  A task holds about ``most`` variants at a time."""
    if max_distance % 2 or not 0 < max_distance <= 6:
        raise ValueError("max_distance must be 2, 4 or 6")
    radius = max_distance // 2
    total = nodes.count() * len(flips(BITS, radius))
    part_bits = min(24, max(6, math.ceil(math.log2(max(1, total) / VARIANTS_PER_TASK))))
    masks = F.array(*[F.lit(int(m)) for m in flips(part_bits, radius)])
    own = F.shiftrightunsigned("fingerprint", BITS - part_bits)
    parts = nodes.select("node", "fingerprint", F.explode(F.transform(masks, lambda m: own.bitwiseXOR(m))).alias("part"))
    return parts.groupBy("part").applyInArrow(lambda table: _links_of_part(table, part_bits, radius, most), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id`` of each
    row of ``docs`` (``doc_id``, ``text``).

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked, and ``component_id`` is the smallest ``doc_id`` reachable by
    links.  Equal fingerprints are brought together first, so the copies of a
    text count once.  NULL and texts without words have fingerprint 0 and are
    linked like any other; repeated rows give repeated results; a NULL
    ``doc_id`` never names a component.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-prints")
    found = components(near_links(distinct.filter("node is not null"), max_distance))
    named = distinct.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
