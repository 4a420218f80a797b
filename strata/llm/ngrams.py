"""Scoring texts with a smoothed word-pair model kept in a Bloom filter.

Counting: words and pairs of neighbouring words are counted over the whole
training text, whatever their number.  The most frequent words form the
vocabulary, a table that every worker holds; the counts of the others come
from a join.

The pair counts go to a log-frequency Bloom filter.  A count is rounded to a
power of ``BASE``, and a pair is inserted once per level up to its own.
Asking for levels 1, 2, ... until one is missing gives the level back, a
little too high at times and never too low.

With c the exact word counts and N, V the tokens and distinct tokens in
training, a token w after h has the chance

    (q(h, w) + K * P(w)) / (c(h) + K),
    P(w) = (c(w) + 0.1) / (N + 0.1 * (V + 1)),

where q is what the filter answers, but no more than either word's count.  The
first token of a text has the chance P(w).  Tokens that need the count of a word
outside the vocabulary get it by the join, so scores don't depend on its size.

The filter is cut into segments by the pairs' hashes.  A text's score is a sum
over its tokens and each token needs one segment, so a filter too large for
one broadcast is sent in groups of segments, with a pass over the texts each.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import staged, text_blocks

VOCABULARY = 1 << 20
BASE = 1.5
PRIOR = 5.0  # K above
PROBES = 7  # hash functions per level, for an error of about 1 %
BITS_PER_ENTRY = 10
SEGMENTS = 64  # at least
SEGMENT_TOKENS = 2_000_000  # training tokens per segment, at most
MAX_FILTER_BYTES = 64 << 20  # of one broadcast
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD1342543DE82EF95)  # odd, so that it has an inverse
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(1).integers(1 << 63, 1 << 64, 256, np.uint64)
_IN_WORD = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWEST = np.ceil(BASE ** np.arange(100))  # count of each level, from 1
_MIDDLE = np.concatenate([[0], (_LOWEST[:-1] + _LOWEST[1:] - 1) / 2])


def _mixed(pairs: np.ndarray) -> np.ndarray:
    x = pairs.astype(np.uint64) * _MIX
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def token_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit keys of the distinct tokens, the place among them of each token
    of all texts end to end, and the number of tokens of each text.  Tokens are
    the words between ASCII white space, with A to Z in lower case, and one end.
    """
    runs, run, size = [], [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size > 100_000:  # so that a run's arrays stay in the processor's cache
            runs.append(_hashed_tokens(run))
            run, size = [], 0
    hashed, counts = (np.concatenate(c) for c in zip(*runs, _hashed_tokens(run)))
    codes, keys = pd.factorize(hashed)
    return keys, codes, counts


def _hashed_tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The key of each token, and the number of tokens of each text.

    A word's key is a polynomial of its bytes, taken from running sums over
    all texts instead of word by word.  Ends are the byte 255, which UTF-8 never
    holds.
    """
    flat = np.frombuffer(b"".join([b" %b \xff " % text.encode() for text in texts]).lower(), np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[flat])) + 1
    starts, stops = edges[::2], edges[1::2]
    powers = np.full(len(flat), _BASE)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[flat] * np.multiply.accumulate(powers))])
    powers[:] = _BASE_INVERSE
    hashed = (sums[stops] - sums[starts]) * np.multiply.accumulate(powers)[starts]
    return _mixed(hashed).view(np.int64), np.diff(np.flatnonzero(flat[starts] == 255), prepend=-1)


END = token_keys([""])[0][0]


def _combined(blocks, names: list[str], most: int = 4_000_000):
    """The counts of all ``blocks`` (distinct keys and their counts), added up
    until ``most`` distinct keys are held."""
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for new_keys, new_counts in blocks:
        both = np.concatenate([keys, new_keys])
        order = np.argsort(both, kind="stable")
        weights = np.concatenate([counts, new_counts])[order]
        starts = np.flatnonzero(np.diff(both[order], prepend=both[order[:1]] - 1)) if len(both) else order
        keys, counts = both[order][starts], np.add.reduceat(weights, starts) if len(both) else weights
        if len(keys) > most:
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=names)
            keys = counts = np.zeros(0, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=names)


def count_words(docs: DataFrame) -> DataFrame:
    """``key`` and ``n`` of every distinct token, counted per task first."""
    def counts(texts):
        keys, codes, _ = token_keys(texts)
        return keys, np.bincount(codes, minlength=len(keys))

    def run(batches):
        yield from _combined((counts(texts) for _, texts in text_blocks(batches, block_chars=2_000_000)), ["key", "n"])

    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens, by rising key, with their exact counts."""
    keys: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Place in the vocabulary, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    @property
    def size(self) -> float:
        return self.tokens + 0.1 * (self.distinct + 1)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """64-bit keys of pairs of tokens, from the tokens' keys."""
    return (_mixed(first) + second.astype(np.uint64)).view(np.int64)


def neighbours(keys: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From what ``token_keys`` gives: where the tokens stand that have one
    before them in their text, the place of each one's pair among the distinct
    pairs, and the keys of these."""
    after = np.ones(len(codes), bool)
    after[np.cumsum(counts) - counts] = False
    at = np.flatnonzero(after)
    turn, distinct = pd.factorize(codes[at - 1].astype(np.int64) << 32 | codes[at])
    return at, turn, pair_keys(keys[distinct >> 32], keys[distinct & 0xFFFFFFFF])


def level_of(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_LOWEST, counts, side="right")


def count_of(levels: np.ndarray) -> np.ndarray:
    """The middle count of each level; 0 for level 0."""
    return _MIDDLE[levels]


def _slots(mixed: np.ndarray, level: int, probe: int, bits: np.ndarray | int) -> np.ndarray:
    """The bit, within its segment of ``bits``, of one probe."""
    salt = ((probe + 1) * 0xA24BAED4963EE407 + level * 0x9FB21C651E98DF25) % (1 << 64)
    x = (mixed ^ np.uint64(salt)) * _MIX
    x = (x ^ x >> np.uint64(32)) * _MIX
    return (x >> np.uint64(32)) * np.asarray(bits, np.uint64) >> np.uint64(32)


def fill_segment(pairs: np.ndarray, levels: np.ndarray) -> bytes:
    """The bits of one segment, which holds ``pairs`` up to their levels."""
    size = max(64, math.ceil(int(levels.sum()) * BITS_PER_ENTRY / 8))
    bits, mixed = np.zeros(size * 8, bool), _mixed(pairs)
    for level in range(1, int(levels.max()) + 1):
        mixed, levels = mixed[levels >= level], levels[levels >= level]
        for probe in range(PROBES):
            bits[_slots(mixed, level, probe, size * 8).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass(frozen=True)
class CountFilter:
    """Segments ``first`` to ``last`` of a log-frequency Bloom filter of
    ``segments``; a pair's own hash picks its segment."""
    segments: int
    first: int
    last: int
    sizes: np.ndarray  # bytes of each segment held
    bits: np.ndarray  # the bytes of all these, end to end

    @classmethod
    def of(cls, segments: int, first: int, last: int, filled: dict[int, bytes]) -> CountFilter:
        """From the bytes of the segments that hold pairs."""
        each = [filled.get(k, b"\0") for k in range(first, last + 1)]
        return cls(segments, first, last, np.array([len(b) for b in each]), np.frombuffer(b"".join(each), np.uint8))

    def holds(self, pairs: np.ndarray) -> np.ndarray:
        """Whether each pair's segment is here."""
        segment = _mixed(pairs) % np.uint64(self.segments)
        return (segment >= self.first) & (segment <= self.last)

    def level(self, pairs: np.ndarray) -> np.ndarray:
        """The stored level of each pair: the last one whose probes all hit."""
        levels = np.zeros(len(pairs), np.int64)
        asked, mixed, level = np.arange(len(pairs)), _mixed(pairs), 0
        segment = (mixed % np.uint64(self.segments)).astype(np.int64) - self.first
        start, bits = (np.cumsum(self.sizes) - self.sizes)[segment], self.sizes[segment] * 8
        while len(asked) and level < len(_MIDDLE) - 1:
            level += 1
            for probe in range(PROBES):
                slot = _slots(mixed, level, probe, bits).astype(np.int64)
                hit = self.bits[start + (slot >> 3)] >> (slot & 7).astype(np.uint8) & 1 > 0
                asked, mixed, start, bits = asked[hit], mixed[hit], start[hit], bits[hit]
            levels[asked] = level
        return levels


def build_filter(docs: DataFrame, segments: int) -> DataFrame:
    """``segment`` and its ``bits``, with every pair of neighbouring tokens of
    ``docs``.  Pairs are counted per task first and travel as packed arrays;
    one task adds up and fills a segment."""
    def pairs(texts):
        _, turn, distinct = neighbours(*token_keys(texts))
        return distinct, np.bincount(turn, minlength=len(distinct))

    def run(batches):
        for batch in _combined((pairs(texts) for _, texts in text_blocks(batches, block_chars=2_000_000)), ["pair", "n"]):
            keys, counts = batch.column("pair").to_numpy(), batch.column("n").to_numpy()
            segment = (_mixed(keys) % np.uint64(segments)).astype(np.int64)
            order = np.argsort(segment, kind="stable")
            edges = np.searchsorted(segment[order], np.arange(segments + 1))
            parts = [(k, keys[order[a:b]].tobytes(), counts[order[a:b]].tobytes())
                     for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts)], names=["segment", "pairs", "counts"])

    def fill(table):
        keys, counts = (np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in ("pairs", "counts"))
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
        bits = fill_segment(keys[order][starts], level_of(np.add.reduceat(counts[order], starts)))
        return pa.table({"segment": table["segment"][:1], "bits": [bits]})

    return (docs.select("text").mapInArrow(run, "segment long, pairs binary, counts binary")
            .groupBy("segment").applyInArrow(fill, "segment long, bits binary"))


@dataclass(frozen=True)
class PairModel:
    vocabulary: Vocabulary
    words: DataFrame  # key and n of every distinct token
    segments: int
    filled: DataFrame  # segment and bits of those that hold pairs
    groups: list[tuple[int, int]]  # first and last segment of each broadcast


def train(docs: DataFrame, vocabulary_size: int = VOCABULARY, max_filter_bytes: int = MAX_FILTER_BYTES) -> PairModel:
    """The model of ``docs`` (``text``).  The filter grows with the number of
    distinct pairs; ``max_filter_bytes`` bounds what is broadcast at once."""
    words = staged(count_words(docs), "word-counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.desc("n"), "key").limit(vocabulary_size).toArrow()
    order = np.argsort(top["key"].to_numpy())
    vocabulary = Vocabulary(top["key"].to_numpy()[order], top["n"].to_numpy()[order], tokens, distinct)
    segments = max(SEGMENTS, math.ceil(tokens / SEGMENT_TOKENS))
    filled = staged(build_filter(docs, segments), "pair-filter")
    sizes = dict(filled.select("segment", F.octet_length("bits")).collect())
    groups, held = [(0, 0)], sizes.get(0, 0)
    for k in range(1, segments):
        held += sizes.get(k, 0)
        if held > max_filter_bytes:
            groups.append((k, k))
            held = sizes.get(k, 0)
        groups[-1] = (groups[-1][0], k)
    return PairModel(vocabulary, words, segments, filled, groups)


def _score_block(words: Vocabulary, pairs: CountFilter, texts: list[str]) -> dict[str, np.ndarray | pa.Array]:
    """What one pass over the texts knows of their scores: the parts of the
    tokens whose pairs are in ``pairs``.  The first tokens of texts belong to
    the first segment."""
    keys, codes, counts = token_keys(texts)
    ends = np.cumsum(counts)
    starts = ends - counts
    places = words.places(keys)
    inside = places >= 0
    exact = np.where(inside, words.counts[places], 0) if len(words.counts) else np.zeros(len(keys), np.int64)
    most = np.where(inside, exact, np.inf)
    at, turn, distinct = neighbours(keys, codes, counts)
    here = pairs.holds(distinct)
    found = np.zeros(len(distinct))
    found[here] = count_of(pairs.level(distinct[here]))
    mine, stored, before = np.zeros(len(codes), bool), np.zeros(len(codes)), np.full(len(codes), math.log10(PRIOR))
    mine[at], mine[starts] = here[turn], pairs.first == 0
    stored[at] = np.minimum(found[turn], np.minimum(most[codes[at - 1]], most[codes[at]]))
    # For a first word outside the vocabulary, this part comes with its count.
    before[at] = np.where(inside, np.log10(exact + PRIOR), 0.0)[codes[at - 1]]
    alone, known = ((exact + 0.1) / words.size)[codes], inside[codes]
    bounded = np.ones(len(codes), bool)  # by the first word's count
    bounded[at] = inside[codes[at - 1]] | (stored[at] == 0)
    total = lambda values: np.add.reduceat(np.where(mine, values, 0), starts)
    open_at = np.flatnonzero(mine & ~(known & bounded))
    second, first = ~known[open_at], ~bounded[open_at]
    split = lambda values, missing=None: pa.ListArray.from_arrays(
        np.concatenate([[0], np.searchsorted(open_at, ends)]).astype(np.int32), pa.array(values, mask=missing))
    return {"n_tokens": total(1), "n_known": total(known.astype(np.int64)),
            "base": total(np.where(known, np.log10(alone), 0.0)),
            "score": total(np.where(known & bounded, np.log10(stored + PRIOR * alone), 0.0) - before),
            # The words to look up: the token's own, then the one before it, or either alone.
            "rare": split(np.where(second, keys[codes[open_at]], keys[codes[open_at - 1]])),
            "also": split(keys[codes[open_at - 1]], ~(first & second)),
            "alone": split(alone[open_at], second), "stored": split(stored[open_at])}


def _pass(docs: DataFrame, model: PairModel, first: int, last: int) -> DataFrame:
    """The parts of the scores that need the segments ``first`` to ``last``."""
    filled = model.filled.filter(F.col("segment").between(first, last)).toArrow()
    pairs = CountFilter.of(model.segments, first, last, dict(zip(filled["segment"].to_pylist(), filled["bits"].to_pylist())))
    shared = docs.sparkSession.sparkContext.broadcast((model.vocabulary, pairs))
    names = ["row", "doc_id", "n_tokens", "n_known", "base", "score", "rare", "also", "alone", "stored"]

    def run(batches):
        for block, texts in text_blocks(batches, block_chars=2_000_000):
            found = {"row": block.column("row"), "doc_id": block.column("doc_id"), **_score_block(*shared.value, texts)}
            yield pa.RecordBatch.from_arrays([pa.array(found[n]) for n in names], names=names)

    try:
        return staged(docs.mapInArrow(run, "row long, doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>, "
                                           "also array<long>, alone array<double>, stored array<double>"), "text-scores")
    finally:
        shared.destroy()


def score(docs: DataFrame, model: PairModel) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``n_tokens``,
    ``n_known`` (tokens seen in training), ``base_score`` (the log10 chance of
    the text by single words) and ``score`` (by the whole model).

    NULL and empty texts hold the end alone; repeated rows give repeated
    results.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs["doc_id"].cast("long"), "text")
    if len(model.groups) > 1:
        rows = staged(rows, "numbered-texts")
    read = functools.reduce(DataFrame.unionByName, [_pass(rows, model, *group) for group in model.groups])
    words = model.words.withColumnRenamed("key", "rare")
    count = F.coalesce("n", F.lit(0))
    parts = read.select("row", F.explode(F.arrays_zip("rare", "also", "alone", "stored")).alias("r")).select("row", "r.*")
    # Where both words are outside the vocabulary, the first one's count comes first.
    both = (parts.filter("also is not null").join(words.withColumnRenamed("rare", "also"), "also", "left")
            .select("row", "rare", "alone", F.least("stored", count).alias("stored")))
    own, alone = F.col("alone").isNull(), F.coalesce("alone", (count + 0.1) / model.vocabulary.size)
    before_next = F.when(own & (F.col("rare") != int(END)), F.log10(count + PRIOR)).otherwise(0.0)
    rare = (parts.filter("also is null").drop("also").select(both.columns).union(both).join(words, "rare", "left").groupBy("row")
            .agg(F.lit(None).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("n_tokens"), F.count(F.when(own, F.col("n"))).alias("n_known"),
                 F.sum(F.when(own, F.log10(alone)).otherwise(0.0)).alias("base"),
                 F.sum(F.log10(F.least("stored", count) + PRIOR * alone) - before_next).alias("score")))
    return (read.drop("rare", "also", "alone", "stored").unionByName(rare).groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                 F.sum("base").alias("base_score"), F.sum("score").alias("score")).drop("row"))
