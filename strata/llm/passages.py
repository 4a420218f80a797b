"""Removing passages that repeat across documents, by sliding sentence spans.

Sentences are cut into segments of at most ``WINDOW`` words, and every run of
``span`` consecutive segments of every document is hashed.  A run that occurs
again, anywhere, is removed at all places but its first, so a repeated passage
stays once: in the document with the smallest ``doc_id``.

Within a sentence, a segment ends after the word with the smallest hash of
each ``WINDOW`` words in a row.  Equal passages are so cut at equal places but
for ``WINDOW`` words at either end, whatever stands around them: any
``(span + 2) * WINDOW`` words in common hold ``span`` whole segments.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import free_name, staged, text_blocks

# A sentence ends after . ! or ? before white space, or at a line break; the
# white space belongs to the sentence before it.
_SENTENCES = re.compile(r"[^\n]*?(?:[.!?](?=\s)[^\S\n]*\n*|\n+|$)", re.DOTALL)
_WORDS = re.compile(r"\S+\s*")
WINDOW = 10


def _ends(sentences: list[list[str]]) -> list[list[int]]:
    """Where the segments of each sentence end, given as its words."""
    sizes = np.array([len(words) for words in sentences])
    stops = np.cumsum(sizes)
    hashes = np.array([xxhash.xxh32_intdigest(w) for words in sentences for w in words], np.int64)
    # Of equal hashes the last counts as the smallest.
    ranked = hashes << 31 | np.arange(len(hashes))[::-1]
    least = np.lib.stride_tricks.sliding_window_view(ranked, WINDOW).min(1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    least = least[owner[:len(least)] == owner[WINDOW - 1:]]
    last = np.zeros(len(hashes), bool)
    last[len(hashes) - 1 - (least & (1 << 31) - 1)] = True
    last[stops - 1] = True
    at = np.flatnonzero(last)
    parts = np.split(at + 1, np.searchsorted(at, stops[:-1]))
    return [(part - start).tolist() for part, start in zip(parts, stops - sizes)]


def segments(text: str) -> tuple[list[str], list[str], list[int]]:
    """The sentences of ``text``, which joined give ``text`` again; its
    segments, with one space between words; and the number of each segment's
    sentence.  Sentences of white space alone have no segments."""
    sentences = _SENTENCES.findall(text)
    each = [s.split() for s in sentences]
    long = [words for words in each if len(words) >= WINDOW]
    ends = iter(_ends(long) if long else ())
    cut, owners = [], []
    for number, words in enumerate(each):
        start = 0
        for end in next(ends) if len(words) >= WINDOW else [len(words)] if words else []:
            cut.append(" ".join(words[start:end]))
            owners.append(number)
            start = end
    return sentences, cut, owners


def spans(docs: DataFrame, span: int) -> DataFrame:
    """A row per run of ``span`` segments: its hash, ``doc_id`` and the number
    of its first segment."""
    def run(batches):
        for block, texts in text_blocks(batches):
            hashes, ids, firsts = [], [], []
            for doc_id, text in zip(block.column("doc_id").to_pylist(), texts):
                each = [xxhash.xxh3_64_intdigest(k) for k in segments(text)[1]]
                if len(each) >= span:
                    values = np.array(each, np.uint64)
                    mixed = np.zeros(len(each) - span + 1, np.uint64)
                    for k in range(span):
                        mixed = (mixed ^ values[k:len(values) - span + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
                        mixed ^= mixed >> np.uint64(29)
                    hashes.append(mixed.view(np.int64))
                    ids += [doc_id] * len(mixed)
                    firsts.append(np.arange(len(mixed), dtype=np.int32))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(hashes)), pa.array(ids, pa.int64()), pa.array(np.concatenate(firsts))],
                    names=["span", "doc_id", "first"])

    return docs.filter("doc_id is not null").select(docs["doc_id"].cast("long"), "text").mapInArrow(
        run, "span long, doc_id long, first int")


def _without(text: str, firsts: list[int], span: int, min_words: int) -> tuple[str, int]:
    """``text`` without the segments of the given runs, where runs that touch
    or overlap hold ``span`` whole sentences or ``min_words`` words; and the
    number of sentences that lost words."""
    sentences, cut, owners = segments(text)
    sizes, owner = np.array([s.count(" ") + 1 for s in cut]), np.array(owners)
    hit = np.zeros(len(cut) + 1, np.int64)
    np.add.at(hit, firsts, 1)
    covered = np.convolve(hit[:-1], np.ones(span, np.int64))[:len(cut)] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]])))
    drop = np.zeros(len(cut), bool)
    in_all = np.bincount(owner)
    for a, b in zip(edges[::2], edges[1::2]):
        inside = np.bincount(owner[a:b] - owner[a])
        whole = (inside > 0) & (inside == in_all[owner[a]:owner[a] + len(inside)])
        if whole.sum() >= span or sizes[a:b].sum() >= min_words:
            drop[a:b] = True
    touched = np.unique(owner[drop])
    for number in touched.tolist():
        own = owner == number
        if drop[own].all():
            sentences[number] = ""
            continue
        sentence = sentences[number]
        words = _WORDS.findall(sentence)
        lead = sentence[:len(sentence) - len(sentence.lstrip())]
        sentences[number] = lead + "".join(w for w, gone in zip(words, np.repeat(drop[own], sizes[own])) if not gone)
    return "".join(sentences), len(touched)


def remove_repeats(docs: DataFrame, span: int = 3, min_words: int = 25) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``, and the number
    of sentences removed, whole or in part, in ``n_removed`` (lengthened by
    ``_`` if taken).

    A passage is one or more overlapping runs of ``span`` segments that
    occurred before, in a smaller ``doc_id`` or earlier in the same text, and
    hold ``span`` whole sentences or ``min_words`` words together.  All rows
    stay; a text may become empty.  NULL texts stay NULL, rows with a NULL ``doc_id`` stay as they
    are, and rows that share a ``doc_id`` count as one document.
    """
    found = staged(spans(docs, span), "spans")
    place = F.struct("doc_id", "first")
    # Stored first, so that the join can split a span that very many texts share.
    repeated = staged(found.groupBy("span").agg(F.count("*").alias("times"), F.min(place).alias("origin"))
                      .filter("times > 1").select("span", "origin"), "repeated-spans")
    key, runs, removed = (free_name(docs, n) for n in ("repeat_doc_id", "repeat_runs", "n_removed"))
    marked = (found.join(repeated, "span").filter(place != F.col("origin"))
              .groupBy(F.col("doc_id").alias(key)).agg(F.collect_set("first").alias(runs)))
    joined = docs.join(marked, docs["doc_id"] == marked[key], "left").drop(key)
    columns = [c for c in joined.columns if c != runs]

    def run(batches):
        for batch in batches:
            texts, counts = batch.column("text").to_pylist(), [0] * len(batch)
            for i, firsts in enumerate(batch.column(runs).to_pylist()):
                if firsts and texts[i]:
                    texts[i], counts[i] = _without(texts[i], firsts, span, min_words)
            new = {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_arrays([*(new.get(c, batch.column(c)) for c in columns), pa.array(counts)],
                                             names=[*columns, removed])

    schema = joined.select(columns).schema.add(removed, "long")
    return joined.mapInArrow(run, schema)
