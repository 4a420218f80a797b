"""Ranked search of whole documents for the words of a set of query items.

Only the items' terms count, so each document is reduced once to the terms it
holds and how often.  A task then takes its documents in blocks.  For each
item, every document gets a mask with one bit per term of the item that it holds,
and documents with the same mask form a group.  No document can score above the
sum, over its mask's terms, of the best that any document of the block gets for
the term.  Groups are scored from the highest such bound down, until the next
bound lies below the item's k-th best score so far; the rest cannot matter.  Each
task hands on its k best documents per item, of which the k best overall remain.

A term's weight w is ``floor(1000 ln((2N + 2) / (2 df + 1)))`` for N documents
with terms, df of them with this one.  A document that holds it tf times gets
``w * (10^9 tf div (1000 tf + 20 m))`` for it, where m is
``50 + 50 n N div L``, n the document's terms and L those of all documents.
"""

from __future__ import annotations

import functools
import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import row_blocks, staged, text_blocks

ITEM_CHARS = 20_000_000  # of the items searched for in one pass
BLOCK_POSTINGS = 2_000_000
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_FOUND = "item int, doc_id long, score long"


def terms(text: str) -> list[bytes]:
    """The runs of ASCII letters and digits and of all characters beyond ASCII,
    with A to Z in lower case, as UTF-8."""
    return text.encode().translate(_TERM_BYTES).split()


def term_counts(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """``doc_id``; ``n``, the number of its terms; ``held``, which of the terms
    in ``places`` it holds, by rising place; and ``times``, how often each."""
    def run(batches):
        for block, texts in text_blocks(batches):
            found, lengths = [], []
            for text in texts:
                words = terms(text)
                lengths.append(len(words))
                found += map(places.get, words, itertools.repeat(-1))
            found, row = np.array(found, np.int64), np.repeat(np.arange(len(texts)), lengths)
            asked = found >= 0
            both, times = np.unique(row[asked] * len(places) + found[asked], return_counts=True)
            edges = np.searchsorted(both, np.arange(len(texts) + 1) * len(places)).astype(np.int32)
            held = both % max(1, len(places))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(edges, held.astype(np.int32)),
                 pa.ListArray.from_arrays(edges, times.astype(np.int32))], names=["doc_id", "n", "held", "times"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, "doc_id long, n long, held array<int>, times array<int>")


class Block:
    """What some documents hold of the items' terms, by document and by term."""

    def __init__(self, rows: pa.RecordBatch, weights: np.ndarray, documents: int, total: int):
        self.ids = rows.column("doc_id")
        self.held = rows.column("held").flatten().to_numpy()
        times = rows.column("times").flatten().to_numpy().astype(np.int64)
        counts = pc.list_value_length(rows.column("held")).to_numpy()
        self.edges = np.concatenate([[0], np.cumsum(counts)])
        row = np.repeat(np.arange(len(rows)), counts)
        long = 50 + 50 * rows.column("n").to_numpy() * documents // max(1, total)
        self.gains = weights[self.held] * (10 ** 9 * times // (1000 * times + 20 * long[row]))
        order = np.argsort(self.held, kind="stable")
        self.rows, self.term_edges = row[order], np.searchsorted(self.held[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, self.held, self.gains)

    def groups(self, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The group of each document by its mask of the item's terms, and the
        highest score each group can have."""
        group, bounds = np.zeros(len(self.ids), np.int64), np.zeros(1, np.int64)
        for start in range(0, len(item), 32):
            masks = np.zeros(len(self.ids), np.int64)
            some = item[start:start + 32]
            for bit, term in enumerate(some):
                masks[self.rows[self.term_edges[term]:self.term_edges[term + 1]]] |= 1 << bit
            distinct, first, group = np.unique(group << 32 | masks, return_index=True, return_inverse=True)
            bounds = bounds[distinct >> 32] + (masks[first, None] >> np.arange(len(some)) & 1) @ self.most[some]
        return group, bounds

    def scores(self, rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of some documents, each with a wanted term at least."""
        counts = np.diff(self.edges)[rows]
        ends = np.cumsum(counts)
        at = np.arange(ends[-1]) + np.repeat(self.edges[rows] - ends + counts, counts)
        return np.add.reduceat(np.where(wanted[self.held[at]], self.gains[at], 0), ends - counts)


class Best:
    """The ``k`` best documents so far: score and id, NULL ids last on a tie."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids, self.no_id = k, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    @property
    def least(self) -> int:
        """Documents below this score can't enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: pa.Array) -> None:
        scores = np.concatenate([self.scores, scores])
        no_id = np.concatenate([self.no_id, pc.is_null(ids).to_numpy(zero_copy_only=False)])
        ids = np.concatenate([self.ids, pc.fill_null(ids, 0).to_numpy()])
        order = np.lexsort((ids, no_id, -scores))[:self.k]
        order = order[scores[order] > 0]
        self.scores, self.ids, self.no_id = scores[order], ids[order], no_id[order]


def rank_block(block: Block, item: np.ndarray, best: Best) -> int:
    """Let the documents of ``block`` into ``best`` for an item, given by its terms;
    returns how many had to be scored."""
    group, bounds = block.groups(item)
    order = np.argsort(-bounds, kind="stable")
    turn = np.empty(len(order), np.int64)
    turn[order] = np.arange(len(order))
    turn, upto = turn[group], np.cumsum(np.bincount(group, minlength=len(bounds))[order])
    wanted = np.zeros(len(block.most), bool)
    wanted[item] = True
    start, asked = 0, 2 * best.k
    while start < len(order) and bounds[order[start]] >= best.least:
        possible = int(np.searchsorted(-bounds[order], -best.least, side="right"))
        stop = min(possible, max(start + 1, int(np.searchsorted(upto, asked))))
        rows = np.flatnonzero((turn >= start) & (turn < stop))
        best.add(block.scores(rows, wanted), block.ids.take(pa.array(rows)))
        start, asked = stop, 4 * int(upto[stop - 1])
    return int(upto[start - 1]) if start else 0


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each of ``items``
    (``item_id``, ``text``), best first: ``item_id``, ``rank`` from 1, ``doc_id``
    and ``score``.  Equal scores go by ``doc_id``, NULL last.

    Only scores above 0 count, so items and documents without terms (NULL or
    empty texts among them) don't occur.  Repeated items count once; repeated
    documents each have a rank.  Items go in passes of about ``ITEM_CHARS``
    characters, so a long list of them never has to fit a worker at once.
    """
    items = items.select("item_id", "text").filter("text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = math.ceil(chars / ITEM_CHARS) or 1
    turn = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    return functools.reduce(DataFrame.unionByName, [_search(docs, items, items.filter(turn == p), k) for p in range(passes)])


def _search(docs: DataFrame, kind: DataFrame, items: DataFrame, k: int) -> DataFrame:
    rows = items.orderBy("item_id", "text").collect()
    texts = [set(terms(r.text)) for r in rows]
    places = {t: i for i, t in enumerate(sorted(set().union(*texts)))}
    asked = [np.array(sorted(places[t] for t in text), np.int64) for text in texts]
    held = staged(term_counts(docs, places), "term-counts")
    documents, total = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(places), np.int64)
    for place, df in held.select(F.explode("held").alias("term")).groupBy("term").count().collect():
        weights[place] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))

    def run(batches):
        best = [Best(k) for _ in asked]
        for part in row_blocks(batches, lambda batch: pc.list_value_length(batch.column("held")), BLOCK_POSTINGS):
            block = Block(part, weights, documents, total)
            for item, mine in zip(asked, best):
                rank_block(block, item, mine)
        for i, mine in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(mine.scores), i, np.int32)), pa.array(mine.ids, mask=mine.no_id),
                                              pa.array(mine.scores)], names=["item", "doc_id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = kind.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item int, item_id {kind.schema['item_id'].dataType.simpleString()}")
    return (held.filter("size(held) > 0").mapInArrow(run, _FOUND).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
