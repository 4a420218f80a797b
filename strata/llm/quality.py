"""A text classifier of learned subword embeddings.

Words and character n-grams are hashed to rows of an embedding table.  A
document is the average of its rows, and a softmax layer on top gives the
class.  Both are trained together by stochastic gradient descent in numpy on
a bounded sample of labelled documents; scoring runs over whole texts of any
number of documents.

The layers are linear, so for scoring they fold into one number per row of
the table: a document's margin is the average of its features' numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import per_text, text_blocks

BUCKETS = 1 << 16
_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def features(text: str, grams: tuple[int, ...] = (3, 5)) -> np.ndarray:
    """The hashed features of a whole text, one per occurrence: its words, a
    mark for each word that equals the one before it, and the n-grams of its
    UTF-8 bytes.  Letter case and punctuation count.  A text without
    characters has one feature, for being empty."""
    raw = np.frombuffer(f" {text} ".encode(), np.uint8)
    if len(raw) == 2:
        return np.zeros(1, np.uint16)
    parts, wide = [], raw.astype(np.uint32)
    for size in grams:
        if len(wide) >= size:
            mixed = np.full(len(wide) - size + 1, size, np.uint32)
            for k in range(size):
                mixed *= np.uint32(0x01000193)
                mixed ^= wide[k:len(wide) - size + 1 + k]
            parts.append(mixed * _MULTIPLIER >> np.uint32(16))
    blank = _SPACE[raw]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    if len(starts):
        ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
        place = np.arange(len(raw)) - np.repeat(np.concatenate([[0], starts]),
                                                np.diff(np.concatenate([[0], starts, [len(raw)]])))
        powers = np.cumprod(np.full(int(place.max()) + 1, 0x01000193, np.uint32), dtype=np.uint32)
        sums = np.cumsum(np.where(blank, np.uint32(0), (wide + np.uint32(1)) * powers[place]), dtype=np.uint32)
        words = sums[ends - 1] - sums[starts - 1]
        parts.append(words * _MULTIPLIER >> np.uint32(16))
        again = int((words[1:] == words[:-1]).sum())
        parts.append(np.ones(again, np.uint32))
    return np.concatenate(parts).astype(np.uint16)


def feature_counts(docs: DataFrame) -> DataFrame:
    """``label``, and each text's features as parallel lists of bucket and
    share."""
    def run(batches):
        for block, texts in text_blocks(batches):
            buckets, shares = [], []
            for text in texts:
                found = features(text)
                counts = np.bincount(found, minlength=BUCKETS)
                used = np.flatnonzero(counts)
                buckets.append(used.astype(np.int32))
                shares.append((counts[used] / len(found)).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [block.column("label"), pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                names=["label", "buckets", "shares"])

    return docs.select(F.col("label").cast("int"), "text").mapInArrow(
        run, "label int, buckets array<int>, shares array<float>")


@dataclass(frozen=True)
class TextClassifier:
    """Per bucket the margin of class 1 over class 0, and its constant part."""
    margins: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Probability of class 1."""
        return float(1 / (1 + np.exp(-self.bias - self.margins[features(text)].mean(dtype=np.float64))))


def train(labelled: DataFrame, dimensions: int = 8, steps: int = 600, rate: float = 5.0, batch: int = 32,
          seed: int = 7) -> TextClassifier:
    """Fit on ``labelled`` (``text``, ``label`` 0 or 1), which the caller has
    bounded: its features are held on the driver, about 15 KB a document.

    Both classes weigh the same.  If one class is missing, every text gets
    the other; without any rows the score is 0.5.
    """
    table = feature_counts(labelled.filter("label in (0, 1)")).toArrow().combine_chunks()
    labels = table["label"].to_numpy()
    positive = int(labels.sum())
    if positive in (0, len(labels)):
        return TextClassifier(np.zeros(BUCKETS, np.float32), 0.0 if not len(labels) else 5.0 if positive else -5.0)
    lists = table["buckets"].chunk(0)
    edges = lists.offsets.to_numpy()
    buckets, shares = lists.flatten().to_numpy(), table["shares"].chunk(0).flatten().to_numpy()
    edges = edges - edges[0]
    order = np.lexsort((edges[1:] - edges[:-1], np.add.reduceat(buckets * shares, edges[:-1]), labels))
    random = np.random.default_rng(seed)
    table_of = random.normal(0, 1 / dimensions, (BUCKETS, dimensions)).astype(np.float32)
    top = random.normal(0, 1 / dimensions, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    weight = np.where(labels == 1, len(labels) / 2 / positive, len(labels) / 2 / (len(labels) - positive))
    step = 0
    while step < steps:
        mixed = order[random.permutation(len(order))]
        for at in range(0, len(mixed), batch):
            chosen = mixed[at:at + batch]
            sizes = edges[chosen + 1] - edges[chosen]
            ends = np.cumsum(sizes)
            rows = np.arange(ends[-1]) + np.repeat(edges[chosen] - ends + sizes, sizes)
            bucket, share = buckets[rows], shares[rows][:, None]
            average = np.add.reduceat(table_of[bucket] * share, ends - sizes)
            logits = average @ top + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance[np.arange(len(chosen)), labels[chosen]] -= 1
            error = chance * (weight[chosen] / len(chosen))[:, None].astype(np.float32)
            now = rate * max(0, 1 - step / steps)
            back = error @ top.T
            top -= now * average.T @ error
            bias -= now * error.sum(0)
            # Each feature's share is small, so the table learns faster.
            change = np.repeat(back, sizes, axis=0) * share * (now * 100)
            for d in range(dimensions):
                table_of[:, d] -= np.bincount(bucket, change[:, d], BUCKETS).astype(np.float32)
            step += 1
    gap = top[:, 1] - top[:, 0]
    return TextClassifier((table_of @ gap).astype(np.float32), float(bias[1] - bias[0]))


def sample_labels(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``.  The ids are picked by hash, so
    the choice doesn't depend on the order of rows, and only their texts are
    read into the classifier: one each, however often a ``doc_id`` repeats.
    """
    chosen = (labels.filter("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label")).drop("doc_id")


def chance(spark: SparkSession, classifier: TextClassifier) -> Callable[[str], Column]:
    """A column function: the probability of class 1 of each whole text.  NULL
    and empty texts share one score."""
    shared = spark.sparkContext.broadcast(classifier)
    return per_text(lambda text: shared.value.score(text), pa.float64())


def score(docs: DataFrame, classifier: TextClassifier) -> DataFrame:
    """``doc_id`` and ``score`` (see ``chance``) of each row of ``docs``.
    Repeated rows give repeated results; other columns are not looked at."""
    scored = chance(docs.sparkSession, classifier)
    return docs.select(docs["doc_id"].cast("long"), scored("text").alias("score"))
