"""Language identification by fusing several kinds of evidence.

For each language the log-chances of three witnesses are added up:

* the text: hashed character trigrams under per-language models;
* the declared language, such as the ``lang`` attribute of a page, which is
  right with a fixed chance;
* the address: the share of each language on the row's host, smoothed towards
  that of its site, that towards that of its address suffix, and that towards
  the whole corpus.

The languages are those that the labelled texts declare.  Models and shares are
grouped sums over the whole corpus.  A host with few
rows leans on its site and suffix, and one with many speaks for itself.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import per_text, staged, text_blocks

BUCKETS = 1 << 15
UNKNOWN = "und"


def trigrams(text: str) -> np.ndarray:
    """Hashed character trigrams of a text's letters, in lower case; anything
    else counts as one space between words."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    letters = (points >= 97) & (points <= 122) | (points >= 192)
    kept = np.where(letters, points, np.uint32(32))
    kept = kept[np.concatenate([[True], letters[1:] | letters[:-1]])]
    if len(kept) < 3:
        return np.zeros(0, np.int64)
    mixed = (kept[:-2] * np.uint32(0x9E3779B1) ^ kept[1:-1]) * np.uint32(0x85EBCA6B) ^ kept[2:]
    return (mixed * np.uint32(0xC2B2AE35) >> np.uint32(17)).astype(np.int64)


@dataclass(frozen=True)
class TextModel:
    """Log-chance of each trigram bucket, a row per language."""
    languages: tuple[str, ...]
    chances: np.ndarray

    def log_chances(self, text: str) -> np.ndarray | None:
        """Average log-chance per trigram under each language, less that of a
        uniform draw; None for a text without letters."""
        found = trigrams(text)
        if not len(found):
            return None
        buckets, times = np.unique(found, return_counts=True)
        return self.chances[:, buckets] @ times / len(found) + math.log(BUCKETS)

    def evidence(self, text: str, strength: float) -> dict | None:
        """The text's ``fits`` to the languages, and the ``belief`` in each
        language that they alone support, in parts of one."""
        fits = self.log_chances(text)
        if fits is None:
            return None
        belief = np.exp(strength * (fits - fits.max()))
        return {"fits": fits.tolist(), "belief": (belief / belief.sum()).tolist()}


def declared_languages(labelled: DataFrame, min_texts: int = 10) -> tuple[str, ...]:
    """The languages that at least ``min_texts`` rows of ``labelled`` declare in
    ``lang``, in lower case and sorted.  Fewer texts, as mistyped labels have,
    make no model of a language."""
    found = (labelled.groupBy(F.lower(F.trim("lang")).alias("lang")).count()
             .filter((F.col("count") >= min_texts) & ~F.col("lang").isin("", UNKNOWN)))
    return tuple(sorted(row.lang for row in found.collect()))


def train_text_model(labelled: DataFrame, languages: tuple[str, ...] | None = None) -> TextModel:
    """Count the trigrams of every row of ``labelled`` (``text``, ``lang``) in
    one of ``languages``; by default, in all that ``declared_languages`` finds.
    Each task sends at most one count per language and bucket, and the sums
    have that size too.  Rows of other languages or none are left out."""
    languages = declared_languages(labelled) if languages is None else languages
    place = {language: k for k, language in enumerate(languages)}

    def run(batches):
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for block, texts in text_blocks(batches):
            for lang, text in zip(block.column("lang").to_pylist(), texts):
                counts[place[lang]] += np.bincount(trigrams(text), minlength=BUCKETS)
        which, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(which), pa.array(bucket), pa.array(counts[which, bucket])],
                                         names=["which", "bucket", "n"])

    rows = (labelled.select(F.lower(F.trim("lang")).alias("lang"), "text").filter(F.col("lang").isin(*languages))
            .mapInArrow(run, "which long, bucket long, n long")
            .groupBy("which", "bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[rows["which"].to_numpy(), rows["bucket"].to_numpy()] += rows["n"].to_numpy()
    return TextModel(languages, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32))


def _shares(counts: DataFrame, keys: list[str], above: DataFrame | None, size: int, weight: float) -> DataFrame:
    """``keys`` and ``share`` (an array, a language each): the rows' languages
    per key, as if ``weight`` more rows had the shares ``above``, which is
    keyed by all but the last of ``keys``."""
    sums = counts.groupBy(*keys).agg(_sums(size), F.sum("n").alias("n"))
    if above is None:
        return sums.select(*keys, F.transform("belief", lambda b: (b + 1) / (F.col("n") + size)).alias("share"))
    joined = sums.join(above.withColumnRenamed("share", "wider"), keys[:-1])
    return joined.select(*keys, F.zip_with(
        "belief", "wider", lambda b, wider: (b + weight * wider) / (F.col("n") + weight)).alias("share"))


def _sums(size: int) -> Column:
    """The sums of the ``belief`` arrays, place by place."""
    return F.array(*[F.coalesce(F.sum(F.col("belief")[k]), F.lit(0.0)) for k in range(size)]).alias("belief")


def identify(rows: DataFrame, model: TextModel, trust: float = 0.9, weight: float = 20.0,
             strength: float = 20.0, least_fit: float = 0.0) -> DataFrame:
    """The language of each row of ``rows`` (``id``, ``text``, ``declared``,
    ``host``), where all may be NULL and other columns are ignored.  ``id`` may
    have any type, also a struct of a whole row to be kept.

    Returns ``id``, ``language``, ``probability`` and ``fit``.  ``fit`` is the
    average logarithm by which the text's trigrams are likelier in that
    language than by uniform chance, or NULL for a text without letters, which
    the other evidence decides.  A text with a fit under ``least_fit`` is in no
    language of the model: ``und``, with probability 0.  So is every text if the
    model has no languages.

    ``trust`` is how often a declaration is right, ``weight`` how many rows a
    wider share counts for, and ``strength`` as how many independent trigrams
    a text counts.
    """
    languages, size = model.languages, len(model.languages)
    if not size:
        return rows.select("id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("probability"),
                           F.lit(None).cast("double").alias("fit"))
    shared = rows.sparkSession.sparkContext.broadcast(model)

    numbers = pa.list_(pa.float64())
    evidence = per_text(lambda text: shared.value.evidence(text, strength),
                        pa.struct([("fits", numbers), ("belief", numbers)]))
    read = staged(rows.select("id", F.lower("declared").alias("declared"), F.lower(F.coalesce("host", F.lit(""))).alias("host"),
                              evidence("text").alias("found")).select("id", "declared", "host", "found.*"), "text-fits")
    counts = staged(read.withColumns({
        "all": F.lit(0), "suffix": F.substring_index("host", ".", -1), "site": F.substring_index("host", ".", -2)})
        .groupBy("all", "suffix", "site", "host").agg(_sums(size), F.count("belief").alias("n")), "host-beliefs")
    shares, keys = None, []
    for key in ("all", "suffix", "site", "host"):
        keys.append(key)
        shares = _shares(counts, keys, shares, size, weight)
    # Stored first, so that the join can split a host with very many rows.
    shares = staged(shares.select("host", "share"), "host-shares")
    names = F.array(*map(F.lit, languages))
    right, wrong = math.log(trust), math.log((1 - trust) / max(1, size - 1))

    def log_chance(share: Column, k: Column) -> Column:
        said = F.when(F.col("declared") == F.get(names, k), right).when(F.col("declared").isin(*languages), wrong).otherwise(0.0)
        return F.log(share) + F.coalesce(strength * F.get("fits", k), F.lit(0.0)) + said

    logs = F.transform("share", log_chance)
    judged = (read.join(shares, "host").withColumn("logs", logs).withColumn("top", F.array_max("logs"))
              .withColumn("best", F.array_position("logs", F.col("top")).cast("int") - 1))
    fit = F.get("fits", F.col("best"))
    foreign = F.coalesce(fit < least_fit, F.lit(False))
    others = F.aggregate("logs", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("top")))
    return judged.select("id", F.when(foreign, UNKNOWN).otherwise(F.get(names, F.col("best"))).alias("language"),
                         F.when(foreign, 0.0).otherwise(1 / others).alias("probability"), fit.alias("fit"))


def page_rows(pages: DataFrame) -> DataFrame:
    """``identify``'s input from web pages (``page_id``, ``url``, ``html``):
    the text outside markup, scripts and page furniture, the ``lang`` of the
    ``html`` element, and the address's host."""
    furniture = r"(?is)<(script|style|nav|aside|footer)\b.*?</\1>|<!--.*?-->|<[^>]*>"
    lang = F.lower(F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1))
    return pages.select(F.col("page_id").alias("id"), F.regexp_replace("html", furniture, " ").alias("text"),
                        F.nullif(lang, F.lit("")).alias("declared"),
                        F.regexp_extract("url", r"://([^/?#]*)", 1).alias("host"))
