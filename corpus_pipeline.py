"""From raw documents to packed training sequences, in five stages.

Low-quality texts go first, then texts in no known language, then all but one
of each group of near-duplicates, then passages that occurred before; what is
left is tokenized and packed.  Every stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language, packing, passages, quality, simhash
from strata.llm.common import staged
from strata.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the texts that the quality classifier puts below one half.  It
    learns from the labelled documents of ``sf_dir`` that are still in
    ``docs``."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(quality.sample_labels(docs, labels))
    return docs.filter(quality.chance(spark, model)("text") >= 0.5)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the texts that are in none of the known languages.  The text
    models learn from the documents' declared languages, and a document's
    source stands for its host."""
    model = language.train_text_model(docs)
    rows = docs.select(F.struct(*docs.columns).alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    return language.identify(rows, model).filter(F.col("language") != language.UNKNOWN).select("id.*")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group,
    once if its row repeats.  Rows without an id can't be told apart and stay."""
    found = simhash.near_duplicates(docs, shingle=4, max_distance=4)
    stays = F.max(F.col("doc_id") == F.col("component_id"))
    # Only the ids to act on meet the texts, and those are few.
    marked = staged(found.filter("doc_id is not null").groupBy(F.col("doc_id").alias("marked_id"))
                    .agg(stays.alias("stays"), (F.count("*") > 1).alias("repeats")).filter("repeats or not stays"), "marked-documents")
    same = F.col("doc_id") == F.col("marked_id")
    again = marked.filter("stays")
    once = docs.join(marked, same, "left_anti")
    return once if again.isEmpty() else once.unionByName(docs.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that occurred before; ``n_chars`` follows the text."""
    columns = docs.columns
    return (passages.remove_repeats(docs, span=3, min_words=25)
            .withColumn("n_chars", F.length("text").cast("long")).select(columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 2,048 tokens, a row per piece of a document."""
    return packing.pack_documents(docs, capacity=2048)


STAGES = [
    ("quality classifier", good_quality),
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_near_duplicates),
    ("substring dedup", without_repeats),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
