"""The corpus jobs over a folder of tables, one function of
``(spark, data_dir)`` each, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    language,
    lexical,
    ngrams,
    packing,
    passages,
    pieces,
    quality,
    simhash,
    urls,
    vectors,
    wavelet,
    whitening,
    winnowing,
)
from strata.llm.common import fold
from strata.session import work_dir
from strata.sources.tables import read_table

# Host, path and verdict of each address rule.
URL_RULES = [
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
]


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings by inner product to every twentieth one."""
    return vectors.search(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20).withColumn(
        "rank", F.col("rank").cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 2,048."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), capacity=2048)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint over four-word shingles, and the
    group of documents linked by at most four differing bits."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that occurred before."""
    return passages.remove_repeats(read_table(spark, data_dir, "documents"), span=3, min_words=25)


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's winnowed fingerprint against that of its text with
    the last half replaced by the next document's beginning."""
    return winnowing.edit_resistance(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of being good text, by a classifier that
    learned from two thirds of the labelled ids."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = fold("doc_id", 3) == 1
    model = quality.train(quality.sample_labels(docs, labels.filter(~held_out)))
    return quality.score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's language from its text, its markup and its address; the
    text models learn from all documents with a known language."""
    model = language.train_text_model(read_table(spark, data_dir, "documents"))
    found = language.identify(language.page_rows(read_table(spark, data_dir, "pages")), model)
    return found.withColumnRenamed("id", "page_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return urls.judge(read_table(spark, data_dir, "pages"), URL_RULES)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-likelihood by single words and by the word-pair
    model, both learned from nine tenths of the ids."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 10) == 0
    model = ngrams.train(docs.filter(~held_out))
    return ngrams.score(docs, model).withColumns(
        {"held_out": held_out, "train_tokens": F.lit(model.vocabulary.tokens).cast("long")})


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to pieces and decoded again, as digests."""
    both = pieces.encode(read_table(spark, data_dir, "documents"), decoded=True)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return lexical.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=50)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as searchable token files, and what these hold."""
    path = f"{work_dir(spark, 'tokens')}/shards"
    wavelet.write_tokens(read_table(spark, data_dir, "documents"), path)
    return wavelet.read_documents(spark, path)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, on a grid of 64 steps, whitened along their 32 main directions."""
    return whitening.whiten(whitening.on_grid(read_table(spark, data_dir, "embeddings")), components=32)
