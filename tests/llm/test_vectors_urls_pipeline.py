"""Vector search, address filtering and the pipeline on small rows.  All texts
and addresses are made up for the tests."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from strata.llm import queries, urls, vectors


def plain_search(rows, k):
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    want = {}
    for q in np.flatnonzero(ids % 20 == 0):
        products = matrix @ matrix[q]
        products[q] = -np.inf
        want[int(ids[q])] = [int(ids[i]) for i in np.lexsort((ids, -products))[:min(k, len(ids) - 1)]]
    return want


def searched(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in sorted(vectors.search(table, "vec_id % 20 = 0", **options).collect()):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(found[r.query_id])
    return found


def test_small_tables_are_searched_exactly(spark):
    random_ = np.random.default_rng(1)
    rows = [(i, random_.normal(size=6).astype(np.float32).tolist()) for i in range(60)]
    rows += [(100 + i, rows[3][1]) for i in range(40)]  # equal vectors: smaller ids first
    odd = [(200, None), (220, []), (240, [0.0] * 6), (260, [float("nan")] * 6), (280, [None] * 6), (300, [1.0, 2.0])]
    assert searched(spark, rows + odd, k=5) == plain_search(rows, 5)
    assert searched(spark, rows[:3], k=20) == {0: plain_search(rows[:3], 20)[0]}
    assert searched(spark, odd) == {}
    assert searched(spark, rows[:1]) == {}


def test_tree_reaches_the_calibrated_recall(spark):
    random_ = np.random.default_rng(2)
    centres = random_.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + 0.4 * random_.normal(size=16)).tolist()) for i in range(6000)]
    found, want = searched(spark, rows, k=10, recall=0.95), plain_search(rows, 10)
    share = np.mean([len(set(found[q]) & set(want[q])) / 10 for q in want])
    assert set(found) == set(want) and share >= 0.9


def test_best_first_walk_reaches_every_leaf_once():
    points = np.random.default_rng(3).normal(size=(2000, 8))
    root, leaves = vectors.fit_tree(points, 50)
    assert sorted(vectors.visits(root, points[0], leaves)) == list(range(leaves))
    assert set(vectors.descend(root, points)) <= set(range(leaves))


RULES = queries.URL_RULES


@pytest.mark.parametrize("url, host, path, rule", [
    ("HTTP://Www.Example.COM/en/1?q=/x#y", "www.example.com", "/en/1", "www.example.com/en/"),
    ("http://a.example.com/en/1", "a.example.com", "/en/1", "example.com/en/"),
    ("http://a.example.com/EN/1", "a.example.com", "/EN/1", "com/"),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/"),
    ("http://example.com", "example.com", "", None),
    ("x://net/fr/://b", "net", "/fr/://b", "net/fr/"),
    ("http://a.org?b", "a.org", "", None), ("no address", "", "", None), ("", "", "", None), (None, "", "", None),
])
def test_rules_fit_hosts_and_paths(spark, url, host, path, rule):
    row = urls.judge(spark.createDataFrame([(1, url, "x")], "page_id long, url string, fit string"), RULES).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)
    if rule:
        assert row.verdict == {h + p: v for h, p, v in RULES}[rule]


def test_trees_learn_from_the_rules_verdicts(spark):
    choice = random.Random(4)
    rules = [("good.example", "/", urls.ALLOW), ("bad.example", "/", urls.BLOCK)]
    word = lambda: "".join(choice.choice("abcdefgh") for _ in range(6))
    clean = lambda host: f"https://{host}/{word()}"
    spam = lambda host: f"http://{host}/{choice.randrange(10 ** 9)}/{choice.randrange(10 ** 9)}?a={choice.randrange(10 ** 6)}&b=2&c=3"
    rows = [clean(f"{word()}.good.example") for _ in range(150)] + [spam(f"{word()}.bad.example") for _ in range(150)]
    rows += [clean("new.other") for _ in range(40)] + [spam("new.other") for _ in range(40)]
    judged = urls.judge(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string"), rules).collect()
    new = {r.page_id: r.verdict for r in judged if r.rule is None}
    assert len(new) == 80
    assert sum(new[i] == (urls.ALLOW if i < 340 else urls.BLOCK) for i in new) >= 72
    assert urls.judge(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    choice = random.Random(5)
    word = lambda: "".join(choice.choice(["ta", "ri", "lo", "men", "su"]) for _ in range(choice.randint(1, 4)))
    text = lambda: " ".join(" ".join(word() for _ in range(9)) + "." for _ in range(12))
    texts = [text() for _ in range(60)]
    copies = {60: texts[5], 61: texts[6] + " Su."}
    junk = {i: " ".join(w.upper() + "!!" for w in text().split()) for i in range(62, 80)}
    rows = [(i, t, "en", "a", len(t)) for i, t in [*enumerate(texts), *copies.items(), *junk.items()]]
    rows += [rows[7], rows[7], (None, junk[62], "en", "a", 9)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 62), 0) for i in range(80) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    kept = [r.doc_id for r in corpus_pipeline.run(spark, folder).filter("piece = 0").select("doc_id").collect()]
    assert sorted(kept, key=lambda i: -1 if i is None else i) == list(range(60))


def test_pipeline_stages_keep_the_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


def test_one_frequent_address_does_not_decide_for_all(spark):
    rules = [("good.example", "/", urls.ALLOW), ("bad.example", "/", urls.BLOCK)]
    good = [f"https://good.example/story-{i}" for i in range(60)]
    bad = [f"http://bad.example/x?id={i * 7919}&s={i}&ref=00{i}" for i in range(60)]
    new = [f"https://other{i}.test/story-{i}" for i in range(20)] + [f"http://more{i}.test/x?id={i * 7907}&s={i}&ref=00{i}" for i in range(20)]
    pages = lambda rows: spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    verdicts = lambda rows: {r.page_id: r.verdict for r in urls.judge(pages(rows), rules, sample_rows=100).collect() if r.page_id < 40}
    found = verdicts(new + good + bad)
    assert found == verdicts(new + good + bad + bad[:1] * 3000)
    assert sum(found[i] == (urls.ALLOW if i < 20 else urls.BLOCK) for i in range(40)) >= 36
