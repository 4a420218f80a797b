"""Ranked search against a plain loop over all documents.  All texts are made up."""

import collections
import math
import random
import re

from strata.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def plain_search(docs, items, k):
    held = [(i, plain_terms(t)) for i, t in docs]
    documents, total = sum(1 for _, t in held if t), sum(len(t) for _, t in held)
    frequencies = collections.Counter(term for _, words in held for term in set(words))
    found = []
    for item, text in items:
        scores = []
        for doc, words in held:
            score, long = 0, 100 - 50 + (50 * len(words) * documents) // max(1, total)
            for term in set(plain_terms(text)):
                tf, df = words.count(term), frequencies[term]
                if tf:
                    score += math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) * (10 ** 9 * tf // (1000 * tf + 20 * long))
            if score:
                scores.append((-score, doc is None, doc or 0, doc))
        found += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return found


def test_terms_are_those_of_the_pattern():
    for text in ["", "Ab_c-9é ÉÀ\x00\x7f漢,字 x", "É\xa0A ſ İ K", "'it's' 1.5e3"]:
        assert [t.decode() for t in lexical.terms(text)] == plain_terms(text)


def test_search_equals_a_plain_loop(spark, monkeypatch):
    choice = random.Random(4)
    words = [f"w{i}" for i in range(120)] + ["É", "漢字", "The"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: choice.choice([" ", ", ", "\n"]).join(choice.choices(words, weights, k=n))
    docs = [(i, text(choice.randint(1, 60))) for i in range(400)]
    docs += [(400 + i, docs[3][1]) for i in range(150)] + [(900, None), (901, ""), (902, "... --"), (903, "w1 " * 5000), (None, docs[3][1]), (7, docs[3][1])]
    items = [(i, text(choice.randint(1, 30))) for i in range(12)]
    items += [(20, " ".join(words)), (21, docs[3][1]), (22, None), (23, ""), (24, "unheard of"), (None, "w1 É")]  # the first has over 64 terms
    choice.shuffle(docs)
    made = lambda rows, name: spark.createDataFrame([(*r, 1) for r in rows], f"{name} long, text string, score int")
    monkeypatch.setattr(lexical, "BLOCK_POSTINGS", 700)
    found = lexical.search(made(docs, "doc_id").repartition(5), made(items + items[:2], "item_id"), k=20)
    by_item = lambda rows: sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    expected = by_item(plain_search(docs, items, 20))
    assert by_item(found.collect()) == expected
    monkeypatch.setattr(lexical, "ITEM_CHARS", 300)
    assert by_item(lexical.search(made(docs, "doc_id"), made(items, "item_id"), k=20).collect()) == expected


def test_search_without_documents_or_items(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert lexical.search(some.limit(0), items).count() == 0
    assert lexical.search(some, items.limit(0)).count() == 0
