"""Encoding, packing, fingerprints, passages and scoring on small rows, against
brute force or the reference libraries.  All texts are made up for the tests."""

import collections
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import language, ngrams, packing, passages, pieces, quality, simhash, winnowing
from strata.llm.components import components

ODD_TEXTS = [None, "", " ", "word", "Tab\there\n\nand  there.", "é漢😀 mixed ▁ marks", "x" * 3000, "a b " * 4000,
             " " * 1500 + "end", "same text here again.", "same text here again."]


def documents(spark, texts, first=0):
    """With columns whose names the operators also use inside."""
    rows = [(first + i, t, i, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_removed long, span string")


def test_pieces_match_the_library(spark):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_NAME)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    choice = random.Random(1)
    texts = ODD_TEXTS + ["".join(choice.choice("ab e▁  é漢😀\x00\n\tthe.0<>") for _ in range(choice.randint(1, 50)))
                         for _ in range(300)]
    rows = {r.doc_id: r for r in pieces.decode(pieces.encode(documents(spark, texts), path), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert rows[i].ids == ids
        assert rows[i].text == library.decode(ids)
    model = pieces.load_model(path)
    for _ in range(300):
        ids = [choice.randrange(3, 300) for _ in range(10)]
        assert model.decode(ids) == library.decode(ids)


def test_best_fit_equals_item_after_item():
    def plain(sizes, capacity):
        rooms = []
        for size in sorted(sizes, reverse=True):
            fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
            if fits:
                rooms[min(fits)[1]] -= size
            else:
                rooms.append(capacity - size)
        return len(rooms)

    choice = random.Random(2)
    for _ in range(100):
        capacity = choice.choice([10, 50, 100])
        sizes = np.array([choice.randint(1, capacity) for _ in range(choice.randint(1, 60))])
        bins, offsets = packing.best_fit(sizes, capacity)
        assert len(set(bins)) == plain(sizes.tolist(), capacity)
        for b in set(bins.tolist()):
            own = sorted((offsets[i], sizes[i]) for i in np.flatnonzero(bins == b))
            assert [o for o, _ in own] == [0, *itertools.accumulate(s for _, s in own)][:-1]
            assert sum(s for _, s in own) <= capacity


def check_sequences(rows, capacity):
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_packing_cuts_only_long_documents(spark):
    rows = packing.pack_documents(documents(spark, ODD_TEXTS), capacity=64).collect()
    check_sequences(rows, 64)
    encode = packing.load_encoder(None)
    for i, text in enumerate(ODD_TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        size = len(encode(text or "")) + 1
        assert sum(r.length for r in own) == size
        assert [r.start for r in own] == [0, *itertools.accumulate(r.length for r in own)][:-1]
        assert all(r.length == 64 for r in own[1:]) and (size > 64 or len(own) == 1)
    assert packing.pack_documents(documents(spark, ODD_TEXTS).limit(0)).count() == 0


def test_packing_over_a_tree_of_groups_stays_near_one_group(spark):
    choice = random.Random(3)
    sizes = [choice.randint(1, 100) for _ in range(3000)]
    rows = spark.createDataFrame([(i, 0, 0, s, 0) for i, s in enumerate(sizes)], packing.PIECES)
    found = packing.pack(rows, 100, group_rows=200, fan_in=3, carry=8).collect()
    assert sorted((r.doc_id, r.length) for r in found) == list(enumerate(sizes))
    whole = packing.best_fit(np.array(sizes), 100)[0].max() + 1
    assert check_sequences(found, 100) <= 1.04 * whole


def test_fast_tokenizer_equals_the_exact_one():
    from tokenizers import Tokenizer
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_NAME))
    encode = packing.load_encoder(None)
    assert exact.token_to_id("<|endoftext|>") in encode("one<|endoftext|>two")
    for text in [t or "" for t in ODD_TEXTS] + ["<|endoftext|> I'll", "a b\x85c 　 d", "١٢ 12½"]:
        assert encode(text) == exact.encode(text, add_special_tokens=False).ids


def plain_components(prints, most):
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if ((prints[a] ^ prints[b]) & (2 ** 64 - 1)).bit_count() <= most and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


@pytest.mark.parametrize("most", [1000, 24_000_000])
def test_simhash_links_equal_brute_force(spark, most):
    choice = random.Random(4)
    prints = []
    for _ in range(12):
        center = choice.getrandbits(64)
        prints += [center]
        for _ in range(8):
            center ^= sum(1 << b for b in choice.sample(range(64), choice.randint(0, 5)))
            prints.append(center)
    signed = {i: p - 2 ** 64 if p >= 2 ** 63 else p for i, p in enumerate(dict.fromkeys(prints))}
    nodes = spark.createDataFrame(list(signed.items()), "node long, fingerprint long")
    found = {r.node: r.component for r in components(simhash.near_links(nodes, 4, most)).collect()}
    want = plain_components(signed, 4)
    assert {i: found.get(i, i) for i in signed} == want
    assert len(set(want.values())) < len(signed)


def test_simhash_fingerprint_is_the_majority_of_shingle_hashes(spark):
    import xxhash
    for text in ["One two THREE four five six", "just two", "É é a\tb\nc"]:
        words = text.encode().lower().split()
        grams = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 4) & (2 ** 64 - 1) == want
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, ODD_TEXTS)).collect()}
    assert rows[0].component_id == rows[1].component_id == rows[2].component_id == 0 and rows[0].fingerprint == 0
    assert rows[10].component_id == 9
    assert simhash.near_duplicates(documents(spark, ODD_TEXTS).limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_winnowing_keeps_the_rightmost_minimum():
    choice = random.Random(5)
    for _ in range(200):
        text = "".join(choice.choice("abc é😀") for _ in range(choice.randint(0, 80)))
        gram, window = choice.choice([(5, 4), (16, 16), (1, 3), (7, 1)])
        kept, positions = winnowing.winnow(text, gram, window)
        size = min(gram, len(text))
        hashes = winnowing.rolling(np.frombuffer(text.encode("utf-32-le"), np.uint32), size).tolist() if text else []
        want = []
        for i in range(max(1, len(hashes) - window + 1) if hashes else 0):
            part = hashes[i:i + window]
            at = i + max(j for j, h in enumerate(part) if h == min(part))
            want += [at] if at not in want else []
        assert positions.tolist() == want and kept.tolist() == [hashes[i] for i in want]


def test_edits_meet_the_next_document_across_ranges(spark):
    import hashlib
    texts = [t or "" for t in ODD_TEXTS] + [f"text number {i} with some words" for i in range(40)]
    docs = documents(spark, texts).repartition(5)
    rows = {r.doc_id: r for r in winnowing.edit_resistance(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        following = texts[(i + 1) % len(texts)]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(text)
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[9].fingerprint == rows[10].fingerprint and rows[9].near_next == 1
    assert winnowing.edit_resistance(documents(spark, ["alone"])).first().edited_fingerprint
    assert winnowing.edit_resistance(docs.limit(0)).count() == 0


def passage(choice, sentences):
    return " ".join(" ".join(f"w{choice.randrange(10 ** 6)}" for _ in range(choice.randint(4, 12))) + "." for _ in range(sentences))


def test_repeated_passages_stay_once(spark):
    choice = random.Random(6)
    shared, endless = passage(choice, 8), " ".join(f"v{choice.randrange(10 ** 6)}" for _ in range(120))
    own = [passage(choice, 5) for _ in range(8)]
    texts = [own[0], f"{own[1]}\n{shared}\n{own[2]}", f"{own[3]} {shared} {own[4]}", f"{shared}\n{shared}", None, "",
             f"{own[5]} {endless} {own[6]}", f"{own[7]} {endless}"]
    rows = {r.doc_id: r for r in passages.remove_repeats(documents(spark, texts)).collect()}
    assert [rows[i].text for i in (0, 1, 4, 5, 6)] == [texts[i] for i in (0, 1, 4, 5, 6)]
    assert rows[2].text.split() == f"{own[3]} {own[4]}".split() and rows[2].n_removed_ == 8
    assert rows[3].text.strip() == "" and rows[3].n_removed == 3 and rows[3].span == "kept"
    left = rows[7].text
    assert left.startswith(own[7]) and len(left[len(own[7]):].split()) < 50
    assert passages.remove_repeats(documents(spark, texts).limit(0)).count() == 0


def test_repeats_against_brute_force(spark):
    """Short sentences from a small stock, so that runs of three repeat often:
    of each run all but the first go, and nothing else does."""
    choice = random.Random(11)
    stock = [f"{a} {b} here." for a in ("one", "two", "red", "old") for b in ("cat", "dog", "sun")]
    texts = [[choice.choice(stock) for _ in range(choice.randrange(9))] for _ in range(120)] + [stock[:5]] * 40
    seen, want = set(), {}
    for doc_id, said in enumerate(texts):
        gone = set()
        for k in range(len(said) - 2):
            if tuple(said[k:k + 3]) in seen:
                gone |= {k, k + 1, k + 2}
            seen.add(tuple(said[k:k + 3]))
        want[doc_id] = ([s for k, s in enumerate(said) if k not in gone], len(gone))
    docs = spark.createDataFrame([(i, " ".join(said)) for i, said in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in passages.remove_repeats(docs.repartition(5)).collect()}
    assert {i: (text.split(), n) for i, (text, n) in found.items()} == {
        i: (" ".join(said).split(), n) for i, (said, n) in want.items()}


def test_equal_rows_are_packed_by_many_tasks(spark):
    rows = spark.range(4000).selectExpr("7L AS doc_id", "0 AS piece", "0L AS start", "30L AS length", "1L AS ids_crc32")
    found = packing.pack(rows, 100, group_rows=500, fan_in=4, carry=8)
    # The number of a sequence holds the group that filled it, from bit 28 on.
    groups = found.groupBy(F.expr("shiftright(sequence_id, 28)")).count().collect()
    assert len(groups) >= 8 and max(r["count"] for r in groups) < 1000
    assert check_sequences(found.collect(), 100) <= 4000 / 3 + 1


def test_fifty_shared_words_are_found_wherever_they_begin(spark):
    choice = random.Random(9)
    some = lambda n, ends: " ".join(f"w{choice.randrange(10 ** 6)}" + "." * (choice.random() < ends) for _ in range(n))
    texts, shared = [], []
    for k in range(300):
        shared.append(some(50, k % 3 * 0.06))
        texts += [f"{some(30, 0.05)} {shared[-1]} {some(30, 0.05)}" for _ in range(2)]
    rows = {r.doc_id: r for r in passages.remove_repeats(documents(spark, texts)).collect()}
    for k, words in enumerate(shared):
        assert rows[2 * k].text == texts[2 * k]
        left = rows[2 * k + 1].text.split()
        own = texts[2 * k + 1].split()
        assert left[:30] == own[:30] and left[-30:] == own[-30:] and len(left) <= 60 + 2 * passages.WINDOW


def test_three_short_sentences_stay_once(spark):
    shared = "One bird. Two fish. Three cats."
    rows = {r.doc_id: r.text for r in passages.remove_repeats(documents(spark, [f"Here. {shared} End.", f"There. {shared} Stop."])).collect()}
    assert rows == {0: f"Here. {shared} End.", 1: "There. Stop."}


@pytest.mark.parametrize("bound", [ngrams.MAX_FILTER_BYTES, 1500])
def test_word_pair_scores(spark, bound):
    texts = ODD_TEXTS + ["the cat sat on the mat", "the cat sat on the hat", "a cat sat on the mat", "new words only",
                         "rare pair seen once", "once seen pair rare cat"]
    docs = documents(spark, texts)
    model = ngrams.train(docs.filter("doc_id not in (14, 16)"), vocabulary_size=6, max_filter_bytes=bound)
    assert (len(model.groups) > 1) == (bound == 1500)
    rows = {r.doc_id: r for r in ngrams.score(docs, model).collect()}
    tokens = [(t or "").encode().lower().split() + [b""] for t in texts]
    learned = [t for i, t in enumerate(tokens) if i not in (14, 16)]
    counts = collections.Counter(w for t in learned for w in t)
    pairs = collections.Counter(p for t in learned for p in itertools.pairwise(t))
    total = sum(counts.values())
    assert model.vocabulary.tokens == total
    chance = lambda w: (counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))

    def after(h, w):
        stored = min(float(ngrams.count_of(ngrams.level_of(pairs[h, w]))), counts[h], counts[w])
        return (stored + ngrams.PRIOR * chance(w)) / (counts[h] + ngrams.PRIOR)

    assert len(rows) == len(texts)
    for i, own in enumerate(tokens):
        assert rows[i].n_tokens == len(own) and rows[i].n_known == sum(counts[w] > 0 for w in own)
        assert math.isclose(rows[i].base_score, sum(math.log10(chance(w)) for w in own), rel_tol=1e-9)
        want = math.log10(chance(own[0])) + sum(math.log10(after(h, w)) for h, w in itertools.pairwise(own))
        assert math.isclose(rows[i].score, want, rel_tol=1e-9) and rows[i].score <= 0
    assert rows[7].score > rows[7].base_score and rows[15].score > rows[15].base_score
    assert ngrams.score(docs.limit(0), ngrams.train(docs.limit(0))).count() == 0


def test_scores_do_not_depend_on_the_size_of_a_broadcast(spark):
    choice = random.Random(8)
    docs = documents(spark, [" ".join(f"w{choice.randrange(3000)}" for _ in range(400)) for _ in range(40)])
    found = []
    for bound in (ngrams.MAX_FILTER_BYTES, 8000):
        model = ngrams.train(docs.filter("doc_id % 2 = 0"), max_filter_bytes=bound)
        found.append({r.doc_id: r.score for r in ngrams.score(docs, model).collect()})
    assert len(model.groups) > 1 and found[0] == pytest.approx(found[1], rel=1e-12)


def test_scores_do_not_depend_on_the_size_of_the_vocabulary(spark):
    choice = random.Random(9)
    docs = documents(spark, [" ".join(f"w{int(choice.paretovariate(0.6))}" for _ in range(200)) for _ in range(60)])
    for bound in (ngrams.MAX_FILTER_BYTES, 2000):
        found = []
        for size in (0, 5, 300, ngrams.VOCABULARY):
            model = ngrams.train(docs.filter("doc_id % 2 = 0"), vocabulary_size=size, max_filter_bytes=bound)
            found.append({r.doc_id: (r.n_known, r.base_score, r.score) for r in ngrams.score(docs, model).collect()})
        for other in found[:-1]:
            assert all(other[i] == pytest.approx(found[-1][i], rel=1e-9) for i in range(60))


def test_word_keys_stand_for_words():
    texts = ["The the THE\x0bcat\x1ccat é É \xa0", "", None or "", "t he th e", "\x00 \x00\x00", "the"]
    keys, codes, counts = ngrams.token_keys(texts)
    words = [w for t in texts for w in [*t.encode().lower().split(), None]]
    assert len(keys) == len(set(words)) and counts.tolist() == [len(t.encode().split()) + 1 for t in texts]
    assert len({(w, keys[c]) for w, c in zip(words, codes)}) == len(keys)
    again, places, _ = ngrams.token_keys(["x" * 999 + " the"])
    assert again[places[1]] == keys[codes[0]]
    many = ngrams.token_keys([" ".join(map(str, range(300_000)))])[0]
    assert len(set(many.tolist())) == 300_001


def test_filter_gives_every_count_back():
    levels = {i * 7919 << 32 | i: 1 + i % 9 for i in range(1, 4000)}
    pairs, stored = np.array(list(levels)), np.array(list(levels.values()))
    segment = (ngrams._mixed(pairs) % np.uint64(3)).astype(int)
    found = ngrams.CountFilter.of(3, 0, 2, {k: ngrams.fill_segment(pairs[segment == k], stored[segment == k]) for k in range(3)})
    got = found.level(pairs)
    assert (got >= stored).all()
    assert (got == stored).mean() > 0.97
    absent = found.level(np.arange(10 ** 6, 10 ** 6 + 5000))
    assert (absent == 0).mean() > 0.97
    counts = np.arange(1, 10 ** 5)
    assert (np.abs(ngrams.count_of(ngrams.level_of(counts)) / counts - 1) <= 0.26).all()


def test_quality_classifier_on_held_out_rows(spark):
    choice = random.Random(7)
    good = lambda: " ".join(choice.choice(["calm", "river", "stone", "light", "under"]) for _ in range(40)) + "."
    bad = lambda: " ".join(w.upper() + "!!" for w in good().split())
    rows = [(good(), 1) if i % 4 else (bad(), 0) for i in range(120)]
    labelled = spark.createDataFrame([*rows, (None, 1), ("", None), ("odd", 7)], "text string, label int")
    model = quality.train(labelled, steps=200)
    assert all(model.score(good()) > 0.5 > model.score(bad()) for _ in range(50))
    scores = quality.score(documents(spark, ODD_TEXTS), model).collect()
    assert len(scores) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in scores)
    assert scores[0].score == scores[1].score
    assert quality.train(labelled.limit(0)).score("anything") == 0.5
    assert quality.train(labelled.filter("label = 1")).score("anything") > 0.5


def test_language_from_text_markup_and_host(spark):
    english, german = "the water and the other thing with that ", "und der andere ist nicht mit dem wasser "
    model = language.train_text_model(spark.createDataFrame(
        [(english * 5, "en"), (german * 5, "de"), (None, "de"), ("x", None)], "text string, lang string"), ("en", "de"))
    rows = [(1, english, None, None), (2, german, "en", "a.example.org"), (3, None, "de", "b.example.org"),
            (4, "", None, "de.example.net"), (5, "漢字 漢字 漢字", "en", None), (6, "123", None, None)]
    rows += [(i, german, None, "de.example.net") for i in range(10, 60)]
    found = {r.id: r for r in language.identify(spark.createDataFrame(
        rows, "id long, text string, declared string, host string"), model).collect()}
    assert [found[i].language for i in (1, 2, 3, 4, 5)] == ["en", "de", "de", "de", "und"]
    assert found[6].fit is None and len(found) == len(rows)


def test_languages_are_those_of_the_labelled_texts(spark):
    """Five invented languages, one in another script, against the formula written out row by row."""
    choice = random.Random(3)
    words = {"en": ["water", "thing", "other", "with"], "de": ["wasser", "nicht", "andere", "dem"],
             "it": ["acqua", "cosa", "altro", "della"], "fr": ["eau", "chose", "autre", "avec"],
             "ru": ["вода", "вещь", "другой", "это"]}
    say = lambda lang, n=12: " ".join(choice.choice(words[lang]) for _ in range(n))
    labelled = [(say(lang), lang.upper() if i % 2 else f" {lang}") for lang in words for i in range(12)]
    labelled += [(say("en"), "zz"), (say("en"), "und"), (say("en"), None), (None, "en")]
    model = language.train_text_model(spark.createDataFrame(labelled, "text string, lang string"))
    assert model.languages == ("de", "en", "fr", "it", "ru")

    hosts = ["a.site.org", "b.site.org", "c.net", None]
    rows = [(i, say(lang, 1 + i % 3), choice.choice([lang, "en", "xx", None]), choice.choice(hosts))
            for i, lang in enumerate(list(words) * 12)] + [(100, "12", "it", "c.net"), (101, None, None, "new.org")]
    found = {r.id: r for r in language.identify(
        spark.createDataFrame(rows, "id long, text string, declared string, host string"), model).collect()}
    assert len(found) == len(rows)

    fits = {i: model.log_chances(text or "") for i, text, _, _ in rows}
    keys = lambda host: [(), *[tuple((host or "").split(".")[-n:]) for n in (1, 2)], (host or "",)]
    for i, text, declared, host in rows:
        share = None
        for level, key in enumerate(keys(host)):
            near = [np.exp(20 * fits[j]) / np.exp(20 * fits[j]).sum() for j, _, _, other in rows
                    if fits[j] is not None and keys(other)[level] == key]
            total = np.sum(near, axis=0) if near else np.zeros(5)
            share = (total + 1) / (len(near) + 5) if share is None else (total + 20 * share) / (len(near) + 20)
        said = [0.9 if lang == declared else 0.1 / 4 for lang in model.languages] if declared in words else [1] * 5
        chances = share * said * (1 if fits[i] is None else np.exp(20 * fits[i]))
        best = int(chances.argmax())
        assert found[i].language == model.languages[best]
        assert found[i].probability == pytest.approx(chances[best] / chances.sum(), rel=1e-6)
    assert found[4].language == "ru" and found[100].language == "it"


def test_no_labelled_language_leaves_all_unknown(spark):
    model = language.train_text_model(spark.createDataFrame([("text", None)], "text string, lang string"))
    rows = spark.createDataFrame([(1, "water", "en", None)], "id long, text string, declared string, host string")
    assert [tuple(r) for r in language.identify(rows, model).collect()] == [(1, "und", 0.0, None)]


def test_page_parts(spark):
    html = '<html class="a" LANG="de-AT"><script>var t="</p>";</script><nav>menu</nav><p>Ein <b>Text</b></p></html>'
    pages = spark.createDataFrame([(1, "https://a.example.org/x", html), (2, None, None)], "page_id long, url string, html string")
    first, second = language.page_rows(pages).orderBy("id").collect()
    assert (first.text.split(), first.declared, first.host) == (["Ein", "Text"], "de", "a.example.org")
    assert (second.text, second.declared, second.host) == (None, None, None)
