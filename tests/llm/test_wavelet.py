"""Token files: the matrix against plain arrays, and files against the tokenizer.
All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest

from strata.llm import wavelet
from strata.llm.wavelet import WaveletMatrix

TEXTS = [None, "", " ", "The cat's 12 mats. The END", "it'll\tbe\n\nfine  here", "É漢😀 Ⅷ ἈΣ ΣΑΣ. é ́x", "a<|endoftext|>b <|startoftext|>",
         "x" * 3000, "the cat " * 9000, "nul\x00 \x1c \x85 \xa0   　 end", "same text", "same text"]


@pytest.mark.parametrize("size, most", [(0, 1), (1, 1), (511, 2), (512, 60000), (5000, 60000), (4096, 5)])
def test_matrix_answers_like_an_array(size, most):
    numbers = np.random.default_rng(size).integers(0, most, size)
    matrix = WaveletMatrix.of(numbers)
    assert matrix.all().tolist() == numbers.tolist()
    assert matrix.at(np.arange(size)).tolist() == numbers.tolist()
    for number in {*numbers[:20].tolist(), 0, most, 1 << 20}:
        assert matrix.find(number).tolist() == np.flatnonzero(numbers == number).tolist()
        assert matrix.count(number) == (numbers == number).sum()
        assert matrix.count(number, size // 3, size // 2) == (numbers[size // 3:size // 2] == number).sum()


def test_parts_are_those_of_the_tokenizer():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], wavelet.TOKENIZER_NAME)
    tokenizer = Tokenizer.from_file(path)
    texts = [f"ab{chr(a)}{chr(b)}cd {chr(b)}'s{chr(a)}" for a in range(256) for b in range(0, 256, 7)]
    ids, counts = wavelet.load_parts(path).encode(map(wavelet.text_parts, texts))
    library = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert counts.tolist() == [len(e.ids) for e in library]
    assert ids.tolist() == [i for e in library for i in e.ids]


def test_files_hold_the_ids_of_the_tokenizer(spark, scratch):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], wavelet.TOKENIZER_NAME))
    choice = random.Random(3)
    texts = TEXTS + ["".join(choice.choice("ab AΣ  é漢😀\x00\n\tthe.0<>'ś\xa0") for _ in range(choice.randint(1, 60))) for _ in range(300)]
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    choice.shuffle(rows)
    path = f"{scratch}/tokens"
    wavelet.write_tokens(spark.createDataFrame(rows, "doc_id long, text string, tokens int").repartition(6), path, shard_tokens=500)
    found = {r.doc_id: r for r in wavelet.read_documents(spark, path).collect()}
    start, all_ids = 0, {}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [wavelet.END]
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)
        all_ids[i] = ids
    token = all_ids[3][0]
    places = [(i, k) for i, ids in all_ids.items() for k, t in enumerate(ids) if t == token]
    occurrences = wavelet.find_token(spark, path, token)
    assert sorted(map(tuple, occurrences.collect())) == places
    counts = dict(wavelet.count_tokens(spark, path, [token, wavelet.END, 48000]).collect())
    assert counts == {t: sum(ids.count(t) for ids in all_ids.values()) for t in (token, wavelet.END, 48000)}
    asked = spark.createDataFrame([(3, 0), (3, 1), (8, 5000), (0, 0), (0, 1), (99999, 0)], "doc_id long, place long")
    assert sorted(map(tuple, wavelet.read_tokens(spark, path, asked).collect())) == sorted(
        (i, k, all_ids[i][k]) for i, k in [(3, 0), (3, 1), (8, 5000), (0, 0)])


def test_files_of_shared_ids_and_no_rows(spark, scratch):
    rows = [(None, "one two"), (5, "a"), (5, "b"), (5, "a"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    wavelet.write_tokens(docs, f"{scratch}/shared")
    found = wavelet.read_documents(spark, f"{scratch}/shared").orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 5, 5, 5]
    assert [r.start for r in found][1:] == np.cumsum([r.n_tokens for r in found])[:-1].tolist()
    wavelet.write_tokens(docs.limit(0), f"{scratch}/none")
    assert wavelet.read_documents(spark, f"{scratch}/none").count() == 0
