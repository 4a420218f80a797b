"""Token ids in files that can be searched without unpacking them.

Documents are tokenized in the order of their ids and written in shards, one
Parquet file each.  A shard holds its tokens as a wavelet matrix: one plane of bits
per bit of an id, from the highest down; after each plane the tokens whose bit is
0 move, in order, before those whose bit is 1.  With the ones counted at every
512th bit, a few steps per plane read the token at a place, count a token in a
range, or find its next occurrence.  Files are compressed, and a lookup
reads one file's planes instead of all its tokens.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import text_blocks, tokenizer_file
from strata.llm.words import WordIds, windows

TOKENIZER_NAME = "word_bpe_49k.json"
# The parts into which the tokenizer splits a text, as its file gives them: English endings, letters, single
# digits, other signs.  The classes are written out for lower-case Latin-1 text.
_LETTER, _DIGIT, _SPACE = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
_PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_DIGIT}]|[^{_SPACE}{_LETTER}{_DIGIT}]+")
END = 2
SHARD_TOKENS = 1 << 23  # a shard ends with the document that reaches this
_AT_ONCE = 500  # parts given to the tokenizer as one text
_STEP = 512  # bits between two stored counts of ones
_SHARD = "part int, shard int, tokens long, width int, planes binary, ones array<int>, doc_ids array<long>, ends array<long>"


@dataclass(frozen=True)
class WaveletMatrix:
    """``size`` whole numbers of ``width`` bits each.  Positions count from 0."""
    size: int
    width: int
    planes: np.ndarray  # (width, bytes), 8 positions a byte, padded to whole steps
    ones: np.ndarray  # (width, steps + 1), ones before each step

    @classmethod
    def of(cls, numbers: np.ndarray) -> WaveletMatrix:
        width = max(1, int(numbers.max(initial=0)).bit_length())
        steps = len(numbers) // _STEP + 1
        planes = np.zeros((width, steps * _STEP // 8), np.uint8)
        for plane, bit in enumerate(range(width - 1, -1, -1)):
            high = (numbers >> bit & 1).astype(bool)
            packed = np.packbits(high, bitorder="little")
            planes[plane, :len(packed)] = packed
            numbers = np.concatenate([numbers[~high], numbers[high]])
        return cls.from_planes(len(numbers), width, planes)

    @classmethod
    def from_planes(cls, size: int, width: int, planes: np.ndarray, ones: np.ndarray | None = None) -> WaveletMatrix:
        planes = planes.reshape(width, -1)
        if ones is None:
            each = np.bitwise_count(planes).reshape(width, -1, _STEP // 8).sum(axis=2, dtype=np.int32)
            ones = np.concatenate([np.zeros((width, 1), np.int32), np.cumsum(each, axis=1, dtype=np.int32)], axis=1)
        return cls(size, width, planes, ones.reshape(width, -1))

    def _ones_before(self, plane: int, at: np.ndarray) -> np.ndarray:
        """How many ones stand before each position of a plane."""
        step = at // _STEP
        words = self.planes[plane].reshape(-1, _STEP // 8)[np.minimum(step, self.planes.shape[1] * 8 // _STEP - 1)]
        left = np.clip((at % _STEP)[:, None] - 8 * np.arange(_STEP // 8), 0, 8)
        return self.ones[plane][step] + np.bitwise_count(words & ((1 << left) - 1).astype(np.uint8)).sum(axis=1, dtype=np.int64)

    def _zeros(self, plane: int) -> int:
        return self.size - int(self.ones[plane][-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """The numbers at some positions."""
        at, found = np.asarray(positions, np.int64), np.zeros(len(positions), np.int64)
        for plane in range(self.width):
            high = self.planes[plane][at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0
            before = self._ones_before(plane, at)
            at = np.where(high, self._zeros(plane) + before, at - before)
            found = found << 1 | high
        return found

    def _range(self, number: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``number`` from ``start`` to ``stop`` stand
        after the last plane."""
        edges = np.array([start, stop])
        if number >> self.width:
            return 0, 0
        for plane in range(self.width):
            before = self._ones_before(plane, edges)
            edges = self._zeros(plane) + before if number >> (self.width - 1 - plane) & 1 else edges - before
        return int(edges[0]), int(edges[1])

    def count(self, number: int, start: int = 0, stop: int | None = None) -> int:
        """How often ``number`` occurs from ``start`` up to ``stop``."""
        first, last = self._range(number, start, self.size if stop is None else stop)
        return last - first

    def find(self, number: int) -> np.ndarray:
        """All positions of ``number``, rising."""
        at = np.arange(*self._range(number, 0, self.size))
        for plane in range(self.width - 1, -1, -1):
            at = self._select(plane, number >> (self.width - 1 - plane) & 1, at)
        return at

    def _select(self, plane: int, bit: int, at: np.ndarray) -> np.ndarray:
        """Where the tokens at ``at`` after a plane stood before it, which is
        where that many zeros or ones have gone by."""
        wanted = at - self._zeros(plane) if bit else at
        before = self.ones[plane].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * _STEP - before
        step = np.searchsorted(before, wanted, side="right") - 1
        bits = np.unpackbits(self.planes[plane].reshape(-1, _STEP // 8)[step], axis=1, bitorder="little") == bit
        return step * _STEP + (np.cumsum(bits, axis=1) > (wanted - before[step])[:, None]).argmax(axis=1)

    def all(self) -> np.ndarray:
        """All numbers, by undoing the planes from the last to the first."""
        found = np.zeros(self.size, np.uint32)
        for plane in range(self.width - 1, -1, -1):
            high = np.unpackbits(self.planes[plane], count=self.size, bitorder="little").astype(bool)
            ordered = np.empty_like(found)
            zeros = self._zeros(plane)
            ordered[~high] = found[:zeros]
            ordered[high] = found[zeros:] | np.uint32(1 << (self.width - 1 - plane))
            found = ordered
        return found


def _is_plain(text: str) -> bool:
    """Whether ``text`` holds nothing but Latin-1 characters, for which the
    split is sure to be the tokenizer's, and no added token."""
    return len(text.encode("latin-1", "ignore")) == len(text) and "<|" not in text


def text_parts(text: str) -> Iterator[list[str]]:
    """A text in parts, which the tokenizer takes one by one, or whole words
    where it is not plain."""
    for window in windows(text):
        if _is_plain(window):
            yield _PARTS.findall(window.lower())
        else:
            words = window.replace("\n", " ").replace("\t", " ").split(" ")
            yield list(itertools.chain.from_iterable(_PARTS.findall(w.lower()) if _is_plain(w) else [w] for w in words))


@functools.lru_cache(maxsize=2)
def load_parts(path: str) -> WordIds:
    """The ids of ``text_parts`` by a lower-casing tokenizer that drops white
    space and marks the last token of each part; one copy per Python worker.
    New plain parts go to it many at once as one text, whose marks tell them apart."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    last = np.zeros(tokenizer.get_vocab_size(), bool)
    last[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def ids_of(texts):
        # The fast call leaves out where each token stands in its text.
        return [np.array(found.ids, np.int64) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def find(parts):
        plain = np.fromiter(map(_is_plain, parts), bool, len(parts))
        ids = np.concatenate([np.zeros(0, np.int64), *ids_of([" ".join(some) for some in itertools.batched(itertools.compress(parts, plain), _AT_ONCE)])])
        odd = ids_of(list(itertools.compress(parts, ~plain)))
        lengths = np.zeros(len(parts), np.int64)
        lengths[plain] = np.diff(np.flatnonzero(last[ids]), prepend=-1)
        lengths[~plain] = [len(found) for found in odd]
        both, from_plain = np.zeros(lengths.sum(), np.int64), np.repeat(plain, lengths)
        both[from_plain], both[~from_plain] = ids, np.concatenate([ids[:0], *odd])
        return both, lengths

    return WordIds(find)


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end: int = END,
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the token ids of every whole ``text``, each followed by ``end``, to
    the new folder ``path``, by rising ``doc_id``.

    ``tokenizer`` is a file that every executor can open; without it,
    ``word_bpe_49k.json`` in the folder TOKENIZER_DIR is used.  NULL and empty texts
    are the end alone.  NULL ids come first; rows that share an id all stay, in
    the order of the input.
    """
    def run(batches):
        known, part, shard = load_parts(tokenizer_file(tokenizer, TOKENIZER_NAME)), TaskContext.get().partitionId(), 0
        ids, ends, doc_ids, held = [], [], [], 0

        def row():
            matrix = WaveletMatrix.of(np.concatenate(ids))
            values = [part, shard, held, matrix.width, matrix.planes.tobytes(), matrix.ones.ravel(), pa.concat_arrays(doc_ids), np.concatenate(ends)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) if np.isscalar(v) or isinstance(v, bytes) else
                                               pa.ListArray.from_arrays(np.array([0, len(v)], np.int32), pa.array(v)) for v, f in zip(values, fields)], schema=fields)

        fields = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("tokens", pa.int64()), ("width", pa.int32()), ("planes", pa.binary()),
                            ("ones", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))])
        for block, texts in text_blocks(batches, block_chars=1_000_000):
            found, counts = known.encode(map(text_parts, texts))
            stops = np.cumsum(counts)
            ids.append(np.insert(found, stops, end).astype(np.uint32))
            ends.append(held + stops + np.arange(1, len(counts) + 1))
            doc_ids.append(block.column("doc_id"))
            held = int(ends[-1][-1])
            if held >= shard_tokens:
                yield row()
                ids, ends, doc_ids, held, shard = [], [], [], 0, shard + 1
        if held:
            yield row()

    # The row number parts rows that share an id, so that one id can't fill a task.
    order = ["doc_id", "turn"]
    (docs.select(docs["doc_id"].cast("long"), "text", F.monotonically_increasing_id().alias("turn"))
     .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(run, _SHARD)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def _shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD).parquet(path)


def _matrix(row: dict) -> WaveletMatrix:
    """The matrix of a stored row, whose binary and list values are Arrow's."""
    planes = np.frombuffer(row["planes"].as_buffer(), np.uint8)
    return WaveletMatrix.from_planes(row["tokens"].as_py(), row["width"].as_py(), planes, row["ones"].values.to_numpy())


def _rows(batches) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _starts(shards: DataFrame) -> dict[tuple[int, int], int]:
    """The number of tokens before each shard, a number per file."""
    sizes = sorted(map(tuple, shards.select("part", "shard", "tokens").collect()))
    ends = np.cumsum([0] + [n for *_, n in sizes]).tolist()
    return {(part, shard): start for (part, shard, _), start in zip(sizes, ends)}


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files at ``path``: ``doc_id``; ``start``, the number of
    tokens before it; ``n_tokens``; and ``ids_crc32``, the CRC-32 of its ids as
    unsigned little-endian 32-bit numbers."""
    shards = _shards(spark, path)
    starts = _starts(shards)

    def run(batches):
        for row in _rows(batches):
            ids, ends = _matrix(row).all().astype("<u4", copy=False), row["ends"].values.to_numpy()
            begins = np.concatenate([[0], ends[:-1]])
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [row["doc_ids"].values, pa.array(begins + starts[row["part"].as_py(), row["shard"].as_py()]),
                 pa.array(ends - begins), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of a token: ``doc_id`` and ``place``, its position in the
    document from 0.  Nothing but the occurrences is unpacked."""
    def run(batches):
        for row in _rows(batches):
            at, ends = _matrix(row).find(token), row["ends"].values.to_numpy()
            doc = np.searchsorted(ends, at, side="right")
            yield pa.RecordBatch.from_arrays([row["doc_ids"].values.take(pa.array(doc)), pa.array(at - np.concatenate([[0], ends])[doc])],
                                             names=["doc_id", "place"])

    return _shards(spark, path).mapInArrow(run, "doc_id long, place long")


def count_tokens(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """``token`` and ``n``, how often each of ``tokens`` occurs."""
    def run(batches):
        for row in _rows(batches):
            matrix = _matrix(row)
            yield pa.RecordBatch.from_pydict({"token": tokens, "n": [matrix.count(t) for t in tokens]})

    return _shards(spark, path).mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def read_tokens(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """``places`` (``doc_id``, ``place`` from 0) with the ``token`` there.
    Places outside their document are left out."""
    owners = _shards(spark, path).select("part", "shard", F.posexplode("doc_ids").alias("turn", "doc_id"))
    asked = (places.select(F.col("doc_id").cast("long"), F.col("place").cast("long")).join(owners, "doc_id")
             .select(F.struct("part", "shard").alias("file"), "turn", "doc_id", "place"))
    files = _shards(spark, path).withColumn("file", F.struct("part", "shard")).drop("part", "shard")

    def look_up(_, wanted, shard):
        row = next(_rows(shard.to_batches()), None)
        turn, place = wanted["turn"].to_numpy(), wanted["place"].to_numpy()
        if row is None or not len(turn):
            return pa.table({"doc_id": pa.array([], pa.int64()), "place": pa.array([], pa.int64()), "token": pa.array([], pa.int64())})
        edges = np.concatenate([[0], row["ends"].values.to_numpy()])
        inside = (place >= 0) & (place < np.diff(edges)[turn])
        kept = wanted.select(["doc_id", "place"]).filter(pa.array(inside))
        return kept.append_column("token", pa.array(_matrix(row).at((edges[turn] + place)[inside])))

    return asked.groupBy("file").cogroup(files.groupBy("file")).applyInArrow(look_up, "doc_id long, place long, token long")
