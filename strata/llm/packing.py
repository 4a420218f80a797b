"""Packing tokenized documents into training sequences of a fixed length.

Each document becomes its token ids and one separator.  Only documents longer
than a sequence are cut, into full sequences and one shorter first piece.
The pieces are then packed by rounds of best fit: groups of pieces pack on
their own and emit their bins, all but the few emptiest; those go on whole, as
items, to the next round, which joins the bins of many groups, until one group
is left.  Best fit leaves at most one bin of a group half empty or more, and
the bins sent on include it and enough hosts for such bins of other groups, so
a group stays small at every level of the tree.
"""

from __future__ import annotations

import base64
import functools
import math
import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import staged, text_blocks

SEPARATOR = 0
RANKS_NAME = "byte_bpe_50k.tiktoken"
TOKENIZER_NAME = "byte_bpe_50k.json"
# The split pattern of the vocabulary, as its description gives it.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_LONG_SPACE = re.compile(r"\s{1000}")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long"


@functools.lru_cache(maxsize=2)
def load_encoder(folder: str | None):
    """A function from a text to its ids, one copy per Python worker.

    The rank file and the ``tokenizers`` file hold the same vocabulary and
    give the same ids; the first is several times faster, but its splitter
    fails on very long runs of white space and it doesn't know the added tokens,
    such as an end-of-text mark, so texts with either use the other.
    """
    import tiktoken
    from tokenizers import Tokenizer

    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS_NAME), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    exact = Tokenizer.from_file(os.path.join(folder, TOKENIZER_NAME))
    added = [token.content for token in exact.get_added_tokens_decoder().values()]

    def encode(text: str) -> list[int]:
        if _LONG_SPACE.search(text) or any(token in text for token in added):
            return exact.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)
    return encode


def tokenize(docs: DataFrame, capacity: int, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of each document: ``doc_id``, ``piece``, ``start`` and
    ``length`` within its ids, and the CRC-32 of the piece's ids as unsigned
    little-endian 32-bit numbers."""
    def run(batches):
        encode = load_encoder(tokenizer_dir)
        for block, texts in text_blocks(batches):
            rows = []
            for doc_id, text in zip(block.column("doc_id").to_pylist(), texts):
                ids = np.array(encode(text) + [SEPARATOR], "<u4")
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, PIECES)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best fit by falling size: the bin of each item and its offset there.

    Items of one size are placed together: the fullest bins that can take one
    are filled in turn, exactly as item after item would do it.
    """
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    edges = np.flatnonzero(np.diff(sizes[order], prepend=-1, append=-1))
    free: dict[int, np.ndarray] = {}
    there = np.zeros(capacity + 1, bool)
    made = 0

    def put_back(room: int, some: np.ndarray) -> None:
        if len(some) and room:
            free[room] = np.concatenate([free[room], some]) if there[room] else some
            there[room] = True

    for begin, end in zip(edges, edges[1:]):
        items, size = order[begin:end], int(sizes[order[begin]])
        while len(items):
            room = size + int(there[size:].argmax())
            if there[room]:
                hosts, there[room] = free[room], False
            else:
                room = capacity
                hosts = made + np.arange(-(-len(items) // (capacity // size)))
                made += len(hosts)
            each = room // size
            placed = items[:each * len(hosts)]
            turn = np.arange(len(placed))
            bins[placed], offsets[placed] = hosts[turn // each], capacity - room + turn % each * size
            full, rest = divmod(len(placed), each)
            put_back(room - each * size, hosts[:full])
            if rest:
                put_back(room - rest * size, hosts[full:full + 1])
            put_back(room, hosts[full + bool(rest):])
            items = items[len(placed):]
    return bins, offsets


def _round(capacity: int, level: int, carry: int):
    """The function that packs one group in one round.  Rows that share a
    ``sequence_id`` form one item.  The ``carry`` emptiest bins stay open."""
    return lambda table: _pack_group(table, capacity, level, carry)


def _pack_group(table: pa.Table, capacity: int, level: int, carry: int) -> pa.Table:
    table = table.sort_by([(c, "ascending") for c in ("sequence_id", "offset", "doc_id", "piece")])
    column = {c: table[c].to_numpy() for c in ("sequence_id", "offset", "length", "grp")}
    starts = np.flatnonzero(np.diff(column["sequence_id"], prepend=-1))
    item = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(table)))
    sizes = np.add.reduceat(column["length"], starts)
    bins, offsets = best_fit(sizes, capacity)
    filled = np.bincount(bins, weights=sizes)
    stays = np.zeros(len(filled), bool)
    stays[np.argsort(filled, kind="stable")[:carry]] = True
    stays &= filled < capacity
    number = (level << 58) + (int(column["grp"][0]) << 28) + bins
    for name, values in (("sequence_id", number[item]), ("offset", column["offset"] + offsets[item]),
                         ("open", stays[bins][item])):
        at = table.schema.get_field_index(name)
        table = table.set_column(at, name, pa.array(values))
    return table


def pack(pieces: DataFrame, capacity: int, group_rows: int = 200_000, fan_in: int = 64,
         carry: int = 64) -> DataFrame:
    """Give each piece a ``sequence_id`` and an ``offset``; sequences hold at
    most ``capacity`` tokens and their pieces lie gapless from 0.

    ``group_rows`` pieces are packed by one task in the first round, and later
    rounds join ``fan_in`` groups of at most ``carry`` bins each.
    """
    pieces = staged(pieces, "pieces")
    groups = max(1, math.ceil(pieces.count() / group_rows))
    # By the row's own number, as any number of rows may be equal.
    spread = F.pmod(F.xxhash64("sequence_id"), F.lit(groups))
    rows = (pieces.withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumns({"offset": F.lit(0).cast("long"), "grp": spread, "open": F.lit(True)}))
    ended, level = [], 0
    while True:
        level += 1
        last = groups == 1
        packed = staged(rows.groupBy("grp").applyInArrow(
            _round(capacity, level, 0 if last else carry), f"{PACKED}, grp long, open boolean"), "packed")
        ended.append(packed.filter(~F.col("open")))
        if last:
            break
        groups = math.ceil(groups / fan_in)
        rows = packed.filter("open").withColumn("grp", F.floor(F.col("grp") / fan_in))
    return functools.reduce(DataFrame.unionByName, ended).drop("grp", "open")


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole ``text`` of each row (``doc_id``, ``text``) into
    sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  NULL and empty texts are a
    separator alone; repeated rows are packed once each; an empty table gives
    an empty result; other columns are ignored.
    """
    return pack(tokenize(docs, capacity, tokenizer_dir), capacity)
