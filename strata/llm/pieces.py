"""SentencePiece encoding and decoding with vectorized merge rounds.

Byte-pair pieces of a SentencePiece model never hold a space mark after
another character, so merges stay within words (a run of space marks and the
characters up to the next one).  The words of a block of texts that a worker
has not met yet lie end to end in flat numpy arrays.  In each round every word merges the best
ranked pair of neighbours it has, the leftmost on a tie, all words at once;
merged symbols are compacted away and words without a pair leave.  That is
the order in which the library merges, so the ids are the same.  Words over
``LONG_WORD`` characters would need as many rounds and merge through a heap
instead.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strata.llm.common import row_blocks, text_blocks, tokenizer_file
from strata.llm.words import WordIds, windows

MODEL_NAME = "piece_bpe_32k.model"
MARK = "▁"
LONG_WORD = 200
_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
_NO_PAIR = 1 << 30
_SHIFT = 21  # ids and code points stay below 2 ** 21


class PieceModel:
    """The vocabulary of a byte-pair SentencePiece model as lookup arrays.

    Symbols are piece ids; a character without a piece of its own is
    ``size + code point`` and ends as its UTF-8 bytes' pieces.
    """

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model.serialized_model_proto())
        rules, kinds = proto.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        if (proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.add_dummy_prefix or not rules.escape_whitespaces
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces)):
            raise ValueError(f"{path}: only byte-pair models with byte fallback, a leading space "
                             "mark and no text normalization are supported")
        self.size = len(proto.pieces)
        self.surface: list[bytes] = []
        self.is_byte = np.zeros(self.size, bool)
        normal = {}
        byte_ids = np.zeros(256, np.int64)
        for i, piece in enumerate(proto.pieces):
            if piece.type == kinds.BYTE:
                value = int(piece.piece[3:5], 16)
                byte_ids[value], self.is_byte[i] = i, True
                self.surface.append(bytes([value]))
            elif piece.type == kinds.NORMAL:
                if MARK in piece.piece.lstrip(MARK):
                    raise ValueError(f"{path}: a piece spans two words")
                normal[piece.piece] = (i, piece.score)
                self.surface.append(piece.piece.replace(MARK, " ").encode())
            else:
                self.surface.append(" ⁇ ".encode() if piece.type == kinds.UNKNOWN else b"")
        self.byte_ids = byte_ids
        self.char_ids = self.size + np.arange(0x110000, dtype=np.int64)
        for text, (i, _) in normal.items():
            if len(text) == 1:
                self.char_ids[ord(text)] = i
        ranks = {s: r for r, s in enumerate(sorted({s for _, s in normal.values()}, reverse=True))}

        def symbol(text: str) -> int | None:
            if len(text) == 1:
                return int(self.char_ids[ord(text)])
            return normal[text][0] if text in normal else None

        pairs = {}
        for text, (i, score) in normal.items():
            for cut in range(1, len(text)):
                left, right = symbol(text[:cut]), symbol(text[cut:])
                if left is not None and right is not None:
                    pairs[left << _SHIFT | right] = (ranks[score], i)
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.keys.tolist()], np.int64)
        self.merged = np.array([pairs[k][1] for k in self.keys.tolist()], np.int64)
        self.known = WordIds(self.merge_words)

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair of symbols."""
        key = left << _SHIFT | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NO_PAIR), self.merged[at]

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and the number of ids of each."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols, word = self.char_ids[points], np.repeat(np.arange(len(words)), lengths)
        ended = []
        if long := np.flatnonzero(lengths > LONG_WORD).tolist():
            starts = np.cumsum(lengths) - lengths
            for w in long:
                found = self._merge_long(symbols[starts[w]:starts[w] + lengths[w]].tolist())
                ended.append((np.array(found, np.int64), np.full(len(found), w)))
            short = (lengths <= LONG_WORD)[word]
            symbols, word = symbols[short], word[short]
        ended += self._rounds(symbols, word)
        symbols, word = (np.concatenate([e[k] for e in ended]) for k in (0, 1))
        symbols = symbols[order := np.argsort(word, kind="stable")]
        return self._with_bytes(symbols, word[order], len(words))

    def _rounds(self, symbols: np.ndarray, word: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        ended = []
        rank = np.full(len(symbols), _NO_PAIR)
        into = np.zeros(len(symbols), np.int64)
        rank[:-1], into[:-1] = self.pair(symbols[:-1], symbols[1:])
        rank[:-1][word[:-1] != word[1:]] = _NO_PAIR
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), starts)
            merges = best >> 32 < _NO_PAIR
            keep = np.repeat(merges, np.diff(starts, append=len(word)))
            if not merges.all():
                ended.append((symbols[~keep], word[~keep]))
            at = best[merges] & 0xFFFFFFFF
            symbols[at] = into[at]
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            symbols, word, rank, into = symbols[keep], word[keep], rank[keep], into[keep]
            at = place[at]
            near = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(near + 1, len(symbols) - 1)
            rank[near], into[near] = self.pair(symbols[near], symbols[after])
            rank[near[(word[near] != word[after]) | (after == near)]] = _NO_PAIR
        return ended

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges for one word, by a heap of pairs."""
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        rank, into = self.pair(np.array(symbols[:-1]), np.array(symbols[1:]))
        heap = [(r, i, symbols[i], symbols[i + 1], m)
                for i, (r, m) in enumerate(zip(rank.tolist(), into.tolist())) if r < _NO_PAIR]
        heapq.heapify(heap)
        while heap:
            _, i, left, right, merged = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= end or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = merged, -1, after[j]
            if after[j] < end:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end:
                    r, m = self._one_pair(symbols[a], symbols[b])
                    if r < _NO_PAIR:
                        heapq.heappush(heap, (r, a, symbols[a], symbols[b], m))
        return [s for s in symbols if s >= 0]

    def _one_pair(self, left: int, right: int) -> tuple[int, int]:
        key = left << _SHIFT | right
        at = int(np.searchsorted(self.keys, key))
        if at < len(self.keys) and self.keys[at] == key:
            return int(self.ranks[at]), int(self.merged[at])
        return _NO_PAIR, 0

    def _with_bytes(self, symbols: np.ndarray, word: np.ndarray, n: int):
        """Characters without a piece become the pieces of their bytes."""
        if (odd := np.flatnonzero(symbols >= self.size)).size:
            coded = [self.byte_ids[list(chr(p).encode())] for p in (symbols[odd] - self.size).tolist()]
            counts = np.ones(len(symbols), np.int64)
            counts[odd] = [len(c) for c in coded]
            starts = np.cumsum(counts) - counts
            word, symbols = np.repeat(word, counts), np.repeat(symbols, counts)
            for at, c in zip(starts[odd].tolist(), coded):
                symbols[at:at + len(c)] = c
        return symbols, np.bincount(word, minlength=n)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each."""
        return self.known.encode(map(_word_lists, texts))

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that form no character become U+FFFD each,
        and the mark before the first word is left out."""
        raw = b"".join([self.surface[i] for i in ids])
        try:
            text = raw.decode()
        except UnicodeDecodeError:
            text = "".join(self._parts(ids))
        first = next((i for i in ids if self.surface[i]), None)
        return text[1:] if first is not None and not self.is_byte[first] and text[:1] == " " else text

    def _parts(self, ids: list[int]) -> Iterator[str]:
        run = b""
        for i in [*ids, None]:
            if i is not None and self.is_byte[i]:
                run += self.surface[i]
                continue
            while run:
                size = next((n for n in (1, 2, 3, 4) if _is_character(run[:n])), 0)
                yield run[:size].decode() if size else "�"
                run = run[size or 1:]
            if i is not None:
                yield self.surface[i].decode()


def _word_lists(text: str) -> Iterator[list[str]]:
    """The words of a text, after the mark that stands before it."""
    first = MARK
    for window in windows(text) if text else ():
        yield _WORDS.findall(first + window.replace(" ", MARK))
        first = ""


def _is_character(raw: bytes) -> bool:
    try:
        return len(raw.decode()) == 1
    except UnicodeDecodeError:
        return False


@functools.lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    """One copy of a model per Python worker."""
    return PieceModel(path)


def encode(docs: DataFrame, model: str | None = None, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of each row's whole ``text``, and
    with ``decoded`` also the ``text`` that these ids give back.

    ``model`` is a path that every executor can open; without it the file
    ``piece_bpe_32k.model`` of the folder TOKENIZER_DIR is used.  NULL and
    empty texts have no ids.  Rows are independent: repeated rows give
    repeated results, and other columns are ignored.
    """
    def run(batches):
        loaded = load_model(tokenizer_file(model, MODEL_NAME))
        for block, texts in text_blocks(batches, block_chars=1_000_000):
            ids, counts = loaded.encode(texts)
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            found = {"doc_id": block.column("doc_id"), "ids": pa.ListArray.from_arrays(offsets, ids)}
            if decoded:
                found["text"] = _texts(loaded, found["ids"])
            yield pa.RecordBatch.from_pydict(found)

    columns = "doc_id long, ids array<int>" + ", text string" * decoded
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, columns)


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with each row's decoded ``text``;
    no ids, or NULL, give the empty text."""
    def run(batches):
        loaded = load_model(tokenizer_file(model, MODEL_NAME))
        for block in row_blocks(batches, lambda batch: pc.list_value_length(batch.column("ids")), 500_000):
            yield pa.RecordBatch.from_arrays([*block.columns, _texts(loaded, block.column("ids"))],
                                             names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def _texts(model: PieceModel, ids: pa.ListArray) -> pa.Array:
    return pa.array((model.decode(i.as_py() or []) for i in ids), pa.string())
