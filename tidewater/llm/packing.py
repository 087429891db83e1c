"""Packing tokenized documents into sequences of equal length, by multiway differencing.

Documents are cut into pieces: full windows, which are sequences of their own,
and the rest in pieces of at most a quarter window.  The rests are dealt into
blocks of bounded size, and in each block the Karmarkar-Karp method balances
them over as few windows as can hold them: it starts from one partition per
piece and keeps merging the two least balanced ones, the fullest windows of
one with the emptiest of the other.  If a window then exceeds the capacity,
the block is balanced again over one window more.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import Scratch

WINDOW = 2048
#: Ends every document.
END_ID = 1
#: Mean number of tokens that a block packs.
BLOCK_TOKENS = 1 << 19
#: Words whose ids a worker remembers.
KNOWN_WORDS = 1_000_000

PIECE_COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordIds(dict):
    """Token ids of blank-free words as little-endian unsigned 32-bit integers, encoded when first asked for.

    The tokenizer must split at blanks and between letters and full stops or
    commas, and treat upper and lower case alike, as word-based vocabularies do.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(".,")
        if not stem.isascii() or not stem.isalpha():
            ids = self.encode(word)
        elif stem != word:
            ids = self[stem] + self[word[len(stem) :]]
        elif (lower := word.lower()) != word:
            ids = self[lower]
        else:
            ids = self.encode(word)
        if len(self) >= KNOWN_WORDS:
            for late in list(self)[KNOWN_WORDS // 2 :]:  # the words met first are the frequent ones
                del self[late]
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if any(special in text for special in self.specials):
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def cuts(tokens: int, window: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full windows, then pieces of at most a quarter window."""
    full = tokens // window * window
    small = max(1, window // 4)
    return [(at, window) for at in range(0, full, window)] + [
        (at, min(small, tokens - at)) for at in range(full, tokens, small)
    ]


def pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document: where each starts, its length and the CRC-32 of its ids."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = known.of_text(text.as_py() or "") + end
                tokens = len(ids) // 4
                rows += [
                    (doc_id, at, size, zlib.crc32(ids[4 * at : 4 * (at + size)]), tokens)
                    for at, size in cuts(tokens, window)
                ]
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in columns],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_COLUMNS)


def balance(lengths: list[int], windows: int) -> list[int]:
    """The window of each piece, by Karmarkar-Karp differencing over ``windows`` windows.

    A partition is kept as its non-empty windows, fullest first; each window
    is a node whose children are the pieces or windows merged into it.
    """
    merged: list[tuple[int, int]] = []
    pieces_ = len(lengths)
    heap = [(-length, i, [length], [i]) for i, length in enumerate(lengths)]
    heapq.heapify(heap)
    ticket = pieces_
    while len(heap) > 1:
        _, _, loads, nodes = heapq.heappop(heap)
        _, _, others, other_nodes = heapq.heappop(heap)
        both = len(loads) + len(others) - windows
        for k in range(both):
            here, there = len(loads) - both + k, len(others) - 1 - k
            merged.append((nodes[here], other_nodes[there]))
            loads[here] += others[there]
            nodes[here] = pieces_ + len(merged) - 1
        if both > 0:
            others, other_nodes = others[: len(others) - both], other_nodes[: len(other_nodes) - both]
        order = sorted(range(len(loads) + len(others)), key=(loads := loads + others).__getitem__, reverse=True)
        nodes = nodes + other_nodes
        loads, nodes = [loads[i] for i in order], [nodes[i] for i in order]
        least = loads[-1] if len(loads) == windows else 0
        ticket += 1
        heapq.heappush(heap, (least - loads[0], ticket, loads, nodes))
    window = [0] * (pieces_ + len(merged))
    for number, node in enumerate(heap[0][3] if heap else []):
        window[node] = number
    for node in range(len(merged) - 1, -1, -1):
        for child in merged[node]:
            window[child] = window[pieces_ + node]
    return window[:pieces_]


def pack_lengths(lengths: list[int], capacity: int) -> list[int]:
    """The window of each piece: nearly equal windows, one more whenever one exceeds ``capacity``."""
    windows = -(-sum(lengths) // capacity)
    while True:
        window = balance(lengths, windows)
        if not lengths or np.bincount(window, lengths).max() <= capacity:
            return window
        windows += 1


def _pack_block(block: pd.DataFrame, capacity: int) -> pd.DataFrame:
    block = block.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
    full = block["length"] == capacity
    sequence = np.zeros(len(block), np.int64)
    rest = pack_lengths(block.loc[~full, "length"].tolist(), capacity)
    sequence[~full] = rest
    sequence[full] = np.arange(full.sum()) + max(rest, default=-1) + 1
    block["sequence_id"] = block.pop("block") * (1 << 32) + sequence
    block["offset"] = block.groupby("sequence_id")["length"].cumsum() - block["length"]
    return block


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece: its place in its document and its place in a sequence of at most ``window`` tokens.

    Every token of every document, its end id included, lies in exactly one
    piece.  A null or empty text is its end id alone.  Rows that repeat a
    doc_id are packed as documents of their own.  An empty table gives no
    pieces.  Sequence ids are unique but not consecutive.
    """
    cut = Scratch(docs.sparkSession, "packing").keep(pieces(docs, tokenizer_path, window, end_id))
    tokens = cut.filter(F.col("length") < window).agg(F.sum("length")).first()[0] or 0
    blocks = -(-tokens // BLOCK_TOKENS) or 1
    dealt = cut.withColumn("block", F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks)))

    def pack_block(block: pd.DataFrame) -> pd.DataFrame:
        return _pack_block(block, window)

    return dealt.groupBy("block").applyInPandas(pack_block, f"{PIECE_COLUMNS}, sequence_id long, offset long")


def default_tokenizer() -> str:
    """The lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
