"""Language identification by unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability.
A word can be cut into pieces in many ways; its probability in a language is
the sum over all of them, which a forward algorithm computes in one pass.  A
text is as likely as the product of its words, and the most likely language
wins.  The piece probabilities are learned from labelled texts by expectation
maximisation: each round counts how often each piece is expected to be used.

A word here is a run of letters in lower case; digits, blanks and punctuation
say nothing about the language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import Scratch

#: Sums of probabilities are scaled after so many bytes.
SCALED_BYTES = 8
#: About so many labelled texts of each language are read for learning.
TEXTS_PER_LANGUAGE = 1000
ROUNDS = 3
#: Added to each expected count, so that no piece is impossible.
SMOOTHING = 0.01
#: Longer runs of letters are scored in blocks of so many letters.
WORD_LETTERS = 64
#: Bytes of text that a task looks at together.
TEXT_AT_ONCE = 1_000_000
#: Log-likelihoods, one for each word and language, that a task computes together and that it remembers.
LOGS_AT_ONCE = 1 << 15
LOGS_KEPT = 1 << 18
#: The answer for a text without letters.
UNDETERMINED = "und"

LETTERS = regex.compile(r"\p{L}{1,%d}" % WORD_LETTERS)


class Pieces:
    """The vocabulary as an open-addressing table from 64-bit hashes to piece numbers; 0 is no piece.

    The hash of a piece is a polynomial in FACTOR whose coefficients are its
    bytes, the last byte first, so those of all endings of a word build on each other.

    A blank in front marks the start of a word.  Every single byte is a piece,
    so every word has at least one segmentation.
    """

    SLOTS = 18
    FACTOR = 0x5851F42D4C957F2D

    def __init__(self, pieces: set[bytes]):
        known = pieces | {bytes([b]) for b in range(1, 256)}
        self.names = sorted(p for p in known if p and 0 not in p)
        #: Bytes of the longest piece that a word can hold: no blank but in front.
        self.longest = max(len(p) for p in self.names if b" " not in p[1:])
        self.keys = np.zeros(1 << self.SLOTS, np.uint64)
        self.numbers = np.zeros(1 << self.SLOTS, np.int32)
        for number, name in enumerate(self.names, 1):
            key = np.array([sum(byte * self.power(i) for i, byte in enumerate(reversed(name))) % 2**64], np.uint64)
            slot = int(self._slot(key)[0])
            while self.numbers[slot]:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.numbers[slot] = key[0], number

    def power(self, exponent: int) -> int:
        return pow(self.FACTOR, exponent, 2**64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.SLOTS)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.names)

    def find(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slot(keys)
        numbers = self.numbers[slots]
        open_ = np.flatnonzero((numbers > 0) & (self.keys[slots] != keys))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self.keys)
            numbers[open_] = self.numbers[slots[open_]]
            open_ = open_[(numbers[open_] > 0) & (self.keys[slots[open_]] != keys[open_])]
        return numbers


def sentencepiece_pieces(path: str) -> Pieces:
    """The pieces of a SentencePiece model in lower case."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ordinary = (
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    return Pieces({piece.replace("▁", " ").lower().encode() for piece in ordinary})


class Lattice:
    """All segmentations of a list of words; the words are taken longest first."""

    def __init__(self, words: list[str], pieces: Pieces):
        data = [b" " + word.encode() for word in words]
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        self.order = np.argsort(-lengths, kind="stable")
        self.lengths = lengths[self.order]
        flat = np.frombuffer(b"".join(data), np.uint8).astype(np.uint64)
        starts = np.cumsum(lengths) - lengths
        self.starts = starts[self.order]
        into = np.arange(len(flat)) - np.repeat(starts, lengths)
        #: ends[k][i]: the piece of k+1 bytes whose last byte is byte i, or 0.
        self.ends, key = [], np.zeros(len(flat), np.uint64)
        self.longest = pieces.longest
        for size in range(min(self.longest, int(lengths.max(initial=0)))):
            key[size:] += flat[: len(flat) - size] * np.uint64(pieces.power(size))
            self.ends.append(np.where(into >= size, pieces.find(key), 0))

    def active(self, step: int) -> int:
        """How many words have at least ``step`` bytes."""
        return int(np.searchsorted(-self.lengths, -step, side="right"))

    def forward(self, chances: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Log-likelihood of every word (in the order given) in every language, and the scaled sums if kept.

        ``chances`` has a row for each piece number and a column for each language.
        """
        n, languages = len(self.lengths), chances.shape[1]
        logs, scale = np.zeros((n, languages)), np.zeros(n)
        sums = [np.ones((n, languages))]
        for step in range(1, int(self.lengths.max(initial=0)) + 1):
            live = self.active(step)
            at = self.starts[:live] + step - 1
            now = np.zeros((live, languages))
            for size in range(1, min(step, len(self.ends)) + 1):
                numbers = self.ends[size - 1][at]
                real = np.flatnonzero(numbers)
                if 2 * len(real) > live:
                    now += chances[numbers] * sums[-size][:live]
                elif len(real):
                    now[real] += chances[numbers[real]] * sums[-size][real]
            if not keep and step % SCALED_BYTES == 0:
                most = now.max(axis=1)
                scale[:live] += np.log(most)
                now /= most[:, None]
                sums = [before[:live] / most[:, None] for before in sums[-self.longest :]]
            sums.append(now)
            done = self.active(step + 1)
            logs[done:live] = np.log(now[done:]) + scale[done:live, None]
            if not keep:
                sums = sums[-self.longest :]
        given = np.empty_like(logs)
        given[self.order] = logs
        return given, sums

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur ``counts`` times (a column for each language)."""
        _, forward = self.forward(chances, keep=True)
        counts = counts[self.order]
        backward = [np.zeros_like(row) for row in forward]
        used = np.zeros_like(chances)
        for step in range(len(forward) - 1, 0, -1):
            done, live = self.active(step + 1), self.active(step)
            backward[step][done:live] = counts[done:live] / np.maximum(forward[step][done:live], 1e-300)
            at = self.starts[:live] + step - 1
            for size in range(1, min(step, len(self.ends)) + 1):
                numbers = self.ends[size - 1][at]
                real = np.flatnonzero(numbers)
                flow = chances[numbers[real]] * backward[step][real]
                backward[step - size][real] += flow
                through = flow * forward[step - size][real]
                for k in range(used.shape[1]):
                    used[:, k] += np.bincount(numbers[real], through[:, k], len(used))
        return used


@dataclass
class LanguageModel:
    """Languages, the pieces, and the probability of each piece in each language."""

    languages: list[str]
    pieces: Pieces
    chances: np.ndarray


class Numbers(dict):
    """Gives every word that is asked for the first time the next number, from 0."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Judge:
    """Applies a model to texts.

    Words recur, so the log-likelihoods of those met are remembered until
    there are more than LOGS_KEPT; then all are forgotten.
    """

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        #: The number of a word is its row in ``logs``.
        self.numbers = Numbers()
        self.logs = np.zeros((0, len(self.model.languages)))

    def _add_logs(self) -> None:
        """Compute the rows of ``logs`` that the words numbered last still lack."""
        words = list(islice(self.numbers, len(self.logs), None))
        logs = np.empty((len(words), self.logs.shape[1]))
        by_length = sorted(range(len(words)), key=lambda i: len(words[i]))
        size = -(-LOGS_AT_ONCE // self.logs.shape[1])
        for start in range(0, len(words), size):
            some = by_length[start : start + size]
            logs[some] = Lattice([words[i] for i in some], self.model.pieces).forward(self.model.chances)[0]
        self.logs = np.concatenate([self.logs, logs])

    def judge(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of every text and its share of the likelihood; UNDETERMINED and 0 without letters."""
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if not self.model.languages:
            return names, scores
        if self.logs.size > LOGS_KEPT:
            self._forget()
        words = [
            np.fromiter(map(self.numbers.__getitem__, LETTERS.findall(text.lower() if text else "")), np.int32)
            for text in texts
        ]
        self._add_logs()
        some = [i for i, own in enumerate(words) if len(own)]
        if not some:
            return names, scores
        total = np.concatenate([np.add.reduceat(self.logs[words[i]], [0]) for i in some])
        share = np.exp(total - total.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        scores[some] = share.max(axis=1)
        for i, best in zip(some, share.argmax(axis=1).tolist()):
            names[i] = self.model.languages[best]
        return names, scores


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(
            (lang, word)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist())
            for word in LETTERS.findall(text.lower())
        )
        yield pa.RecordBatch.from_pylist(
            [{"lang": lang, "word": word, "n": n} for (lang, word), n in counts.items()],
            pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())]),
        )


def train(labelled: DataFrame, pieces: Pieces, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn the piece probabilities of every language named in ``labelled`` (doc_id, text, lang).

    Rows without a text or language are left out.  About
    ``texts_per_language`` texts of each language are read, chosen by a hash
    of doc_id; the model's size depends on the vocabulary and the number of
    languages only.
    """
    scratch = Scratch(labelled.sparkSession, "language")
    known = labelled.filter("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = {row["lang"]: row["n"] for row in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], pieces, np.zeros((len(pieces) + 1, 0)))
    odds = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, texts_per_language / sizes[lang]))))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < odds[F.col("lang")] * 1_000_000)
    words = scratch.keep(
        chosen.mapInArrow(_word_counts, "lang string, word string, n long")
        .groupBy("word")
        .agg(*(F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{k}") for k, lang in enumerate(languages)))
    )
    chances = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    chances[0] = 0
    for _ in range(ROUNDS):

        def expected(batches: Iterator[pa.RecordBatch], chances: np.ndarray = chances) -> Iterator[pa.RecordBatch]:
            used = np.zeros_like(chances)
            for batch in batches:
                counts = np.stack([column.to_numpy() for column in batch.columns[1:]], axis=1).astype(float)
                used += Lattice(batch["word"].to_pylist(), pieces).expected(chances, counts)
            piece, lang = np.nonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(used[piece, lang])], ["piece", "lang", "n"])

        found = words.mapInArrow(expected, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n"))
        table = found.toPandas()
        used = np.full_like(chances, SMOOTHING)
        used[table["piece"], table["lang"]] += table["n"]
        used[0] = 0
        chances = used / used.sum(axis=0)
    scratch.drop(words)
    return LanguageModel(languages, pieces, chances)


def _judged(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[tuple[pa.RecordBatch, list[str], np.ndarray]]:
    """The rows of ``batches`` with their languages and scores, a bounded amount of text at a time."""
    judge = Judge(model)
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_AT_ONCE)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(sizes)]):
            part = batch.slice(start, end - start)
            yield part, *judge.judge(part["text"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``, judged by its whole text alone.

    ``score`` is the language's share of the likelihood, from 0 to 1.  A null
    text, one without letters, and every text if nothing was learned get
    ``und`` and 0.  Equal texts get equal answers.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, names, scores in _judged(batches, model):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judged, "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text has a language that the model gives at least ``least_score``.

    Each row is judged on its own, so repeated rows and rows without an id
    stay or go by their own texts.
    """

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, names, scores in _judged(batches, model):
            yield part.filter(pa.array([n != UNDETERMINED and s >= least_score for n, s in zip(names, scores)], pa.bool_()))

    return docs.mapInArrow(known, docs.schema)
