"""Language of whole texts by cross-parsing.

A suffix automaton of each language's sample text finds the longest passages
that a new text shares with the sample, one after another. A text falls into
few long phrases in its own language and many short ones in others. Phrases
are weighed by the bits that it takes to point into the sample, per letter of
text, and the language that needs fewest wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Texts of each language that the automata are made from, and characters taken of each.
SAMPLE_TEXTS = 40
SAMPLE_CHARACTERS = 1200
#: A text is parsed in pieces of this many characters, many pieces at once.
PIECE = 256
#: Letters that no sample holds, beside 0, which stands for everything that isn't a letter.
UNKNOWN = 1
#: Bits that spell out a letter which a language's sample lacks, as many as a Unicode code point has.
SPELLED_OUT = 21


def _automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of ``text``, by state."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            met = moves[at][symbol]
            if length[met] != length[at] + 1:
                twin = len(moves)
                moves.append(dict(moves[met]))
                length.append(length[at] + 1)
                link.append(link[met])
                link[met] = twin
                while at >= 0 and moves[at].get(symbol) == met:
                    moves[at][symbol] = twin
                    at = link[at]
                met = twin
            link[new] = met
        last = new
    return moves


def _packed(moves: list[dict[int, int]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All transitions in one row of slots: (first, owner, after).

    The transition of a state by a symbol stands at ``first[state] + symbol`` if
    that slot's owner is the state. Wide states are placed first, single
    transitions fill the gaps, so the size follows the text and not the alphabet.
    """
    first, slots = [0] * len(moves), {}
    start = free = width
    for state in sorted(range(len(moves)), key=lambda s: -len(moves[s])):
        row = moves[state]
        if len(row) > 1:
            low, at = min(row), start
            while any(at + symbol - low in slots for symbol in row):
                at += 1
            # Slots that many rows didn't fit into are left to single transitions.
            start = max(start, at - 30)
        elif row:
            while free in slots:
                free += 1
            low, at = min(row), free
        else:
            continue
        first[state] = at - low
        for symbol, to in row.items():
            slots[at + symbol - low] = state, to
    owner, after = np.full((2, max([*first, *slots]) + width + 1), -1, np.int32)
    places = list(slots)
    owner[places], after[places] = np.array(list(slots.values()), np.int32).reshape(-1, 2).T
    return np.array(first, np.int32), owner, after


class CrossParser:
    """Parses texts against the samples of all languages at once."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        if not samples:
            return
        clean = {k: samples[k].lower() for k in self.languages}
        common = Counter(c for text in clean.values() for c in text if c.isalpha()).most_common()
        self.width = len(common) + 2
        self.symbols = np.zeros(0x110000, np.min_scalar_type(self.width))
        self.letters = np.array([chr(c).isalpha() for c in range(0x110000)])
        self.symbols[self.letters] = UNKNOWN
        for i, (letter, _) in enumerate(common):
            self.symbols[ord(letter)] = i + 2
        self.automata = []
        for language in self.languages:
            moves = _automaton(self.symbols[self._points(clean[language])].tolist())
            # Where the match ends, a phrase ends, and the next one begins with this symbol.
            anew = np.zeros(self.width, np.int32)
            anew[list(moves[0])] = list(moves[0].values())
            lacking = anew == 0
            lacking[0] = False
            self.automata.append((*_packed(moves, self.width), anew, lacking))
        self.bits = np.log2([max(2, len(clean[k])) for k in self.languages])

    @staticmethod
    def _points(text: str) -> np.ndarray:
        return np.frombuffer(text.encode("utf-32-le"), "<u4")

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character that each text needs in each language, and whether it has a letter."""
        points = [self._points(t.lower()) for t in texts]
        lengths = np.array([len(p) for p in points])
        pieces = -(-lengths // PIECE)
        owner = np.repeat(np.arange(len(texts)), pieces)
        symbols = np.zeros(len(owner) * PIECE, self.symbols.dtype)
        starts = (np.cumsum(pieces) - pieces) * PIECE
        lettered = np.zeros(len(texts), bool)
        for i, p in enumerate(points):
            symbols[starts[i] : starts[i] + len(p)] = found = self.symbols[p]
            lettered[i] = found.any()
        # Longest pieces first, so that those that have ended fall away at the end.
        inside = np.minimum(PIECE, np.repeat(lengths, pieces) - (np.arange(len(owner)) - np.repeat(starts // PIECE, pieces)) * PIECE)
        order = np.argsort(-inside, kind="stable")
        live = np.searchsorted(-inside[order], -np.arange(PIECE), "left")
        grid = np.ascontiguousarray(symbols.reshape(-1, PIECE)[order].T)
        needed = np.zeros((len(texts), len(self.languages)))
        spelled = np.zeros_like(needed)
        for k, (first, holder, after, anew, lacking) in enumerate(self.automata):
            state = np.zeros(len(owner), np.int32)
            ended = np.ones(len(owner), np.int32)
            for at in range(PIECE):
                n = live[at]
                if not n:
                    break
                symbol = grid[at, :n]
                slot = first[state[:n]] + symbol
                goes_on = holder[slot] == state[:n]
                ended[:n] += ~goes_on
                state[:n] = np.where(goes_on, after[slot], anew[symbol])
            needed[:, k] = np.bincount(owner[order], ended, len(texts))
            spelled[:, k] = np.bincount(owner, lacking[symbols].reshape(-1, PIECE).sum(1), len(texts))
        return (needed * self.bits + spelled * SPELLED_OUT) / np.maximum(1, lengths)[:, None], lettered

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and confidence (0.5 for a tie, 1 where no other is near) of each text; ``und`` without letters."""
        if not self.languages:
            return ["und"] * len(texts), [0.0] * len(texts)
        needed, lettered = self.phrases(texts)
        ranked = np.sort(needed, 1)
        best, other = ranked[:, 0], ranked[:, min(1, ranked.shape[1] - 1)]
        sure = other / np.maximum(best + other, 1e-12) if ranked.shape[1] > 1 else np.ones(len(texts))
        names = np.array(self.languages, object)[needed.argmin(1)]
        return np.where(lettered, names, "und").tolist(), np.where(lettered, sure, 0.0).tolist()


@lru_cache(maxsize=2)
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(dict(samples))


def language_samples(labelled: DataFrame, texts: int = SAMPLE_TEXTS, characters: int = SAMPLE_CHARACTERS) -> dict[str, str]:
    """Sample text per language from rows (doc_id, text, lang): at most ``texts`` passages of ``characters`` each.

    A passage lies anywhere in its text, at a place chosen by hash; one without a letter gives way to the text's first letters.
    """
    passage = F.substring("text", F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.length("text") - (characters - 1))).cast("int") + 1, F.lit(characters))
    lettered = F.regexp_extract("text", rf"(?s)\p{{L}}.{{0,{characters - 1}}}", 0)
    chosen = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "doc_id")
    rows = (
        labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", "doc_id", F.when(passage.rlike(r"\p{L}"), passage).otherwise(lettered).alias("text"))
        .withColumn("place", F.row_number().over(chosen))
        .where(F.col("place") <= texts)
        .collect()
    )
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.place)):
        samples.setdefault(row.lang, []).append(row.text)
    return {k: "\n".join(v) for k, v in samples.items()}


def predict_languages(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """(doc_id, lang_pred, score) for every whole text of ``docs``, from the texts alone.

    A null text or one without a letter is ``und`` with score 0, as is every text
    when there are no samples. Ties go to the first language by name.
    """
    known = tuple(sorted(samples.items()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(known)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                names, scores = parser.predict([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    ["doc_id", "lang_pred", "score"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double"
    )


def held_out(doc_id: Column) -> Column:
    """Marks the third of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    samples = language_samples(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs, samples).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
