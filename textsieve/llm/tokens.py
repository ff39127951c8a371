"""Token ids of whole texts, by the tokenizer files of the ``tokenizers`` library.

Most running words have been met before, so each Python worker remembers the
ids of the words it has encoded. Only new words reach the tokenizer.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that a worker remembers in each of two generations, and their letters at most: about 200 bytes each.
REMEMBERED, LETTERS = 400_000, 32


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Remembered(dict):
    """Values by key, made by ``make`` when first asked for.

    Once it holds REMEMBERED of them it starts anew, but takes over from the
    generation before what is asked for again. So frequent keys stay. Keys of more than
    LETTERS letters are made each time, which bounds the memory in bytes too.
    """

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make, self.before = make, {}

    def __missing__(self, key: str) -> bytes:
        if len(key) > LETTERS:
            return self.make(key)
        if len(self) >= REMEMBERED:
            self.before = dict(self)
            self.clear()
        value = self.before.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; special tokens' strings are ordinary text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        # How the model's vocabulary spells the letters beyond ASCII whose case and form don't depend on their neighbours.
        self.spelled = {i: self._spelling(chr(i)) for i in range(0x80, 0x100) if chr(i).isalpha()}
        self.letters = Remembered(lambda word: self._piece(word if word.isascii() else word.translate(self.spelled)))
        self.words = Remembered(self._word)
        whole = self._whole
        # Words can be encoded apart only where the tokenizer drops the white space between them.
        self.apart = whole("a b") == whole("a") + whole("b") == whole(" a \n b ")
        # Most words are letters and perhaps marks. Where case doesn't count and marks stand together, they need no splitting.
        marks = [*string.punctuation, *map("".join, product(string.punctuation, repeat=2)), string.punctuation]
        self.plain = all(whole("Word" + run) == self._piece("word") + self._piece(run) for run in marks) and all(
            whole("Wo" + chr(i) + "rd") == self.letters["wo" + chr(i).lower() + "rd"] for i in self.spelled
        )

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()

    def _pieces(self, word: str) -> list[str]:
        t = self.tokenizer
        clean = t.normalizer.normalize_str(word) if t.normalizer else word
        return [piece for piece, _ in t.pre_tokenizer.pre_tokenize_str(clean)]

    def _spelling(self, letter: str) -> str:
        return "".join(self._pieces(letter))

    def _split(self, word: str) -> bytes:
        return b"".join(map(self._piece, self._pieces(word)))

    def _word(self, word: str) -> bytes:
        # Beyond Latin-1, lower case can depend on a letter's place.
        if self.plain and (word.isascii() or max(word) <= "\xff"):
            if word.isalpha():
                return self.letters[word.lower()]
            letters = word.rstrip(string.punctuation)
            if letters.isalpha():
                return self.letters[letters.lower()] + self.letters[word[len(letters) :]]
        return self._split(word)

    def __call__(self, text: str) -> bytes:
        if not self.apart:
            return self._whole(text)
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; it outlives a task."""
    return TextEncoder(path)


def encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[int | None, bytes]]:
    """(doc_id, ids with the end id) of every row of batches (doc_id, text)."""
    encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            yield doc_id.as_py(), encoder(text.as_py() or "") + end


def texts_of(docs: DataFrame) -> DataFrame:
    """The columns that encoding reads: doc_id and text."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
