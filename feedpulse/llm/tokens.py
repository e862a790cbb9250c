"""Token ids of whole texts, by a public tokenizer file.

White space always ends a token of the supported vocabularies, so a text's ids are
those of its words in turn. Each worker keeps the ids of the words it has met and asks
the tokenizer only for new ones, which is about ten times as fast as encoding every text.
New words that are plain letters, perhaps with punctuation behind, go straight to the
vocabulary's merges; others take the tokenizer's full way.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

WORD_VOCABULARY = "word_bpe_49k.json"
BATCH_CHARS = 4_000_000

PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
# Byte-level vocabularies write each byte as a character: printable ones as themselves,
# the others, in order, as those from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = dict(zip(sorted(set(range(256)).difference(PRINTABLE)), range(256, 512)))


def load_vocabulary(spark: SparkSession, folder: str | None = None, name: str = WORD_VOCABULARY) -> Broadcast:
    """Send a tokenizer file (a few MB, whatever the data) to the executors.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, end to end, and where those of each text begin and end."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, edges = lists.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    real = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return flat.filter(real), before[edges].astype(np.int64)


class WordEncoder:
    """Encodes texts word by word; forgets all words when it knows more than ``max_words``."""

    _of_worker: dict[int, WordEncoder] = {}

    def __init__(self, vocabulary: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.max_words = max_words
        self._forget()

    @classmethod
    def shared(cls, vocabulary: Broadcast) -> WordEncoder:
        """The encoder of this worker process, kept from task to task."""
        key = hash(vocabulary.value)
        if key not in cls._of_worker:
            cls._of_worker[key] = cls(vocabulary.value)
        return cls._of_worker[key]

    def _forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _plain(self, word: bytes) -> list[int] | None:
        """Ids of a word of letters and punctuation behind them; null for any other."""
        found = PLAIN_WORD.fullmatch(word.decode())
        if not found:
            return None
        letters = found[1].lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_CHARS)
        return [token.id for part in (letters, found[2]) if part for token in self.tokenizer.model.tokenize(part)]

    def _learn(self, words: list[bytes]) -> None:
        known = [self._plain(word) for word in words]
        others = [word.decode() for word, ids in zip(words, known) if ids is None]
        coded = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        known = [next(coded).ids if ids is None else ids for ids in known]
        self.counts = np.concatenate([self.counts, np.fromiter(map(len, known), np.int64, len(known))])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(known), np.uint32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of ids of each text.

        A null text counts as an empty one and has no ids.
        """
        # Words stay as written: the vocabulary looks for its control tokens before it lower-cases.
        words, edges = split_words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.cast(pa.binary()).to_pylist()
        if len(self.places) > self.max_words:
            self._forget()
        fresh = [word for word in distinct if word not in self.places]
        if fresh:
            self.places.update(zip(fresh, range(len(self.places), len(self.places) + len(fresh))))
            self._learn(fresh)
        places = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy(zero_copy_only=False)]
        counts = self.counts[places]
        ends = np.cumsum(counts)
        starts = (np.cumsum(self.counts) - self.counts)[places]
        ids = self.ids[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.diff(np.concatenate([[0], ends])[edges])


def text_batches(batches: Iterator, column: str = "text") -> Iterator:
    """Cut Arrow batches so that each part has about ``BATCH_CHARS`` bytes of text, whole texts only."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = np.cumsum(sizes) // BATCH_CHARS
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)
