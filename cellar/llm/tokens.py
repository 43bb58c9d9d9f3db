"""Token ids from tokenizer files.

A tokenizer never joins characters across certain gaps between words, so a text
is cut there first and every distinct word of a batch is encoded only once.
Tokenizer files are opened where they are used, in the Python processes of the
executors, and stay open there.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

WORDS_AT_ONCE = 5000


def tokenizer_file(folder: str | None, name: str) -> str:
    """``name`` in ``folder``; without a folder, in the one that TOKENIZER_DIR names on this machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def word_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@cache
def plain_tokenizer(path: str) -> Tokenizer:
    """A tokenizer that takes the strings of special tokens as ordinary text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def piece_tokenizer(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one behind the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


def encode_words(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, each encoded as a text of its own, and how many each has."""
    found = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    return np.array(found.ids, np.int32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))


def encode_pieces(processor: SentencePieceProcessor, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The same with pieces; a space is put before each word."""
    found = processor.encode(words, num_threads=1)
    return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))


class WordIds:
    """Token ids of distinct words, kept as one flat array.

    ``encode`` gets a few thousand words at a time, because tokenizers return far more than ids.
    """

    def __init__(self, words: pa.StringArray, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        parts = [encode(words[start : start + WORDS_AT_ONCE].to_pylist()) for start in range(0, len(words), WORDS_AT_ONCE)]
        nothing = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.ids, self.lengths = map(np.concatenate, zip(nothing, *parts, strict=True))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def of(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words numbered ``which``, one behind the other, and how many each has."""
        return gathered(self.ids, self.starts[which], self.lengths[which]), self.lengths[which]


def row_slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose sizes sum to about ``most``; a row is never divided."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    start = 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, side="right")) - 1)
        yield start, stop
        start = stop
