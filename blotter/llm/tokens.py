"""Encode texts as token ids, using a word cache to avoid tokenizing the same word repeatedly."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from blotter.llm.arrays import lengths_to_offsets, concat_ranges
from blotter.llm.tasks import release_memory
from blotter.llm.words import tokenize_whitespace

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

# Per-worker word cache: 16-byte slots plus a token id buffer. The cache is reset when the buffer fills up.
CACHE_SLOTS = 1 << 22
CACHE_IDS = 1 << 25

# Uncached words are encoded in batches of this size, joined by a separator whose token id marks each word's end.
WORDS_PER_CALL = 200
SEPARATOR = "~"

# A tokenizer is considered whitespace-insensitive if encoding this text whole and word by word gives the same ids.
PROBE_TEXT = (
    " It's  12 o'clock,\n\n\tsaid Zoë: of the New York ́x (a + b) ...\r\n東京 ! "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not folder:
        raise ValueError(
            f"name the folder of {name}, or set {TOKENIZER_FOLDER_VARIABLE}"
        )
    return os.path.join(folder, name)


class Encoder:
    """Encodes text with a ``tokenizers`` definition, without special tokens, padding or truncation.

    Words are cached by their 64-bit hash. Whitespace-sensitive tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.dtype = np.min_scalar_type(self.tokenizer.get_vocab_size())
        self.divider, _ = self._encode_each([SEPARATOR])
        (whole_text_ids, _), (per_word_ids, _) = self._encode_each(
            [PROBE_TEXT]
        ), self._encode_each(PROBE_TEXT.split())
        self.by_word = len(self.divider) == 1 and np.array_equal(
            whole_text_ids, per_word_ids
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.by_word:
            return self._encode_each(texts.to_pylist())
        if self.used > CACHE_IDS:
            self._forget()
        words = tokenize_whitespace(texts)
        slots = (words.hashes % len(self.slots)).view(np.int64)
        entries = self.slots.take(slots)
        misses = np.flatnonzero(entries["hash"] != words.hashes)
        hashes, first_indices, inverse = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        spans = zip(
            words.starts[unique_misses].tolist(), words.lengths[unique_misses].tolist()
        )
        new_entries = self._remember(
            hashes,
            [words.data[start : start + length].decode() for start, length in spans],
        )
        entries[misses], self.slots[slots[unique_misses]] = (
            new_entries[inverse],
            new_entries,
        )
        return (
            self.ids.take(concat_ranges(entries["start"], entries["length"])),
            lengths_to_offsets(entries["length"])[words.offsets],
        )

    def _forget(self) -> None:
        self.slots = np.zeros(
            CACHE_SLOTS,
            [("hash", np.uint64), ("start", np.int32), ("length", np.int32)],
        )
        self.ids, self.used = np.empty(CACHE_IDS, self.dtype), 0

    def _remember(self, hashes: np.ndarray, words: list[str]) -> np.ndarray:
        ids, offsets = self._encode_words(words)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], ids])
        self.ids[self.used : self.used + len(ids)] = ids
        entries = np.empty(len(words), self.slots.dtype)
        entries["hash"], entries["start"], entries["length"] = (
            hashes,
            self.used + offsets[:-1],
            np.diff(offsets),
        )
        self.used += len(ids)
        return entries

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        batch_starts = range(0, len(words), WORDS_PER_CALL)
        ids, _ = self._encode_each(
            [
                f" {SEPARATOR} ".join([*words[start : start + WORDS_PER_CALL], ""])
                for start in batch_starts
            ]
        )
        word_ends = np.flatnonzero(ids == self.divider[0])
        if len(word_ends) != len(
            words
        ):  # One of the words contains the separator token.
            return self._encode_each(words)
        return np.delete(ids, word_ends), np.append(
            0, word_ends - np.arange(len(word_ends))
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        return (
            np.fromiter(chain.from_iterable(id_lists), self.dtype, offsets[-1]),
            offsets,
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the encoder shared by a Python worker's tasks. Parallelism is off by default, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def release_worker_encoder() -> None:
    """Release the worker's encoder and word cache (over 100 MB) to free memory for later tasks."""
    if worker_encoder.cache_info().currsize:
        worker_encoder.cache_clear()
        release_memory()
