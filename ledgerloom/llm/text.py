"""Utilities for processing texts as flat word arrays, in bounded chunks of documents."""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 4 * 2**20
_ROW_BYTES = 64  # Per-row overhead added to the text size, which also caps the number of rows per chunk.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "nvl(CAST(text AS string), '') AS text"
    )


def get_unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for i in itertools.count()
        if (name := f"_{prefix}_{i}") not in existing_names
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices containing at most `max_bytes` of `text` plus one document."""
    for batch in batches:
        if batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
            )
            split_points = np.flatnonzero(np.diff(cumulative_bytes // max_bytes)) + 1
            for start, stop in itertools.pairwise([0, *split_points, batch.num_rows]):
                yield batch.slice(start, stop - start)
    # Workers are reused across tasks, and an idle one would otherwise retain its peak Arrow allocation.
    pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index where any column differs from its previous value."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(np.concatenate([[len(columns[0]) > 0], changes]))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts, split on ASCII whitespace."""

    vocabulary: pa.StringArray  # Distinct words.
    codes: np.ndarray  # Vocabulary index of each word, in text order.
    bounds: (
        np.ndarray
    )  # Start offset of each text in `codes`, followed by the final end offset.

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        """Split texts into words and dictionary-encode them."""
        words, offsets = _split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start offsets of all `width`-word windows that fit within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.sizes - width + 1, 0))

    def joined(self, starts: np.ndarray, sizes: np.ndarray) -> pa.StringArray:
        """Join the words in each range [start, start + size) with single spaces."""
        selected_words = self.vocabulary.take(self.codes[concat_ranges(starts, sizes)])
        return pc.binary_join(
            to_list_array(selected_words, sizes_to_offsets(sizes)), " "
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return string_hashes(self.vocabulary)[self.codes]


def string_hashes(strings: pa.StringArray) -> np.ndarray:
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def _split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    empty_indices = np.flatnonzero(~is_word)
    offsets = tokens.offsets.to_numpy()
    return (
        tokens.values.filter(is_word) if len(empty_indices) else tokens.values
    ), offsets - np.searchsorted(empty_indices, offsets)


def extended(sequences: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Extend each sequence's polynomial hash by one word hash. The empty sequence hashes to 0."""
    return sequences * _MULTIPLIER + words


def compute_window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width`-word window starting at each position. Only windows within a single text are valid."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for offset in range(1, width):
        hashes = extended(hashes, padded[offset : offset + len(hashes)])
    return hashes
