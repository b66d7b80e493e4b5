"""Byte-pair encoding and decoding with forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so it is safe to split the text
between them. The resulting fragments are encoded independently and concatenated. Fragments are short and repeat
often, so each chunk of documents is deduplicated to its distinct fragments, which are merged with vectorized operations.

The vocabulary is a byte-level BPE file from the `tokenizers` library. The library's normalizer and pre-tokenizer are
reused because tokenization depends on their Unicode tables. This module implements splitting, merging and decoding.
"""

import itertools
import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ledgerloom.llm.text import (
    to_list_array,
    sizes_to_offsets,
    iter_chunks,
    find_run_starts,
)

_CACHE_BYTES = 16 * 2**20
_NO_MERGE = np.iinfo(np.uint32).max
# Byte-level vocabularies map bytes to code points: printable bytes map to themselves, the rest to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {code: code for code in _PRINTABLE} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE}), 256)
)
_FIRST_SPECIAL = (
    max(_CODEPOINT_TO_BYTE) + 1
)  # Each special token gets a placeholder code point, starting here.


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    carry: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize `text` and return the `carry` columns and `token_ids`, plus `decoded` if `with_decoded` is set.

    The ids match the `tokenizers` library with no added special tokens, truncation or padding. Special tokens that
    appear literally in the text map to their ids. Null or empty text yields no tokens. The tokenizer file is only
    needed on the driver.
    """
    codec = Codec(tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache()
        for chunk in iter_chunks(batches):
            encoded = chunk.select(["carried"]).append_column(
                "token_ids", codec.encode(chunk["text"], cache)
            )
            yield (
                encoded.append_column("decoded", codec.decode(encoded["token_ids"]))
                if with_decoded
                else encoded
            )

    texts = docs.select(
        F.struct(*carry).alias("carried"),
        F.expr("nvl(CAST(text AS string), '') AS text"),
    )
    return _map_in_arrow(
        texts,
        encode_partition,
        "token_ids array<int>" + ", decoded string" * with_decoded,
    )


def decode_tokens(
    df: DataFrame, tokenizer_path: str, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode `token_ids`, including special tokens, and return the `carry` columns and the `decoded` text.

    A null list is treated as empty, and null or unknown ids are skipped. Invalid UTF-8 is replaced with U+FFFD. If
    the tokenizer file defines no decoder, the raw token strings are joined with spaces, matching the library.
    """
    codec = Codec(tokenizer_path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["carried"]).append_column(
                "decoded", codec.decode(batch["token_ids"])
            )

    return _map_in_arrow(
        df.select(F.struct(*carry).alias("carried"), "token_ids"),
        decode_partition,
        "decoded string",
    )


def _map_in_arrow(df: DataFrame, func: Callable, added_ddl: str) -> DataFrame:
    fields = StructType.fromDDL(added_ddl)
    passthrough_cols = [
        F.col("carried")[name].alias(name)
        for name in df.schema["carried"].dataType.names
    ]
    return df.mapInArrow(func, StructType([df.schema["carried"], *fields])).select(
        *passthrough_cols, *fields.names
    )


class WordCache:
    """Per-task cache of token ids by word. Stops adding entries once it reaches `limit_bytes`."""

    def __init__(self, limit_bytes: int = _CACHE_BYTES):
        self._limit_bytes = limit_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(
        self, words: pa.BinaryArray, encode: Callable[[pa.BinaryArray], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids for the distinct `words`, calling `encode` only on cache misses."""
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses, ids = words.filter(indices < 0), self._ids
        if len(misses):
            indices[indices < 0] = len(ids) + np.arange(len(misses))
            ids = pa.concat_arrays([ids, encode(misses)])
            if self._words.nbytes + self._ids.nbytes < self._limit_bytes:
                self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(indices)


class Codec:
    """BPE encoder and decoder backed by lookup arrays built from a tokenizer file."""

    def __init__(self, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._special_letters = {
            token: chr(code)
            for code, token in enumerate(special_tokens, _FIRST_SPECIAL)
        }
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._specials = re.compile(f"({special_pattern or '(?!)'})")
        self._require_support(spec)

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        # Token id for each code point: row 0 applies inside a piece, row 1 at the end of a piece.
        char_ids = (
            [vocab.get(chr(code) + end, 0) for code in range(_FIRST_SPECIAL)]
            for end in ("", suffix)
        )
        self._symbols = np.array([[*row, *special_tokens.values()] for row in char_ids])
        self.joinable = np.zeros((self._symbols.shape[1],) * 2, bool)
        for left, right in {
            pair
            for token in vocab
            for pair in itertools.pairwise(token.removesuffix(suffix))
        }:
            if ord(left) in _CODEPOINT_TO_BYTE and ord(right) in _CODEPOINT_TO_BYTE:
                self.joinable[ord(left), ord(right)] = True
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

        self._is_byte_decoder = spec["decoder"] is not None
        id_to_bytes = {
            token_id: token.encode()
            for token, token_id in (vocab | special_tokens).items()
        }
        if self._is_byte_decoder:
            id_to_bytes |= {
                vocab[token]: token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
                for token in vocab.keys() - special_tokens
            }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def _require_support(self, spec: dict) -> None:
        model = spec["model"]
        probe_words = ["a", " é.", " 1", "  b"]
        if (
            model["type"] != "BPE"
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in spec["added_tokens"]
                for option in ("single_word", "lstrip", "rstrip")
            )
            or any(
                token["normalized"] and spec["normalizer"]
                for token in spec["added_tokens"]
            )
            or (spec["decoder"] or {}).get("type", "ByteLevel") != "ByteLevel"
            or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
            or not all(chr(code) in model["vocab"] for code in _CODEPOINT_TO_BYTE)
            or self._pieces("".join(probe_words))
            != [piece for word in probe_words for piece in self._pieces(word)]
        ):
            raise ValueError(
                "only plain byte-level BPE whose pieces end before a space is supported"
            )

    def encode(
        self, texts: pa.StringArray, cache: WordCache | None = None
    ) -> pa.ListArray:
        """Return the token ids for each text. `texts` must not contain nulls."""
        data, offsets = _flatten_binary(texts.cast(pa.binary()), np.uint8)
        # No piece spans a visible ASCII character followed by a space, so each distinct word is pre-tokenized once.
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (
            (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        )
        is_word_start[offsets] = True
        encode = (
            partial(cache.ids_of, encode=self._encode_words)
            if cache
            else self._encode_words
        )
        return _encode_in_parts(data, np.flatnonzero(is_word_start), offsets, encode)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        if not self._is_byte_decoder:
            return pc.binary_join(to_list_array(tokens, offsets), b" ").cast(
                pa.string()
            )
        joined = pc.binary_join(to_list_array(tokens, offsets), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize `text` into pieces in the vocabulary's byte-level alphabet."""
        pieces = []
        for part in self._specials.split(text):
            if part in self._special_letters:
                pieces.append(self._special_letters[part])
            else:
                part = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                pieces += [
                    piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(part)
                ]
        return pieces

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        pieces, word_offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            pieces += self._pieces(word.decode(errors="replace"))
            word_offsets.append(len(pieces))
        codepoints = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        piece_offsets = sizes_to_offsets(
            np.fromiter(map(len, pieces), np.int64, len(pieces))
        )
        is_split = np.zeros(len(codepoints) + 1, bool)
        is_split[piece_offsets] = True
        symbols = self._symbols[is_split[1:].astype(np.intp), codepoints]
        is_split[1:-1] |= ~self.joinable[codepoints[:-1], codepoints[1:]]
        return _encode_in_parts(
            symbols,
            np.flatnonzero(is_split),
            piece_offsets[word_offsets],
            self._encode_fragments,
        )

    def _encode_fragments(self, fragments: pa.BinaryArray) -> pa.ListArray:
        """Repeatedly apply each fragment's best-ranked merge at every matching position until no merges remain."""
        symbols, offsets = _flatten_binary(fragments, np.int64)
        tokens = symbols.copy()
        fragment_ids = np.repeat(np.arange(len(fragments)), np.diff(offsets))
        is_token = np.ones(len(tokens), bool)
        active = np.arange(len(tokens))
        while len(active):
            symbols = tokens[active]
            starts = find_run_starts(fragment_ids[active])
            ranks = self._ranks.get_indexer(
                symbols << 32 | np.roll(symbols, -1)
            ).astype(np.uint32)
            ranks[starts - 1] = _NO_MERGE
            best_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(active))
            )
            matches = np.flatnonzero((ranks == best_ranks) & (best_ranks != _NO_MERGE))
            # For overlapping matches, as in "aaa", merge every other match starting from the left.
            runs = find_run_starts(matches - np.arange(len(matches)))
            matches = matches[
                (matches - np.repeat(matches[runs], np.diff(runs, append=len(matches))))
                % 2
                == 0
            ]
            tokens[active[matches]], is_token[active[matches + 1]] = (
                self._merged[ranks[matches]],
                False,
            )
            active = active[is_token[active] & (best_ranks != _NO_MERGE)]
        return to_list_array(
            tokens[is_token].astype(np.int32), sizes_to_offsets(is_token)[offsets]
        )


def _flatten_binary(
    values: pa.BinaryArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the binary values as a flat array of `dtype`, along with each value's offsets into that array."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    flat_values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def _encode_in_parts(
    values: np.ndarray,
    splits: np.ndarray,
    offsets: np.ndarray,
    encode: Callable[[pa.BinaryArray], pa.ListArray],
) -> pa.ListArray:
    """Encode each distinct part between `splits` once, then concatenate by `offsets`, a subset of `splits`."""
    offset_buffer = pa.py_buffer((splits * values.itemsize).astype(np.int32))
    parts = pa.Array.from_buffers(
        pa.binary(), len(splits) - 1, [None, offset_buffer, pa.py_buffer(values)]
    )
    dict_array = parts.dictionary_encode()
    encoded = encode(dict_array.dictionary).take(dict_array.indices)
    return to_list_array(
        encoded.values, encoded.offsets.to_numpy()[np.searchsorted(splits, offsets)]
    )
