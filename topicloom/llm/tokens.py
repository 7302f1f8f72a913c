"""Tokenize documents, storing the token ids as little-endian uint32 values in a binary column."""

from __future__ import annotations

import os
from array import array
from collections.abc import Sequence
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from topicloom.llm.frames import with_computed_columns
from topicloom.llm.ragged import binary_array, bytes_of
from topicloom.llm.words import Words

ID_TYPE = np.dtype("<u4")
# A worker clears its cache of encoded words once it exceeds this many entries (about 60 MB).
MAX_CACHED_WORDS = 1_500_000

_TEXTS_PER_CALL = 128


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int | None = None,
    *,
    by_word: bool = False,
    closing_marks: str = "",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Encode ``text`` into an ``ids`` column using a ``tokenizers`` file, appending ``eos_id`` if given.

    No other special tokens are added, and null text is treated as empty. Returns one row per input row; ``keep``
    lists the input columns to return (default: all).

    ``by_word`` encodes each distinct word once per worker, which is many times faster. Use it only with a tokenizer
    that splits on whitespace and discards it. If the tokenizer also splits between an ASCII letter and certain
    punctuation, list that punctuation in ``closing_marks`` to further reduce the number of distinct words.
    """
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse their copy of a broadcast value across tasks, so the dict serves as a per-worker cache.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))
    eos_bytes = pa.scalar(
        np.array([] if eos_id is None else [eos_id], ID_TYPE).tobytes(),
        pa.large_binary(),
    )

    def encode(batch):
        worker_tokenizer, cache = tokenizer_bc.value
        encoder = cache["encoder"] = cache.get("encoder") or _Encoder(
            worker_tokenizer, closing_marks
        )
        ids = (
            encoder.word_by_word(batch["text"])
            if by_word
            else encoder.whole(batch["text"])
        )
        return {
            "ids": pc.binary_join_element_wise(
                ids, eos_bytes, pa.scalar(b"", pa.large_binary())
            )
        }

    return with_computed_columns(docs, encode, "ids binary", keep=keep)


class _Encoder:
    def __init__(self, tokenizer: Tokenizer, closing_marks: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._is_mark = bytes(
            byte in closing_marks.encode("ascii") for byte in range(256)
        )
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._forget()

    def whole(self, texts: pa.Array) -> pa.Array:
        ids, bounds, texts = array("I"), [0], texts.cast("large_binary").fill_null(b"")
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + _TEXTS_PER_CALL].to_pylist()
            ]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                bounds.append(len(ids))
        return _packed(ids, bounds)

    def word_by_word(self, texts: pa.Array) -> pa.Array:
        if len(self._ids) > MAX_CACHED_WORDS:
            self._forget()
        words = Words(self._with_marks_detached(texts))
        hashes, inverse = np.unique(words.hashes, return_inverse=True)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[inverse] = np.arange(len(inverse))
        positions = np.searchsorted(self._hashes, hashes)
        cache_misses = np.flatnonzero(
            positions == np.searchsorted(self._hashes, hashes, "right")
        )
        self._hashes = np.insert(
            self._hashes, positions[cache_misses], hashes[cache_misses]
        )
        self._rows = np.insert(
            self._rows,
            positions[cache_misses],
            len(self._ids) + np.arange(len(cache_misses)),
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                self._new_words(words.to_arrow().take(word_indices[cache_misses])),
            ]
        )
        data, word_bounds = bytes_of(
            self._ids.take(self._rows[np.searchsorted(self._hashes, hashes)][inverse])
        )
        return binary_array(data, word_bounds[words.bounds])

    def _forget(self) -> None:
        """Reset the word cache, which maps sorted word hashes to rows in the token id array."""
        self._hashes, self._rows, self._ids = (
            np.zeros(0, np.uint64),
            np.zeros(0, np.int32),
            _packed([], [0]),
        )

    def _new_words(self, words: pa.Array) -> pa.Array:
        """Encode uncached words, joining alphabetic ones into one string when the tokens mark word boundaries."""
        is_alpha = pc.match_substring_regex(
            words.view(pa.large_string()), r"^\pL+$"
        ).to_numpy(zero_copy_only=False)
        alpha_words = words.filter(is_alpha)
        parts = [self.whole(words.filter(~is_alpha))]
        for start in range(0, len(alpha_words), _TEXTS_PER_CALL):
            batch = alpha_words[start : start + _TEXTS_PER_CALL]
            joined = b" ".join(batch.to_numpy(zero_copy_only=False)).decode()
            ids = np.array(
                self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[
                    0
                ].ids,
                ID_TYPE,
            )
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            parts.append(
                _packed(ids, np.append(0, ends))
                if len(ends) == len(batch)
                else self.whole(batch)
            )
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(is_alpha, kind="stable"))
        )

    def _with_marks_detached(self, texts: pa.Array) -> pa.Array:
        data, bounds = bytes_of(texts)
        mark_offsets = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self._is_mark), bool)
        )
        mark_offsets = mark_offsets[
            np.isin(data[mark_offsets - 1], list(ascii_letters.encode()))
        ]
        return binary_array(
            np.insert(data, mark_offsets, ord(" ")),
            bounds + np.searchsorted(mark_offsets, bounds),
        )


def _packed(ids: Sequence[int], bounds: Sequence[int]) -> pa.Array:
    return binary_array(
        np.array(ids, ID_TYPE).view(np.uint8), np.array(bounds) * ID_TYPE.itemsize
    )
