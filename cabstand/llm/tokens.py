"""Tokenize documents using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
import struct
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabstand.llm.texts import map_text_batches

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 600_000
_WORDS_PER_CALL = 2_000
_PROBE_TEXT = (
    " It's  ONE,\ttwo!? \n\n3 4\x0b- Élan.\x0c\r'd unbelievably$$ éÄx".encode()
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
# In UTF-8, the accents that can combine with a Latin letter start with one of these bytes.
_COMBINING_MARK_LEAD_BYTES = (b"\xcc", b"\xcd")


def default_vocabulary_path() -> Path:
    """The file ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError("pass a vocabulary file, or set TOKENIZER_DIR to its folder")
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Encoder:
    """Per-task text encoder with a word-level cache.

    If the tokenizer ignores case and whitespace and splits letters from punctuation, encoding
    each distinct word once yields the same ids and is several times faster. A probe text checks
    for this behavior; other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = _pack_ids([end_id])
        self._known: dict[bytes, bytes] = {}
        # Byte sequences that may tokenize differently after lowercasing or inserting a space.
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._fragile = [
            *_COMBINING_MARK_LEAD_BYTES,
            *(token.content.encode().lower() for token in added_tokens),
        ]
        self._goes_by_words = self._word_by_word([_PROBE_TEXT]) == [
            self._whole(_PROBE_TEXT)
        ]

    def _whole(self, text: bytes) -> bytes:
        decoded = text.decode(errors="replace")
        return _pack_ids(self._tokenizer.encode(decoded, add_special_tokens=False).ids)

    def _with_fewer_words(self, text: bytes) -> bytes:
        """Normalize text without changing its token ids, e.g. "Word," to "word" and ","."""
        lowercased = text.lower()
        if any(sequence in lowercased for sequence in self._fragile):
            return text
        codes = np.frombuffer(lowercased, np.uint8)
        punct_indices = np.flatnonzero(_IS_PUNCTUATION.take(codes))
        return np.insert(
            codes, punct_indices[_IS_LETTER[codes[punct_indices - 1]]], ord(" ")
        ).tobytes()

    def _learn(self, words: list[bytes]) -> None:
        tokenize_word = self._tokenizer.model.tokenize
        remaining_words = []
        for word in words:
            if word.isalpha() and word.islower():
                self._known[word] = _pack_ids(
                    [token.id for token in tokenize_word(word.decode())]
                )
            else:
                remaining_words.append(word)
        for batch in batched(remaining_words, _WORDS_PER_CALL):
            texts = [word.decode(errors="replace") for word in batch]
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            ids = _pack_ids(encoding.ids)
            byte_offsets = (
                np.searchsorted(encoding.word_ids, range(len(batch) + 1))
                * ID_TYPE.itemsize
            )
            encoded = (ids[start:end] for start, end in pairwise(byte_offsets.tolist()))
            self._known.update(zip(batch, encoded, strict=True))

    def _word_by_word(self, texts: list[bytes]) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        normalized = pa.array(map(self._with_fewer_words, texts), pa.binary())
        word_lists = pc.ascii_split_whitespace(normalized.view(pa.string()))
        words = word_lists.values.view(pa.binary()).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([word for word in distinct_words if word not in self._known])
        ids = pa.array(map(self._known.get, distinct_words), pa.binary()).take(
            words.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def __call__(self, texts: list[bytes]) -> list[tuple[int, bytes]]:
        """Return the token count and packed ids of each UTF-8 text, including the end token."""
        encoded = (
            self._word_by_word(texts)
            if self._goes_by_words
            else map(self._whole, texts)
        )
        return [(len(ids) // ID_TYPE.itemsize + 1, ids + self._end) for ids in encoded]


def tokenize(
    docs: DataFrame, vocabulary_path: str | Path | None = None, end_id: int = 1
) -> DataFrame:
    """Return ``doc_id``, ``doc_tokens`` and ``ids`` (terminated by ``end_id``) for each row.

    Ids are packed as little-endian unsigned 32-bit integers. A null or empty text yields only
    ``end_id``, and no text is truncated. The vocabulary is read on the driver and serialized
    with the tasks.
    """
    tokenizer_json = Path(vocabulary_path or default_vocabulary_path()).read_text(
        encoding="utf-8"
    )
    return map_text_batches(
        docs.select(F.col("doc_id").cast("bigint"), "text"),
        partial(_Encoder, tokenizer_json, end_id),
        "doc_tokens bigint, ids binary",
    )
