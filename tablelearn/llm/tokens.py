"""Text tokenisation using a tokenizer file from the ``tokenizers`` library."""

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, pre_tokenizers

from tablelearn.llm.rows import text_of, iter_text_slices

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A task clears its cache of tokenised words once the cache exceeds this size.
_CACHE_BYTES = 48 << 20

# A byte-level tokenizer maps printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

# Latin or Cyrillic letters after an optional space, which a byte-level pre-tokenizer never splits.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+")

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    The contents are shipped with the job, so executors do not need access to the file.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder of the default"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def token_count(text_column: str = "text", tokenizer_file: str | None = None) -> Column:
    """Return each text's training token count, including the end-of-text token.

    A null or empty text therefore counts as one token.
    """
    tokenizer_json = read_tokenizer(tokenizer_file)

    @arrow_udf("BIGINT")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordCachingEncoder(tokenizer_json)
        for texts in batches:
            for text_slice in iter_text_slices(texts):
                yield pa.array(np.diff(encoder.encode(text_slice)[1]) + 1)

    return count_tokens(text_of(text_column))


class WordCachingEncoder:
    """Encoder that caches token ids per word and produces the same ids as the wrapped tokenizer.

    A byte-level tokenizer never merges the end of a word with the whitespace, comma or full stop
    after it, so a text can be split there without changing its ids, and a plain word can go
    directly to the BPE merge step. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._cuts_words = _preserves_word_boundaries(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the ``len(texts) + 1`` offsets of the texts."""
        words, word_offsets = self._words(texts.cast(pa.large_string()))
        encoded = words.dictionary_encode()
        id_bytes, byte_offsets = _get_bytes_and_offsets(
            self._ids_of(encoded.dictionary).take(encoded.indices)
        )
        return id_bytes.view(np.uint32), byte_offsets[word_offsets] // 4

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words (zero-copy) and return the words and each text's word offset."""
        data, offsets = _get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            current = data[2:]
            prev = data[1:-1]
            prev2 = data[:-2]
            after_space = (prev <= 0x20) | (
                (prev >= 0x80) & _is_in(prev2, _WIDE_SPACE_BYTES)
            )
            after_letter = (prev >= ord("a")) & (prev <= ord("z"))
            is_boundary[2:-1] = _is_in(current, b" \n") & ~after_space
            is_boundary[2:-1] |= _is_in(current, b",.") & after_letter
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
        return words, np.searchsorted(boundaries, offsets)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._forget()
        # Arrow builds its hash table from the second argument, so pass the smaller array there.
        word_indices = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._known) + np.arange(is_new.sum())
        new_words = words.filter(is_new)
        new_ids = pa.array(
            map(self._tokenise, np.asarray(new_words)), pa.large_binary()
        )
        self._known = pa.concat_arrays([self._known, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(cache_indices)

    def _tokenise(self, word: str) -> bytes:
        if self._cuts_words and _PLAIN_WORD.fullmatch(word):
            byte_level_word, _ = codecs.charmap_decode(
                word.encode(), "strict", _BYTE_ALPHABET
            )
            ids = [token.id for token in self._merge(byte_level_word)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(token.rstrip or token.content.isalpha() for token in added_tokens)
        and not any(re.search(r"[\s,.]", token.content) for token in added_tokens)
    )


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and zero-based offsets of a ``large_string`` or ``large_binary`` array."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _is_in(data: np.ndarray, values) -> np.ndarray:
    return np.logical_or.reduce([data == value for value in values])
