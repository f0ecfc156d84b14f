"""Tokenize text using a vocabulary file from the ``tokenizers`` library."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from userlake.llm.arrays import sizes_to_offsets

# A tokenizer is treated as whitespace-insensitive if per-word and whole-text encoding agree on all of these texts.
_PROBE_TEXTS = [
    " One  two,\tthree's\r\nfour 5 6 .\x0b\x0cend ",
    "of the New York",
    "e ́ ΟΔΟΣ Σ\n\n",
    "a",
    "",
]
_MAX_REMEMBERED_WORDS = 1_500_000
_MAX_CACHE_BYTES = 32 << 20
_TEXTS_PER_CALL = 256


def resolve_vocabulary_path(name: str) -> Path:
    """Return the path to a vocabulary file, resolving relative names against ``TOKENIZER_DIR``."""
    return (
        Path(name) if os.path.isabs(name) else Path(os.environ["TOKENIZER_DIR"], name)
    )


class TextEncoder:
    """Encodes texts to token ids without special tokens, padding or truncation.

    If the tokenizer is whitespace-insensitive, each distinct word is encoded once and cached.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._words = pa.array([], pa.large_utf8())
        self._word_ids = self._encode_each(self._words)
        probes = pa.array(_PROBE_TEXTS, pa.large_utf8())
        self.by_word = (
            self._encode_by_word(probes).to_pylist()
            == self._encode_each(probes).to_pylist()
        )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text. Null texts produce an empty list."""
        texts = pc.fill_null(texts.cast(pa.large_utf8()), "")
        return self._encode_by_word(texts) if self.by_word else self._encode_each(texts)

    def _encode_each(self, texts: pa.Array) -> pa.LargeListArray:
        ids, counts = [np.zeros(0, np.uint32)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            counts += map(len, encoded)
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(counts), np.concatenate(ids)
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.LargeListArray:
        # Frequent words tend to be cached early, so evict the newer half of the cache.
        while (
            len(self._words) > _MAX_REMEMBERED_WORDS
            or self._words.nbytes > _MAX_CACHE_BYTES
        ):
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        ids = self._word_ids.take(cache_indices).take(words.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached ``words`` and return each word's cache index. ``words`` must be distinct."""
        # This argument order builds the hash table from one batch's words rather than the whole cache.
        batch_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null()] = pc.indices_nonzero(
            batch_indices.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_each(new_words)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices
