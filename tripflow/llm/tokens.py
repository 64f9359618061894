"""Tokenize text inside Spark tasks using the ``tokenizers`` library."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tripflow.llm.arrays import to_list_array, lengths_to_offsets, unpack_list_array

BLOCK_BYTES = 8 << 20

_DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = "`"
_WHITESPACE_PROBE = " A  first\tline,\r\nthen\v12 34\f( more ) words. "


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Broadcast:
    """Broadcast a tokenizer's JSON definition. Defaults to the word BPE tokenizer in ``$TOKENIZER_DIR``."""
    with open(
        tokenizer_file
        or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE),
        encoding="utf-8",
    ) as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(
    tokenizer: Broadcast, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and offsets, with ``end_id`` appended to each text and no truncation or special tokens."""
    ids, offsets = _get_encoder(tokenizer.value).encode(texts)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class _Encoder:
    """Tokenizer wrapper that caches token ids per word when the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._ids([_WORD_SEPARATOR])[0]
        self._by_word = len(self._divider) == 1 and self._drops_white_space()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return self._ids(texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids, word_offsets = unpack_list_array(
            self._look_up(words.dictionary).take(words.indices)
        )
        return ids, word_offsets[word_lists.offsets.to_numpy()]

    def _drops_white_space(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        text_ids = self._ids([_WHITESPACE_PROBE])[0]
        word_ids = self._ids(_WHITESPACE_PROBE.split())[0]
        return np.array_equal(text_ids, word_ids) and all(
            content.split() == [content] for content in added_tokens
        )

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(
            [len(row) for row in ids]
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for the distinct ``words``, encoding and caching any that are not yet cached."""
        if self._words.nbytes + self._word_ids.nbytes > _CACHE_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        chunks = (
            misses.slice(start, _WORDS_PER_CALL).to_pylist()
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        word_ids = pa.concat_arrays([self._word_ids, *map(self._encode_words, chunks)])
        self._words, self._word_ids = pa.concat_arrays([self._words, misses]), word_ids
        return word_ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode all words in one call, which is twice as fast, or individually if any contains the separator."""
        ids, _ = self._ids([f" {_WORD_SEPARATOR} ".join([*words, ""])])
        separator_indices = np.flatnonzero(ids == self._divider)
        if len(separator_indices) != len(words):
            return to_list_array(*self._ids(words))
        return to_list_array(
            np.delete(ids, separator_indices),
            np.append(0, separator_indices - np.arange(len(words))),
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)
