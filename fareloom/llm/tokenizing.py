"""Executor-side text tokenization."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fareloom.llm.arrays import (
    Words,
    to_binary_array,
    flatten_bytes,
    is_not_space,
    lengths_to_offsets,
)
from fareloom.llm.runtime import kept_by_worker

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "word_bpe_49k.json"
WORKING_BYTES = 128 * 2**20

# Bytes of array memory needed to encode one byte of text.
_BYTES_PER_TEXT_BYTE = 13
_WORDS_PER_CALL = 4096
_SPACING_PROBE = " It's one,  two\tthree\n\n4 5 .\x0b\x0c\r"


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` file to the executors. Defaults to the word vocabulary in ``TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
        encoding="utf-8",
    ) as file:
        return spark.sparkContext.broadcast(file.read())


class Encoder:
    """Encodes text to the same ids as the underlying tokenizer, without adding special tokens.

    If the tokenizer ignores whitespace, texts can be encoded word by word, so each distinct word is encoded once
    and cached. Otherwise, texts are encoded whole. Half of ``working_bytes`` is reserved for the word cache, and
    the other half covers encoding ``slice_bytes`` of text at a time. The budget affects speed, not the output.
    """

    def __init__(
        self, tokenizer_json: str, special_as_text: bool, working_bytes: int
    ) -> None:
        self._remembered_bytes = working_bytes // 2
        self.slice_bytes = working_bytes // 2 // _BYTES_PER_TEXT_BYTE
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._by_words = self._text_ids(_SPACING_PROBE) == b"".join(
            map(self._text_ids, _SPACING_PROBE.split())
        )
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the text offsets."""
        if self._by_words:
            data, offsets = flatten_bytes(texts)
            words = Words.of(data, offsets, is_not_space(data))
            encoded, word_offsets = flatten_bytes(
                self._word_ids(words.vocabulary).take(words.codes)
            )
            offsets = word_offsets[words.text_offsets]
        else:
            encoded, offsets = flatten_bytes(
                pa.array([self._text_ids(text or "") for text in texts.to_pylist()])
            )
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        return np.insert(
            encoded.view(TOKEN_ID_DTYPE), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _text_ids(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        ).tobytes()

    def _word_ids(self, vocabulary: pa.Array) -> pa.Array:
        if self._known.nbytes > self._remembered_bytes:
            # Evict the newer half of the cache, since frequent words tend to be cached early.
            batches = self._known.to_batches()
            self._known = pa.Table.from_batches(
                batches[: len(batches) // 2], self._known.schema
            )
        hits = self._known.filter(pc.is_in(self._known["word"], vocabulary))
        misses = vocabulary.filter(pc.invert(pc.is_in(vocabulary, hits["word"])))
        new_entries = [
            self._learn(misses[i : i + _WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self._known = pa.concat_tables([self._known, *new_entries])
        lookup_table = pa.concat_tables([hits, *new_entries])
        return (
            lookup_table["ids"]
            .take(pc.index_in(vocabulary, lookup_table["word"]))
            .combine_chunks()
        )

    def _learn(self, words: pa.Array) -> pa.Table:
        word_strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_strings, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.table(
            {
                "word": words,
                "ids": to_binary_array(
                    np.array(encoding.ids, TOKEN_ID_DTYPE), lengths_to_offsets(counts)
                ),
            }
        )


def get_encoder(
    tokenizer_json: str,
    special_as_text: bool = False,
    working_bytes: int = WORKING_BYTES,
) -> Encoder:
    """Return this worker's encoder, cached across tasks.

    With ``special_as_text``, special token strings in the input are encoded as ordinary text.
    """
    return kept_by_worker(Encoder, tokenizer_json, special_as_text, working_bytes)
