"""Encode text columns as token IDs, using a tokenizer file from the ``tokenizers`` library."""

import os
import re
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from loanloom.llm.arrays import counts_to_offsets, ranges, to_utf8_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Larger batches contain a higher share of duplicate words, which only need to be encoded once.
ENCODING_BYTES = 16 << 20
WORDS_PER_RUN = 64
# Sized so that the index arrays fit in the CPU cache.
WORDS_PER_GATHER = 1 << 14


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Defaults to the byte-level BPE in ``TOKENIZER_DIR``."""
    tokenizer_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(tokenizer_file.read_text(encoding="utf-8"))


class CachingEncoder:
    """Produces the same IDs as the tokenizer, without adding special tokens, but encodes each distinct word once."""

    def __init__(self, definition: str, specials_as_text: bool):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = specials_as_text
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self._words_are_independent = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self.tokenizer.normalizer is None
            and None
            not in map(self.tokenizer.token_to_id, pre_tokenizers.ByteLevel.alphabet())
            and all(
                re.fullmatch("[!-~]+", token.content)
                and not (token.lstrip or token.rstrip)
                for token in added_tokens
            )
        )
        # A byte-level token has one character per byte.
        self._byte_lengths = np.zeros(self.vocabulary_size, np.int64)
        for token, token_id in self.tokenizer.get_vocab().items():
            self._byte_lengths[token_id] = len(token)

    @property
    def vocabulary_size(self) -> int:
        """The vocabulary size, which is also the first unused token ID."""
        return self.tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts, and each text's offset. Null text is treated as empty."""
        ids, starts, counts, word_offsets = self._encode_words(texts)
        chunks = (
            slice(start, start + WORDS_PER_GATHER)
            for start in range(0, len(starts) + 1, WORDS_PER_GATHER)
        )
        gathered = [ids[ranges(starts[chunk], counts[chunk])] for chunk in chunks]
        return np.concatenate(gathered), counts_to_offsets(counts)[word_offsets]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        _, _, counts, word_offsets = self._encode_words(texts)
        return np.diff(counts_to_offsets(counts)[word_offsets])

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text."""
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the distinct words' token IDs, each word's start and count in them, and each text's word offset."""
        data, offsets = to_utf8_buffer(texts)
        is_boundary = self._word_bounds(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(_split_at_offsets(data, boundaries))
        ids, token_offsets = self._encode_each(words.dictionary)
        indices = words.indices.to_numpy()
        return (
            ids,
            token_offsets[indices],
            np.diff(token_offsets)[indices],
            np.searchsorted(boundaries, offsets),
        )

    def _encode_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated runs to amortize tokenizer call overhead, then split the IDs by byte length."""
        data, offsets = to_utf8_buffer(words)
        is_run_start = ~self._word_bounds(data)[offsets]
        is_run_start[::WORDS_PER_RUN] = True
        ids, token_counts = [np.zeros(0, np.int32)], []
        for runs in batched(
            _split_at_offsets(data, offsets[is_run_start]).to_pylist(), 32
        ):
            encodings = self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.int32,
                )
            )
            token_counts += map(len, encodings)
        ids = np.concatenate(ids)
        if self._words_are_independent:
            return ids, np.searchsorted(
                counts_to_offsets(self._byte_lengths[ids]), offsets
            )
        return ids, counts_to_offsets(token_counts)

    def _word_bounds(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of boundaries no byte-level token can span: a visible character followed by a space or newline.

        Only visible ASCII and two-byte characters from U+00C0 onward are recognised as visible.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._words_are_independent:
            is_visible = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F) | (data[:-2] >= 0xC3)
            is_boundary[2:-1] = is_visible & (
                (data[2:] == ord(" ")) | (data[2:] == ord("\n"))
            )
        return is_boundary


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


@lru_cache(maxsize=2)
def load_encoder(definition: str, specials_as_text: bool = False) -> CachingEncoder:
    """Return an encoder, cached per process. With ``specials_as_text``, special tokens are encoded as plain text."""
    # Each Spark task has only one core, so disable the tokenizer's multithreading.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition, specials_as_text)
