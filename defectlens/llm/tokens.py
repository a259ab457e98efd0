"""Encode text with a Hugging Face ``tokenizers`` file, caching the result for each distinct word.

Word-level pre-tokenizers never produce tokens that cross word boundaries. Texts are therefore split
at those boundaries, and only chunks missing from the worker's cache are tokenized.
"""

import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from defectlens.llm.arrays import to_binary_array, flatten_bytes
from defectlens.llm.memo import MemoCache

_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# If chunking changes how this text is encoded, the encoder falls back to encoding whole texts.
_PROBE_TEXT = (
    " It's New York,  isn't it...\n\n of the  Café  1,234.5 e.g. a.b, x.\n(y) Σ, 中 文. "
    "One line\nand the next.\n\nA third \n\n\n'tis. "
)

# Bytes that cannot be the first byte of a UTF-8 whitespace character.
_IS_VISIBLE_BYTE = np.zeros(256, bool)
_IS_VISIBLE_BYTE[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Cached equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = MemoCache()
        self._tokenize_piece = self._tokenizer.model.tokenize
        self._spelling = [self._spelled(chr(code)) for code in range(256)]
        self._spelling[ord(" ")] = self._spelled(" a").removesuffix(self._spelled("a"))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        # Added tokens are split off first, so the whitespace before them must stay in one chunk.
        self._is_opener = _IS_VISIBLE_BYTE.copy()
        self._is_opener[[token.content.encode()[0] for token in added_tokens]] = False
        probe = " ".join([_PROBE_TEXT, *(token.content for token in added_tokens)])
        encoded_by_word, _ = self._encode_by_word(pa.array([probe]))
        self._by_word = encoded_by_word.tobytes() == self._encode_whole(probe)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat uint32 token ids, with ``end_id`` after each text, and the text offsets."""
        if self._by_word:
            data, byte_bounds = self._encode_by_word(texts)
        else:
            encoded = [self._encode_whole(text or "") for text in texts.to_pylist()]
            data, byte_bounds = flatten_bytes(pa.array(encoded, pa.large_binary()))
        ids = data.view(np.uint32)
        bounds = byte_bounds // 4
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = flatten_bytes(texts)
        split_offsets = _chunk_bounds(data, bounds, self._is_opener)
        chunks = to_binary_array(data, split_offsets).dictionary_encode()
        encoded = self._memo.get(chunks.dictionary, self._encode_chunks).take(
            chunks.indices
        )
        id_bytes, chunk_bounds = flatten_bytes(encoded)
        return id_bytes, chunk_bounds[np.searchsorted(split_offsets, bounds)]

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        texts = chunks.view(pa.large_string())
        plain_mask = pc.match_substring_regex(texts, _PLAIN_WORD)
        encoded = [
            self._encode_plain(text) if is_plain else self._encode_whole(text)
            for text, is_plain in zip(
                np.asarray(texts).tolist(), np.asarray(plain_mask).tolist()
            )
        ]
        return pa.array(encoded, pa.large_binary())

    def _encode_plain(self, word: str) -> bytes:
        """Encode a single pre-token by calling the model directly, which is three times as fast."""
        tokens = self._tokenize_piece(word.translate(self._spelling))
        return array("I", [token.id for token in tokens]).tobytes()

    def _encode_whole(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()

    def _spelled(self, text: str) -> str:
        """Return the text after normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        pieces = (
            [(text, None)]
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(text)
        )
        return "".join(piece for piece, _ in pieces)


class SharedEncoder:
    """A tokenizer that is broadcast to executors and loaded lazily, once per worker and job."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self._state = spark.sparkContext.broadcast({"definition": definition})

    def get(self) -> Encoder:
        state = self._state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]


def _chunk_bounds(
    data: np.ndarray, bounds: np.ndarray, is_word_start: np.ndarray
) -> np.ndarray:
    """Return the byte offsets at which the texts can be split into chunks.

    Splits occur before a space that precedes a word, on both sides of a newline that precedes a
    word, and before a comma or period that follows a lowercase ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = is_word_start[data[1:][spaces]]
    newlines = np.flatnonzero(data[:-1] == ord("\n"))
    newlines = newlines[is_word_start[data[1:][newlines]]]
    is_boundary[newlines] = is_boundary[newlines + 1] = True
    # Do not treat trailing whitespace as preceding the first word of the next text.
    is_boundary[bounds - 1] = False
    pre_punct = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_boundary[pre_punct + 1] = (data[pre_punct] >= ord("a")) & (
        data[pre_punct] <= ord("z")
    )
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)
