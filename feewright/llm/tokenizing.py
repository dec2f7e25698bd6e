"""Batch-encode texts to little-endian uint32 token ids using a `tokenizers` JSON definition."""

import functools
import json
import os
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 340_000
_WORDS_PER_CALL = 500
# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A plain byte-level tokenizer starts a new token at any space that precedes a word, so each distinct word is
    encoded only once. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_before_words(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added_lead_bytes = [
            token.content.encode()[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._starts_word = ~np.isin(
            np.arange(256), _WHITESPACE_LEAD_BYTES + added_lead_bytes
        )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids for each UTF-8 text."""
        if not self._by_word or not any(texts):
            return [np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in self._ids(texts)]
        data = b"".join(texts)
        byte_values = np.frombuffer(data, np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.concatenate(
            [
                (byte_values[:-1] == ord(" "))
                & self._starts_word.take(byte_values[1:]),
                [False, False],
            ]
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        ids = pa.array(
            self._word_ids(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        ids_by_text = pa.LargeListArray.from_arrays(
            np.searchsorted(offsets, text_offsets), ids.take(words.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        cached_ids = list(map(self._known.get, words))
        inner, leading = [], []
        for word in [word for word, cached in zip(words, cached_ids) if cached is None]:
            (
                inner
                if word[0] == ord(" ") and word[1:] and self._starts_word[word[1]]
                else leading
            ).append(word)
        encoded = dict(zip(inner, self._encode_in_rows(inner)))
        encoded |= {
            word: np.array(ids, TOKEN_ID_DTYPE).tobytes()
            for word, ids in zip(leading, self._ids(leading))
        }
        cacheable = ((word, ids) for word, ids in encoded.items() if len(word) <= 32)
        self._known.update(islice(cacheable, _WORD_CACHE_SIZE - len(self._known)))
        return [cached or encoded[word] for word, cached in zip(words, cached_ids)]

    def _encode_in_rows(self, words: list[bytes]) -> list[bytes]:
        """Encode words in concatenated chunks, then split the ids back into words using token byte lengths."""
        chunks = [
            b"".join(words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids = np.fromiter(chain.from_iterable(self._ids(chunks)), TOKEN_ID_DTYPE)
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]),
            np.cumsum([0, *map(len, words)]),
            side="right",
        )
        data = ids.tobytes()
        return [
            data[start:end]
            for start, end in pairwise((offsets * TOKEN_ID_DTYPE.itemsize).tolist())
        ]

    def _ids(self, texts: list[bytes]) -> list[list[int]]:
        encoded = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return [encoding.ids for encoding in encoded]


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return one cached encoder per Python worker so that its tasks share the word cache."""
    return Encoder(definition)


def _splits_before_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition.get("normalizer"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )
