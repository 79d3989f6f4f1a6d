"""Batch tokenization with a per-task cache of token ids for each distinct word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from linekin.llm import words

# The word cache is reset when it exceeds this size.
_MAX_REMEMBERED_BYTES = 48_000_000
_WORDS_PER_CALL = 200
# A plain word consists of Latin letters, optionally followed by these punctuation characters.
_PUNCTUATION = ".,;:!?#$%&*"
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ɏ]+[{_PUNCTUATION}]*$"
_PROBE_TEXT = " One WORD,  it's\n\n42 \tÉtés?! "


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer drops whitespace, ignores case and splits letters from punctuation, a text's ids are the
    concatenated ids of its words and punctuation. These repeat so often that cache lookups are several times faster
    than encoding the text. A probe text checks this assumption; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()
        added_tokens = " ".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe = f"{_PROBE_TEXT}{added_tokens} {added_tokens.swapcase()}"
        self.by_word = self._encode_by_word(pa.array([probe]))[0].tolist() == self._ids(
            probe
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text within it."""
        if self.by_word:
            return self._encode_by_word(texts.cast(pa.string()))
        return words.from_list_array(
            pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        part_ids = self._remembered_ids(
            _split_trailing_punctuation(dict_encoded.dictionary)
        )
        ids = pa.ListArray.from_arrays(part_ids.offsets[::2], part_ids.values).take(
            dict_encoded.indices
        )
        return np.asarray(ids.values), np.asarray(ids.offsets)[
            word_lists.offsets
        ].astype(np.int64)

    def _remembered_ids(self, parts: pa.Array) -> pa.Array:
        if self.known_parts.nbytes + self.known_ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        # Put cached parts first so they keep their dictionary indices and new parts are appended after them.
        dict_encoded = (
            pa.chunked_array([self.known_parts, parts]).dictionary_encode().chunks[-1]
        )
        uncached = dict_encoded.dictionary[len(self.known_parts) :]
        new_ids = [
            self._ids_of_each(uncached[i : i + _WORDS_PER_CALL])
            for i in range(0, len(uncached), _WORDS_PER_CALL)
        ]
        self.known_parts, self.known_ids = dict_encoded.dictionary, pa.concat_arrays(
            [self.known_ids, *new_ids]
        )
        return self.known_ids.take(dict_encoded.indices)

    def _forget(self) -> None:
        self.known_parts, self.known_ids = pa.array([""]), pa.array(
            [[]], pa.list_(pa.uint32())
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_each(self, parts: pa.Array) -> pa.Array:
        encoded = self.tokenizer.encode(
            " ".join(parts.to_numpy(zero_copy_only=False)), add_special_tokens=False
        )
        char_offsets = words.sizes_to_bounds(np.asarray(pc.utf8_length(parts)) + 1)
        token_offsets = np.searchsorted(
            [start for start, _ in encoded.offsets], char_offsets
        )
        return words.to_list_array(np.array(encoded.ids, np.uint32), token_offsets)


def _split_trailing_punctuation(distinct_words: pa.Array) -> pa.Array:
    """Split each word in two: (lowercased letters, trailing punctuation) for plain words, otherwise (word, "")."""
    is_plain = pc.match_substring_regex(distinct_words, _PLAIN_WORD_PATTERN)
    prefixes = pc.if_else(
        is_plain,
        pc.ascii_lower(pc.ascii_rtrim(distinct_words, _PUNCTUATION)),
        distinct_words,
    )
    normalized = pc.if_else(is_plain, pc.ascii_lower(distinct_words), distinct_words)
    offsets = np.repeat(
        words.sizes_to_bounds(np.asarray(pc.binary_length(normalized))), 2
    )[:-1].astype(np.int32)
    offsets[1::2] += np.asarray(pc.binary_length(prefixes))
    return pa.StringArray.from_buffers(
        2 * len(distinct_words), pa.py_buffer(offsets), normalized.buffers()[2]
    )
