"""Encode texts with a Hugging Face tokenizer definition, tokenizing each distinct word only once."""

import os
import string
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from floodmark.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    concat_binary_groups,
    split_words,
    to_string_list,
)
from floodmark.llm.lexicon import TOKEN_ID_DTYPE, WordEncodingCache

_WORDS_PER_CALL = 256
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PROBE_TEXT = " One word,or\tit's.\n\n Two...\x0b\x0c\r3.5 "


class TextEncoder:
    """Encode texts as packed token IDs, without special tokens. Null texts are treated as empty.

    Word-level encoding is valid only for tokenizers that use an end-of-word suffix, discard
    whitespace and split letters from punctuation. Other tokenizers fall back to full-text encoding.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer, self._lexicon = Tokenizer.from_str(
            definition
        ), WordEncodingCache(self._encode_words)
        vocab = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._by_word = bool(suffix) and self._word_by_word(
            pa.array([_PROBE_TEXT])
        ) == self._one_by_one([_PROBE_TEXT])

    def __call__(self, texts: pa.Array) -> pa.Array:
        return (
            self._word_by_word(texts)
            if self._by_word
            else self._one_by_one(to_string_list(texts))
        )

    def _one_by_one(self, texts: list[str]) -> pa.Array:
        batches = (
            texts[i : i + _WORDS_PER_CALL]
            for i in range(0, len(texts), _WORDS_PER_CALL)
        )
        encodings = (
            enc
            for batch in batches
            for enc in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        )
        return pa.array(
            [struct.pack(f"<{len(enc)}I", *enc.ids) for enc in encodings], pa.binary()
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        """Encode via the word cache, splitting off periods and commas after letters to reduce word cardinality."""
        data, offsets = to_byte_buffer(texts)
        split_points = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        split_points = split_points[_IS_LETTER[data[split_points - 1]]]
        spaced = to_binary_array(
            np.insert(data, split_points, ord(" ")),
            offsets + np.searchsorted(split_points, offsets),
        )
        words, word_counts = split_words(spaced.view(pa.string()))
        return concat_binary_groups(self._lexicon.ids_of(words), word_counts)

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        texts = np.array(b" ".join(words).decode(errors="replace").split(" "), object)
        is_alpha = np.fromiter(map(str.isalpha, texts), bool, len(texts))
        alpha_words = texts[is_alpha].tolist()
        chunks = [
            self._in_one_call(alpha_words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(alpha_words), _WORDS_PER_CALL)
        ]
        encoded = pa.concat_arrays(
            [self._one_by_one(texts[~is_alpha].tolist()), *chunks]
        )
        return encoded.take(pc.inverse_permutation(np.argsort(is_alpha, kind="stable")))

    def _in_one_call(self, words: list[str]) -> pa.Array:
        """Encode alphabetic words as one string and split the token IDs at end-of-word tokens.

        Most such words yield exactly one end-of-word token. If the counts differ, encode each word separately.
        """
        token_ids = np.frombuffer(
            self._one_by_one([" ".join(words)])[0].as_py(), TOKEN_ID_DTYPE
        )
        ends = np.flatnonzero(self._ends_word[token_ids]) + 1
        return (
            to_binary_array(token_ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._one_by_one(words)
        )
