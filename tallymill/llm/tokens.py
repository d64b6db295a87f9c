"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import struct
from collections.abc import Callable
from functools import partial
from unicodedata import is_normalized

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4

# Maps an array of texts to an array of their token ids, packed as little-endian 32-bit integers.
Encoder = Callable[[pa.Array], pa.Array]

_PROBE_TEXTS = [
    "The cat's THRICE-told tale,\tas  zyxt told.\nÉtude no. 12, again.,",
    " Two  words ",
]


def build_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder from the contents of a tokenizer's JSON file. No special tokens are added.

    Vocabularies with an end-of-word suffix encode words independently. In that case each distinct word in an array is
    encoded only once, which is several times faster.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_encode(tokenizer, text.as_py()) for text in texts], pa.binary()
        )

    end_of_word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if end_of_word_suffix and None not in (
        tokenizer.normalizer,
        tokenizer.pre_tokenizer,
    ):
        encode_by_word = partial(_encode_by_word, encode_words=_WordEncoder(tokenizer))
        if encode_by_word(pa.array(_PROBE_TEXTS)) == encode_texts(
            pa.array(_PROBE_TEXTS)
        ):
            return encode_by_word
    return encode_texts


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _encode_by_word(texts: pa.Array, encode_words: Encoder) -> pa.Array:
    words = pc.ascii_split_whitespace(texts)
    offsets = words.offsets
    words = words.flatten().dictionary_encode()
    ids = encode_words(words.dictionary).take(words.indices)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")


class _CharNormalizationMap(dict):
    """Lazy translation table that maps letters to their normalized form and potential word separators to a space."""

    def __init__(self, tokenizer: Tokenizer):
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code_point: int) -> str:
        (piece, _), *extra_pieces = self._split(self._normalize(f"a{chr(code_point)}a"))
        return self.setdefault(
            code_point,
            " " if extra_pieces or not chr(code_point).isalpha() else piece[1:-1],
        )


class _WordEncoder:
    """Deduplicates words further by lowercasing and splitting off punctuation. Alphabetic parts go directly to the model."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._spellings = _CharNormalizationMap(tokenizer)

    def __call__(self, words: pa.Array) -> pa.Array:
        is_ascii_word = pc.ascii_is_alpha(pc.ascii_rtrim(words, ".,"))
        lowercased = pc.if_else(is_ascii_word, pc.ascii_lower(words), words)
        separated = pc.replace_substring_regex(lowercased, "([a-z])([.,])", r"\1 \2")
        return _encode_by_word(
            separated,
            lambda parts: pa.array(
                map(self._encode_part, parts.to_pylist()), pa.binary()
            ),
        )

    def _encode_part(self, part: str) -> bytes:
        normalized = part
        if not (part.isascii() and part.isalpha() and part.islower()):
            normalized = part.translate(self._spellings)
            if " " in normalized or not is_normalized("NFC", part):
                return _encode(self._tokenizer, part)
        return pack_ids([token.id for token in self._tokenize(normalized)])
