"""Encode texts as token IDs using a `tokenizers` vocabulary."""

from __future__ import annotations

import re
from collections.abc import Sequence
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4

_WORD_CACHE_SIZE = 800_000
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([.,]?)")
_PROBE_TEXT = (
    f" It's  a\tprobe,\r\n\nof 12 ΣΟΦΟΣ (word) Ends. ́x \x0b\x0c字 {_LETTERS}. "
)


def pack_token_ids(ids: Sequence[int]) -> bytes:
    """Serialise token IDs as little-endian unsigned 32-bit integers."""
    return pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes full texts without special tokens or truncation.

    If the tokenizer discards whitespace, a text's IDs are the concatenation of its words' IDs, so
    each word is encoded once and cached. Words of Latin-1 letters also need no splitting and can be
    normalised per character, so they are passed directly to the tokenizer's model. Both fast paths
    are validated on a probe text first; on a mismatch, the encoder falls back to full-text encoding.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
        }
        self._endings = {suffix: self._text(suffix) for suffix in ("", ".", ",")}
        self._forget()
        self.goes_by_word = self._by_word(pa.array([_PROBE_TEXT])) == [
            self._text(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token IDs in `pack_token_ids` format. Null text produces no tokens."""
        texts = texts.fill_null("")
        return (
            self._by_word(texts)
            if self.goes_by_word
            else list(map(self._text, _decode_texts(texts)))
        )

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(x for x, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _text(self, text: str) -> bytes:
        return pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _word(self, word: str) -> bytes:
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return self._text(word)
        tokens = self._model.tokenize(match[1].translate(self._spelling))
        return pack_token_ids([token.id for token in tokens]) + self._endings[match[2]]

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        num_cached = len(self._words)
        word_lists = pc.ascii_split_whitespace(texts)
        # Dictionary-encode with cached words first so they keep their indices and new words are appended.
        dict_array = pa.concat_arrays(
            [self._words, word_lists.flatten()]
        ).dictionary_encode()
        self._words = dict_array.dictionary
        new_ids = pa.array(
            list(map(self._word, _decode_texts(self._words[num_cached:]))), pa.binary()
        )
        self._ids = pa.concat_arrays([self._ids, new_ids])
        ids_by_text = pa.ListArray.from_arrays(
            word_lists.offsets, self._ids.take(dict_array.indices[num_cached:])
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.cast(pa.binary()).to_pylist()
    ]
