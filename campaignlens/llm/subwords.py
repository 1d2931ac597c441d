"""Encode the words of a batch of texts piece by piece, each distinct piece once.

The tokenizer definition used here drops white space, lower-cases, and cuts a
word into pieces that are encoded on their own.  The ids of a text are thus
those of its words in order, and those of a word the ids of its pieces.  Texts
repeat their words, so a batch is reduced to distinct words, these to distinct
pieces, and only pieces that are not remembered from earlier batches are
encoded.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from campaignlens.llm.texts import join_words, split_words

# White space that no word contains stands for the tokenizer's special tokens.
MARKS = "\t\v\f\r"
# Pieces: English contractions, runs of letters, single digits, runs of other signs.
PIECES = regex.compile(r"[\n\t\v\f\r]|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def split_pieces(words: pa.Array, special: list[str]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Pieces of each word: ``(offsets, codes, distinct pieces)``.

    The ``special`` tokens are matched exactly, before lower-casing, and
    appear as the white-space characters of ``MARKS``.
    """
    if len(special) > len(MARKS):
        raise ValueError(f"at most {len(MARKS)} special tokens are supported")
    every = pa.ListArray.from_arrays([0, len(words)], words)
    text = pc.binary_join(every, "\n")[0].as_py() + "\n" * (len(words) > 0)
    for token, mark in zip(special, MARKS):
        text = text.replace(token, mark)
    text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
    pieces = pa.array(PIECES.findall(text), pa.string()).dictionary_encode()
    codes, distinct = pieces.indices.to_numpy(), pieces.dictionary
    ends = np.flatnonzero(codes == pc.index(distinct, "\n").as_py())
    offsets = np.concatenate([[0], ends - np.arange(len(ends))]).astype(np.int64)
    return offsets, np.delete(codes, ends), distinct


class PieceMemory:
    """Encoded forms of pieces; ``max_kept`` of them are kept between batches.

    ``encode`` maps an array of distinct pieces to arrays of encoded bytes.
    """

    def __init__(self, encode: Callable[[pa.Array], list[pa.Array]], max_kept: int = 400_000):
        self.encode, self.max_kept = encode, max_kept
        self.pieces = pa.array([], pa.string())
        self.encoded = encode(self.pieces)

    def __call__(self, pieces: pa.Array) -> list[pa.Array]:
        at = pc.index_in(pieces, value_set=self.pieces)
        missing = at.is_null().to_numpy(zero_copy_only=False)
        new = pieces.filter(pa.array(missing))
        added = self.encode(new)
        index = pc.fill_null(at, 0).to_numpy().astype(np.int64)
        index[missing] = len(self.pieces) + np.arange(len(new))
        both = [pa.concat_arrays([old, more]) for old, more in zip(self.encoded, added)]
        if len(self.pieces) + len(new) <= self.max_kept:
            self.pieces, self.encoded = pa.concat_arrays([self.pieces, new]), both
        return [b.take(pa.array(index)) for b in both]


class TextEncoder:
    """Ids of whole texts, by way of their distinct words and pieces."""

    def __init__(self, encode: Callable[[pa.Array], list[pa.Array]], special: list[str]):
        self.memory, self.special = PieceMemory(encode), special

    def __call__(self, texts: pa.Array,
                 separators: tuple[bytes, ...] = (b"",)) -> tuple[np.ndarray, list[pa.Array]]:
        """Number of ids of each text, and what the encoder returns, joined by text.

        The first array of the encoder holds ids as little-endian unsigned
        32-bit integers; ``separators`` names what to put between the parts.
        """
        offsets, codes, words = split_words(texts)
        inner, pieces, distinct = split_pieces(words, self.special)
        encoded = self.memory(distinct)
        by_word = [join_words(inner, pieces, e, s) for e, s in zip(encoded, separators)]
        size = pc.binary_length(by_word[0]).to_numpy() // 4
        if len(codes) and not size.all():  # words of other white space have no ids
            some = size[codes] > 0
            offsets, codes = np.concatenate([[0], np.cumsum(some)])[offsets], codes[some]
        total = np.concatenate([[0], np.cumsum(size[codes], dtype=np.int64)])
        return (total[offsets[1:]] - total[offsets[:-1]],
                [join_words(offsets, codes, w, s) for w, s in zip(by_word, separators)])
