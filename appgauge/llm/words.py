"""Text normalisation and vectorised word tokenisation and hashing."""

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex

from appgauge.llm.arrays import counts_to_offsets, expand_runs, mix64

# A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_NON_ASCII_PUNCTUATION = regex.compile(r"[^\x00-\x7F\p{L}\p{M}\p{N}]")
# Characters from scripts that are written without spaces between words.
_UNSPACED_SCRIPTS = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
# Those characters all have a UTF-8 lead byte of 0xE0 or above, so text with only lower bytes can skip the regex.
_SHORT_UTF8_BYTES = bytes(range(0xE0))
# Fibonacci hashing constant (2^64 / golden ratio): an odd multiplier with well-distributed multiples.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def normalise_text(text: bytes) -> bytes:
    """Apply NFKC normalisation and case folding, and replace all but letters, marks and digits with spaces.

    In scripts written without spaces, each character becomes a separate word.
    """
    if not text.isascii():
        casefolded = unicodedata.normalize(
            "NFKC", text.decode(errors="replace")
        ).casefold()
        text = _NON_ASCII_PUNCTUATION.sub(" ", casefolded).encode()
        if text.translate(None, _SHORT_UTF8_BYTES):
            text = _UNSPACED_SCRIPTS.sub(r" \g<0> ", text.decode()).encode()
    return text.translate(_NORMALISATION_TABLE)


class Words:
    """A batch of texts tokenised on whitespace.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` has `counts[t]` words, starting at word index `bounds[t]`.
    """

    def __init__(self, texts: Sequence[bytes]):
        # Trailing padding lets `hashes` read eight bytes from any position in a word.
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(_WHITESPACE_TABLE)
        self._inside = np.frombuffer(self.data, np.uint8) != ord(" ")
        word_boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(
            self.starts,
            counts_to_offsets(np.array([len(text) + 1 for text in texts], np.int64)),
        )
        self.counts = np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        multiplier = _HASH_MULTIPLIER * (2 * seed + 1) % 2**64

        def hash_blocks(starts, remaining):
            remaining = remaining.view(np.uint64)
            return mix64(
                (uint64_view[starts] << 64 - 8 * np.minimum(remaining, 8))
                + remaining * multiplier
            )

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        word_idx, block_idx = expand_runs((lengths[long_words] - 1) >> 3)
        word_idx = long_words[word_idx]
        byte_offsets = 8 * block_idx + 8
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
            ),
        )
        return hashes

    def numbered(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded array."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self._inside]
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()


def pattern_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the n-gram or skip-gram defined by the ascending `offsets` at every position where it fits."""
    combined = np.zeros(max(len(hashes) - offsets[-1], 0), np.uint64)
    for offset in offsets:
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + len(combined)]
    return combined
