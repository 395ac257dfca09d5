"""64-bit hashes of words, word n-grams and shingle sets, computed on the UTF-8 bytes of a batch of texts."""

from collections.abc import Sequence

import numpy as np

from fleetzones.llm.common.ragged import Ragged, concat_ranges, splitmix64

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a `bytes.translate` table that lowercases A-Z and maps each separator to a space."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


WHITE_SPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def hash_words(texts: Sequence[bytes], translation_table: bytes) -> Ragged:
    """Return the word hashes of each text, in order. Long words are hashed in full, without truncation."""
    data = np.frombuffer(
        b" ".join([b"", *texts, b" " * 8]).translate(translation_table), np.uint8
    )
    in_word = data != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = splitmix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_words = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, num_extra_blocks)
    offsets = 8 * concat_ranges(1, num_extra_blocks)
    blocks = (
        uint64_view[starts[word_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    np.add.at(
        hashes, word_idx, splitmix64(splitmix64(blocks) + offsets.astype(np.uint64))
    )

    text_bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Ragged(splitmix64(hashes), np.searchsorted(starts, text_bounds))


def hash_ngrams(words: Ragged, ngram_size: int) -> Ragged:
    """Return the rolling hash of every word n-gram in each text, indexed by the position of its first word."""
    sizes = np.maximum(words.sizes - (ngram_size - 1), 0)
    return Ragged.of_sizes(
        _rolling_hash(words.values, ngram_size)[
            concat_ranges(words.offsets[:-1], sizes)
        ],
        sizes,
    )


def build_shingle_sets(texts: Sequence[bytes], shingle_size: int) -> Ragged:
    """Return each text's sorted, distinct shingle hashes. A text under `shingle_size` words is a single shingle."""
    words = hash_words(texts, WHITE_SPACE_TRANSLATION)
    sizes = np.where(words.sizes > 0, np.maximum(words.sizes, shingle_size), 0)
    padded = Ragged.of_sizes(np.zeros(sizes.sum(), np.uint64), sizes)
    padded.values[concat_ranges(padded.offsets[:-1], words.sizes)] = words.values
    ngrams = hash_ngrams(padded, shingle_size)
    for shingles in ngrams:
        shingles.sort()
    is_first = np.ones(len(ngrams.values), bool)
    is_first[1:] = ngrams.values[1:] != ngrams.values[:-1]
    is_first[ngrams.offsets[:-1][ngrams.sizes > 0]] = True
    return ngrams.where(is_first)


def _rolling_hash(values: np.ndarray, window_size: int) -> np.ndarray:
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = values[:num_windows].copy()
    for offset in range(1, window_size):
        hashes *= _HASH_MULTIPLIER
        hashes += values[offset : offset + num_windows]
    return hashes
