"""Tokenization with the ``tokenizers`` library, cached so each distinct word is encoded once."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from panelspark.llm.arrays import list_parts, lengths_to_offsets, concat_ranges
from panelspark.llm.texts import TextBatch, runs

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_IDS = 16_000_000
_TOKENIZER_BATCH_BYTES = 1 << 16
# Words of Latin-1 letters are normalized per character and never split, so only the model must run.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
# Covers all of those letters and every kind of word boundary used in pre-tokenization.
_PROBE_TEXT = f" It's a,b.  C\td\n\ne\r\nf\x0bcafé\x0c 7 8,9 e.g., end...) it.'s \u0301a {_LETTERS} "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts to the same ids as the library does for full texts, without special tokens.

    If the tokenizer drops whitespace and never merges across it, a text can be encoded word by
    word. The ids of each word are then kept in a bounded cache, which is several times faster. All
    other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._prepared = {ord(letter): self._prepare(letter) for letter in _LETTERS}
        self._forget()
        probe = TextBatch.of(pa.array([_PROBE_TEXT]))
        self.by_word = np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        return self._encode_words(texts) if self.by_word else self._encode_whole(texts)

    def _prepare(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to ``text``."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        parts = (
            [(text, None)]
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(text)
        )
        return "".join(part for part, _ in parts)

    def _encode_whole(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        list_type, id_arrays = pa.list_(pa.uint32()), []
        for _, batch in texts.slices(_TOKENIZER_BATCH_BYTES):
            raw_texts = batch.to_arrow().to_numpy(zero_copy_only=False)
            strings = [raw_text.decode(errors="replace") for raw_text in raw_texts]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], list_type)
            )
        ids, offsets = list_parts(pa.chunked_array(id_arrays, list_type))
        return ids.to_numpy(), offsets

    def _encode_plain(self, words: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words.to_arrow().view(pa.string()).to_numpy(zero_copy_only=False):
            ids += [token.id for token in tokenize(word.translate(self._prepared))]
            offsets.append(len(ids))
        return np.array(ids, np.uint32), np.array(offsets)

    def _encode_words(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > _MAX_CACHED_WORDS or len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        words, text_offsets = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        # Build the hash table on this batch's distinct words, as the cache is much larger.
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        uncached_words = dict_encoded.dictionary.take(misses).view(pa.string())
        is_alpha = np.asarray(
            pc.match_substring_regex(uncached_words, f"^[{_LETTERS}]+$")
        )
        for indices, encode in (
            (misses[is_alpha], self._encode_plain),
            (misses[~is_alpha], self._encode_whole),
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            self._remember(dict_encoded.dictionary.take(indices), encode)

        word_indices = cache_indices[dict_encoded.indices.to_numpy()]
        lengths = np.diff(self._offsets)[word_indices]
        return (
            self._ids[concat_ranges(self._offsets[word_indices], lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )

    def _remember(self, words: pa.Array, encode: Callable) -> None:
        ids, offsets = encode(TextBatch.of(words))
        self._words = pa.concat_arrays([self._words, words])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids])

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)


def _pretokenize(texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, and between a lowercase letter and a following period or comma."""
    data = texts.data
    non_whitespace = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    after_lowercase = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    split_points = (
        np.flatnonzero(
            after_lowercase & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        )
        + 1
    )
    starts, ends = runs(non_whitespace, np.concatenate([texts.offsets, split_points]))
    words = TextBatch(
        np.compress(non_whitespace, data), lengths_to_offsets(ends - starts)
    )
    return words.to_arrow(), np.searchsorted(starts, texts.offsets)
