"""Encode batches of texts as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from firmweave.llm.batches import to_list_array, row_sums
from firmweave.llm.words import EncodedWords, extract_raw_words

# Maximum number of words in an encoder's cache. Common words appear early, so entries are never evicted.
REMEMBERED_WORDS = 400_000
_WORDS_PER_CALL = 256
_IDS = pa.list_(pa.uint32())
# Delimits the words in one tokenizer call, so that the resulting ids can be split by word.
_SEPARATOR = "^"
# Latin-1 letters, which are unchanged by Unicode composition and lowercased consistently across libraries.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PUNCTUATION = ".,;:!?"


class TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids, texts.to_pylist()), _IDS)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class WordEncoder(TextEncoder):
    """Encodes each distinct word once. Matches `TextEncoder` if the tokenizer splits on whitespace and drops it."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._divider = self._ids(_SEPARATOR)
        if (
            len(self._divider) != 1
            or self._ids(f" {_SEPARATOR} \t{_SEPARATOR}\n") != 2 * self._divider
        ):
            raise ValueError(
                "this tokenizer encodes white space, so its texts can't be encoded word by word"
            )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _IDS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = extract_raw_words(texts.cast(pa.string()))
        return _gather_ids_per_text(words, self._encode_distinct(words.spellings))

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_new = cache_indices < 0
        new_words = words.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        ids_by_word = pa.concat_arrays([self._word_ids, self._encode_new(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])[:REMEMBERED_WORDS]
        self._word_ids = ids_by_word[:REMEMBERED_WORDS]
        return ids_by_word.take(cache_indices)

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        return _encode_in_batches(self._encode_divided, words)

    def _encode_divided(self, words: tuple[str, ...]) -> pa.ListArray:
        ids = np.array(self._ids(f" {_SEPARATOR} ".join(chain(words, [""]))), np.uint32)
        is_separator = ids == self._divider[0]
        if is_separator.sum() != len(words):
            return super().encode(pa.array(words))
        return to_list_array(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )


class UncasedWordEncoder(WordEncoder):
    """Encoder for byte-level BPE that lowercases, splits letters from punctuation and uses an end-of-word suffix.

    "Word", "word" and "word," then share their leading ids, and a run of lowercase letters can be passed
    directly to the tokenizer's model. All other words go through the full tokenizer pipeline.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._bare = Tokenizer(self._tokenizer.model)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        suffix = getattr(self._bare.model, "end_of_word_suffix", None)
        vocabulary = self._bare.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        probe_texts = pa.array([f"ÉCOLE Straße{mark} año" for mark in _PUNCTUATION])
        if not suffix or self.encode(probe_texts) != TextEncoder.encode(
            self, probe_texts
        ):
            raise ValueError(
                "this tokenizer doesn't lower-case words, part them from punctuation and mark their ends"
            )

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        is_simple_word = pc.match_substring_regex(
            words, f"^{_LETTERS}[{_PUNCTUATION}]?$"
        )
        lowercased = pc.utf8_lower(words)
        has_punctuation = pc.not_equal(pc.ascii_rtrim(words, _PUNCTUATION), words)
        normalized = pc.if_else(
            has_punctuation, pc.utf8_replace_slice(lowercased, -1, -1, " "), lowercased
        )
        pre_tokens = extract_raw_words(pc.if_else(is_simple_word, normalized, words))
        return _gather_ids_per_text(
            pre_tokens, super()._encode_distinct(pre_tokens.spellings)
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        is_simple_word = pc.match_substring_regex(words, f"^{_LETTERS}$").to_numpy(
            zero_copy_only=False
        )
        fallback_ids = super()._encode_new(words.filter(~is_simple_word))
        fast_path_ids = _encode_in_batches(
            self._encode_bare, words.filter(is_simple_word)
        )
        return pa.concat_arrays([fallback_ids, fast_path_ids]).take(
            np.argsort(np.argsort(is_simple_word, kind="stable"))
        )

    def _encode_bare(self, words: tuple[str, ...]) -> pa.ListArray:
        ids = np.array(
            self._bare.encode_batch_fast([" ".join(words)])[0].ids, np.uint32
        )
        return to_list_array(
            ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        )


def _encode_in_batches(
    encode: Callable[[tuple[str, ...]], pa.ListArray], words: pa.Array
) -> pa.ListArray:
    word_batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
    return pa.chunked_array(map(encode, word_batches), _IDS).combine_chunks()


def _gather_ids_per_text(
    words: EncodedWords, ids_by_word: pa.ListArray
) -> pa.ListArray:
    ids_by_occurrence = ids_by_word.take(words.codes)
    return to_list_array(
        ids_by_occurrence.flatten(),
        row_sums(ids_by_occurrence.value_lengths().to_numpy(), words.counts),
    )
