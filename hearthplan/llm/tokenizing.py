"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import re
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hearthplan.llm.blocks import Ragged, lengths_to_offsets

_REMEMBERED_WORDS = 750_000
_REMEMBERED_IDS = 5_000_000
_WORDS_PER_CALL = 256


class CachingEncoder:
    """A tokenizer with a bounded cache of token ids per word.

    Byte-level BPE never merges across word boundaries, so a text can be encoded by concatenating the ids
    of its words, most of which are cache hits. Other tokenizer types bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer_file: str):
        config_json = Path(tokenizer_file).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(json.loads(config_json))
        vocabulary = self._tokenizer.get_vocab()
        # In a byte-level vocabulary, each character represents one byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.binary())
        self._ids = Ragged(np.zeros(0, "<u4"), np.zeros(1, np.int64))

    def encode(self, texts: Ragged) -> Ragged:
        """Return a row of uint32 token ids for each UTF-8 text, without adding special tokens."""
        if not self._by_word:
            strings = texts.to_binary().view(pa.string()).to_pylist()
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in strings
            ]
            return Ragged(
                np.fromiter(chain.from_iterable(ids), "<u4"),
                lengths_to_offsets(np.fromiter(map(len, ids), int)),
            )
        boundaries = _find_word_boundaries(texts)
        words = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        cache_indices = self._entries_of(words.dictionary).take(
            words.indices.to_numpy()
        )
        ids = self._ids.cut(
            self._ids.offsets.take(cache_indices), self._ids.lengths.take(cache_indices)
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _forget(self) -> None:
        """Evict entries down to half capacity, keeping the oldest because they include the common words."""
        n_retained = min(
            _REMEMBERED_WORDS // 2,
            np.searchsorted(self._ids.offsets, _REMEMBERED_IDS // 2) - 1,
        )
        offsets = self._ids.offsets[: n_retained + 1]
        self._words, self._ids = self._words[:n_retained], Ragged(
            self._ids.values[: offsets[-1]], offsets
        )

    def _entries_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, tokenizing and caching any misses."""
        if (
            len(self._words) > _REMEMBERED_WORDS
            or len(self._ids.values) > _REMEMBERED_IDS
        ):
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        batches = batched(
            new_words.view(pa.string()).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            encode([batch], is_pretokenized=True, add_special_tokens=False)[0]
            for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            Ragged.of_bytes(new_words).offsets[1:],
        )
        self._ids = Ragged(
            np.append(self._ids.values, ids),
            np.append(self._ids.offsets, len(self._ids.values) + ends),
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices


def _preserves_word_boundaries(config: dict) -> bool:
    """Check for a plain byte-level BPE whose special tokens contain no word boundaries and strip no whitespace."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    has_plain_special_tokens = all(
        re.fullmatch(r"<[|/\w]+>", token["content"], re.ASCII)
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config.get("added_tokens", [])
    )
    subword_affix = model.get("end_of_word_suffix") or model.get(
        "continuing_subword_prefix"
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and "merges" in model
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not (
            pre_tokenizer["add_prefix_space"]
            or config.get("normalizer")
            or model.get("dropout")
            or subword_affix
        )
        and has_plain_special_tokens
    )


def _find_word_boundaries(texts: Ragged) -> np.ndarray:
    """Return the byte offsets of text boundaries and of the most common guaranteed token boundaries.

    A token always starts at: whitespace after a visible character; a space before a letter; a full stop or
    comma after a letter; and a letter after a single newline. Only ASCII is matched, since other bytes may
    belong to any character class.
    """
    data = texts.values
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[texts.offsets] = True
    is_visible = data - np.uint8(33) < 94
    # Exclude each text's first letter so it cannot create a boundary in the previous text.
    is_letter = ((data | 32) - np.uint8(ord("a")) < 26) & ~is_boundary[:-1]
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_boundary[1:-1] |= is_visible[:-1] & (is_space | is_newline)[1:]
    is_boundary[:-2] |= is_space[:-1] & is_letter[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_letter[2:]
    return np.flatnonzero(is_boundary)
