"""Vectorised BPE encoding of plain words, a fast path for the most common token cache misses.

The `tokenizers` library tracks the offset of every byte, so encoding a word costs about five times as much as its
merges alone. Words of ordinary Latin, Greek or Cyrillic letters do not need that: each letter maps to fixed symbols,
which are looked up from the library once.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from faremill.llm.arrays import (
    HashTable,
    from_binary_array,
    from_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# İ is excluded because its lowercase form ends in a combining mark.
_LETTER_RANGES = ("AZ", "az", "ÀÖ", "Øö", "øį", "ıž", "ΑΡ", "Σώ", "Ѐџ")
_LETTERS = "".join(
    chr(code)
    for first, last in _LETTER_RANGES
    for code in range(ord(first), ord(last) + 1)
)
_PLAIN_WORD_PATTERN = "^ ?[" + "".join(map("-".join, _LETTER_RANGES)) + "]{1,32}$"
_NO_MERGE = 2**30


@dataclass(frozen=True)
class WordMerges:
    """A BPE encoder for plain words, built from per-character symbol ids and ranked merge rules."""

    symbols: np.ndarray
    symbol_offsets: np.ndarray
    at_word_end: np.ndarray
    pairs: HashTable
    merged: np.ndarray

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "WordMerges | None":
        """Build the encoder, or return None unless the tokenizer is plain BPE that maps each letter independently."""
        model = json.loads(tokenizer.to_str())["model"]
        unsupported = any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        if model["type"] != "BPE" or unsupported or not tokenizer.pre_tokenizer:
            return None

        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                pre_token
                for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        char_symbols = {
            character: "".join(pre_tokenize(character)) for character in f" {_LETTERS}"
        }
        alphabet = "".join(char_symbols.values())
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        in_vocab = all(
            symbol in vocab and symbol + suffix in vocab for symbol in alphabet
        )
        if (
            not in_vocab
            or pre_tokenize(f" {_LETTERS}") != [alphabet]
            or any(set(token) <= set(char_symbols) for token in added_tokens)
        ):
            return None

        ids_by_code_point = [
            [vocab[symbol] for symbol in char_symbols.get(chr(code), "")]
            for code in range(ord(max(char_symbols)) + 1)
        ]
        word_end_ids = np.zeros(max(vocab.values()) + 1, np.int64)
        word_end_ids[[vocab[symbol] for symbol in alphabet]] = [
            vocab[symbol + suffix] for symbol in alphabet
        ]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        left, right, merged = (
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64)
            .reshape(-1, 3)
            .T
        )
        return cls(
            *from_list_array(pa.array(ids_by_code_point)),
            word_end_ids,
            HashTable.of(_pair_keys(left, right)),
            merged.copy(),
        )

    @staticmethod
    def covers(pre_tokens: pa.Array) -> np.ndarray:
        """Return a boolean mask of the pre-tokens that are plain words."""
        return pc.match_substring_regex(pre_tokens, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets of plain words. Each iteration applies every word's top-ranked merge."""
        code_points = np.frombuffer(
            from_binary_array(words)[0].tobytes().decode().encode("utf-16-le"), "<u2"
        ).astype(np.int64)
        lengths = np.diff(self.symbol_offsets)[code_points]
        ids = self.symbols[concat_ranges(self.symbol_offsets[code_points], lengths)]
        offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(pc.utf8_length(words).to_numpy())
        ]
        first_pos = offsets[:-1]
        last_pos = offsets[1:] - 1
        ids[last_pos] = self.at_word_end[ids[last_pos]]

        # Symbols form a doubly linked list so they can be merged in place. Position -1 is the null sentinel.
        positions = np.arange(len(ids) + 1)
        ids, prev_pos, next_pos = np.append(ids, -1), positions - 1, positions + 1
        prev_pos[first_pos] = next_pos[last_pos] = next_pos[-1] = -1

        def get_merge_priorities(pos: np.ndarray) -> np.ndarray:
            ranks = self.pairs.find(_pair_keys(ids[pos], ids[next_pos[pos]]))
            return np.where(ranks < 0, _NO_MERGE << 32, ranks << 32 | pos)

        priorities = get_merge_priorities(positions)
        while len(
            best_merges := (minima := np.minimum.reduceat(priorities, first_pos))[
                minima >> 32 < _NO_MERGE
            ]
        ):
            left_pos = best_merges & 0xFFFFFFFF
            right_pos = next_pos[left_pos]
            ids[left_pos], ids[right_pos], priorities[right_pos] = (
                self.merged[best_merges >> 32],
                -1,
                _NO_MERGE << 32,
            )
            next_pos[left_pos] = next_pos[right_pos]
            prev_pos[next_pos[left_pos]] = left_pos
            changed_pos = np.concatenate([prev_pos[left_pos], left_pos])
            priorities[changed_pos] = get_merge_priorities(changed_pos)
        return ids[ids >= 0], lengths_to_offsets(ids >= 0)[offsets]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64((left << 32 | right).view(np.uint64))
