"""Linear-time byte-pair encoding (BPE) of a single word, without replaying merges.

A token sequence is the encoding of its text if and only if every pair of adjacent tokens is the
encoding of that pair's text. Each prefix of a word therefore has exactly one possible last token:
among the tokens ending there, the one compatible with the last token of the preceding prefix.
"""

import math
from collections.abc import Mapping, Sequence
from functools import lru_cache

import ahocorasick

_MAX_CACHED_PAIRS = 1 << 18
_NO_TOKEN = -1

# Word-final characters are remapped to private-use code points from here, which no text uses.
_END_OF_WORD_CODE_POINT_BASE = 0xF0000


class PrefixEncoder:
    """BPE encoder for words over ``alphabet``, using ranked ``merges`` of vocabulary entries.

    Entries ending in ``suffix`` are word-final. Each merge must create a new token from single
    characters or the tokens of earlier merges, as BPE training produces them.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        alphabet: Sequence[str],
        suffix: str = "",
    ):
        self._finals = {
            c: chr(_END_OF_WORD_CODE_POINT_BASE + ord(c)) if suffix else c
            for c in alphabet
        }
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins: dict[int, tuple[int, int, int]] = {}
        token_texts = {vocabulary[c]: c for c in alphabet}
        token_texts |= {
            vocabulary[c + suffix]: final_char for c, final_char in self._finals.items()
        }
        self._origins |= {token: (-1, token, token) for token in token_texts}
        for rank, (first, second) in enumerate(merges):
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            if token in self._origins or not self._origins.keys() >= {left, right}:
                raise ValueError(
                    f"Merge {rank} does not make a new token from earlier ones"
                )
            # A token is unreachable if its own text encodes to a different token sequence.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
            self._ranks[left, right], self._origins[token] = rank, (rank, left, right)
        self._suffixes = ahocorasick.Automaton()
        for token, text in token_texts.items():
            self._suffixes.add_word(text, (token, len(text)))
        self._suffixes.make_automaton()
        self._lengths = {token: len(text) for token, text in token_texts.items()}
        self._compatible = lru_cache(_MAX_CACHED_PAIRS)(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        """Encode a word by finding the last token of each prefix and backtracking from the end."""
        if not word:
            return []
        last_tokens = [_NO_TOKEN]
        prefix_length = 0
        is_compatible = self._compatible
        for end, (token, length) in self._suffixes.iter(
            word[:-1] + self._finals[word[-1]]
        ):
            if end == prefix_length and (
                length > end or is_compatible(last_tokens[-length], token)
            ):
                last_tokens.append(token)
                prefix_length += 1
        ids = []
        while prefix_length:
            ids.append(last_tokens[prefix_length])
            prefix_length -= self._lengths[ids[-1]]
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to those same two tokens.

        Merges adjacent to the token boundary are undone in reverse order. The pair is incompatible
        if a merge across the boundary would apply before the one just undone. For merges of equal
        rank, the leftmost applies first.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, inner_left = self._origins[left]
            right_rank, inner_right, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, inner_left
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, inner_right
            else:
                return True
        return False
