"""Batch byte-pair encoding that uses a trie to share work across common prefixes.

Removing the last token of an encoding gives the encoding of the remaining prefix, so the only state
needed per prefix is its last token. A depth-first traversal of the word trie computes this state
once per node from its ancestors' states, then backtracks to recover each word's tokens.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache

# Sentinel for the empty prefix's state, and for the rank and right half of an unmerged token.
_NO_TOKEN = -1

# Maximum number of adjacent token pairs whose merge result is cached per traversal.
_PAIR_CACHE_SIZE = 1 << 16


class MergeTable:
    """A BPE vocabulary and its merge rules. Word-final symbols end with ``word_suffix``."""

    def __init__(
        self,
        vocab: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str,
    ):
        self._inner = {
            symbol: token for symbol, token in vocab.items() if len(symbol) == 1
        }
        self._final = {symbol: vocab[symbol + word_suffix] for symbol in self._inner}
        id_count = max(vocab.values()) + 1
        self._merged: dict[tuple[int, int], int] = {}
        self._ranks = [_NO_TOKEN] * id_count
        self._right_halves = [_NO_TOKEN] * id_count
        self._lengths = [1] * id_count
        defined_tokens = {*self._inner.values(), *self._final.values()}
        for rank, pair in enumerate(merges):
            token, (left, right) = vocab["".join(pair)], map(vocab.get, pair)
            if (
                token in defined_tokens
                or left not in defined_tokens
                or right not in defined_tokens
            ):
                raise ValueError(
                    f"merge {rank} repeats a token or uses one that is made later"
                )
            defined_tokens.add(token)
            self._merged[left, right] = token
            self._ranks[token], self._right_halves[token] = rank, right
            self._lengths[token] = self._lengths[left] + self._lengths[right]

    def encode_all(self, words: Iterable[str]) -> Iterator[tuple[str, tuple[int, ...]]]:
        """Yield each distinct word with its token ids. Words must be non-empty."""
        inner_ids = self._inner
        final_ids = self._final
        lengths = self._lengths
        try_merge = lru_cache(_PAIR_CACHE_SIZE)(self._absorb)
        # ``states[n]`` is the last token of the n-symbol prefix on the current trie path.
        states = [_NO_TOKEN]

        def push_state(token: int) -> None:
            while (
                merged_token := try_merge(states[-lengths[token]], token)
            ) is not None:
                token = merged_token
            states.append(token)

        stack = [iter(_build_trie(set(words)).items())]
        while stack:
            for symbol, child in stack[-1]:
                del states[len(stack) :]
                if isinstance(child, dict):
                    push_state(inner_ids[symbol])
                    stack.append(iter(child.items()))
                    break
                # If this word is a prefix of another, re-encode its last symbol as word-final.
                saved_states = states[len(child) :]
                del states[len(child) :]
                for remaining_symbol in child[len(states) - 1 : -1]:
                    push_state(inner_ids[remaining_symbol])
                push_state(final_ids[child[-1]])
                yield child, self._read_back(states)
                states[-1:] = saved_states
            else:
                stack.pop()

    def _absorb(self, left: int, right: int) -> int | None:
        """Return the token formed by merging a suffix of ``left`` with ``right``, or None.

        As ``left`` is built, its trailing token grows from its last symbol through longer right
        halves. The first one whose merge with ``right`` ranks before its own next merge is used.
        """
        merged_token = None
        next_merge_rank = len(self._merged)
        while left != _NO_TOKEN:
            token = self._merged.get((left, right))
            if token is not None and self._ranks[token] < next_merge_rank:
                merged_token = token
            next_merge_rank = self._ranks[left]
            left = self._right_halves[left]
        return merged_token

    def _read_back(self, states: list[int]) -> tuple[int, ...]:
        tokens, end = [], len(states) - 1
        while end:
            tokens.append(token := states[end])
            end -= self._lengths[token]
        return tuple(reversed(tokens))


def _build_trie(words: set[str]) -> dict:
    """Build a nested-dict trie keyed by symbol, collapsing single-word branches to the word."""
    root = {}
    for word in words:
        node, depth = root, 0
        while (child := node.get(symbol := word[depth : depth + 1])) is not None:
            depth += 1
            if isinstance(child, str):
                child = node[symbol] = {child[depth : depth + 1]: child}
            node = child
        node[symbol] = word
    return root
