"""Byte-pair encoding (BPE) as a deterministic finite automaton (DFA) whose arcs are labelled with tokens.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
It starts from one state with a self-loop for every byte and applies each merge of ``left`` and ``right`` in turn:
an arc for the merged token bypasses the pair, and ``left`` is redirected to a copy of its target state without the
``right`` arc. In the final DFA, each word matches exactly one path, whose labels are the word's tokens.

All arcs for a token share a target state, so the table stores only that state and each state's forbidden arcs.
A merged token is forbidden wherever its left token was forbidden at merge time. Arcs are numbered so that a token
and its later extensions are contiguous, so each merge forbids a single interval of arc numbers (a gap).
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

_NO_TOKEN = -1

Merge = tuple[int, int, int]


class TokenAutomaton(NamedTuple):
    """Lookup tables for the tokenization DFA. State 0 is the start state, and all states are accepting."""

    labels: list[bytes]
    # Indexed by token: its arc number, its target state, and the longest token that is a proper prefix of it.
    arc_number: array
    target: array
    shorter: array
    # The forbidden arcs of state s, stored as [start, end) pairs in gaps[gap_bounds[s] : gap_bounds[s + 1]].
    gaps: array
    gap_bounds: array
    # Label trie: child nodes keyed by 256 * node + byte, and the longest token on the path to each node.
    children: dict[int, int]
    longest: array

    def encode(self, word: bytes) -> list[int]:
        """Encode a word as token IDs by finding its path through the DFA.

        Tries the longest match first and backtracks on failure. Each prefix has only one path, so failed
        positions are never retried and the running time is linear in the word length.
        """
        labels, arc_number, target, shorter, gaps, gap_bounds, _, _ = self
        path, pos, dead_ends = [], 0, set()
        token = self._longest_at(word, 0)
        while pos < len(word):
            if token == _NO_TOKEN:
                dead_ends.add(pos)
                pos -= len(labels[path[-1]])
                token = shorter[path.pop()]
                continue
            state = target[path[-1]] if path else 0
            end = pos + len(labels[token])
            if (
                end in dead_ends
                or bisect_right(
                    gaps, arc_number[token], gap_bounds[state], gap_bounds[state + 1]
                )
                % 2
            ):
                token = shorter[token]
            else:
                path.append(token)
                pos, token = end, self._longest_at(word, end)
        return path

    def _longest_at(self, word: bytes, start: int) -> int:
        node, get_child = 0, self.children.get
        for pos in range(start, len(word)):
            if (child := get_child(256 * node + word[pos])) is None:
                break
            node = child
        return self.longest[node]


def compile_merges(labels: list[bytes], merges: Sequence[Merge]) -> TokenAutomaton:
    """Build the DFA from each token's bytes and the ``(left, right, merged)`` merge rules in priority order.

    Raises ``ValueError`` unless all 256 bytes are tokens and each merge creates a new token from existing ones.
    """
    byte_tokens = [token for token, label in enumerate(labels) if len(label) == 1]
    if len({labels[token] for token in byte_tokens}) != 256:
        raise ValueError("The vocabulary must have a token for every byte")
    arc_number, gap_sizes = _number_arcs(len(labels), byte_tokens, merges)

    # During construction, a state is represented by its list of gaps. Unreachable tokens get no state.
    token_states = dict.fromkeys(byte_tokens, array("i"))
    for (left, right, merged), gap_size in zip(merges, gap_sizes, strict=True):
        if (
            left in token_states
            and right in token_states
            and bisect_right(token_states[left], arc_number[right]) % 2 == 0
        ):
            token_states[merged] = token_states[right]
            token_states[left] = _add_interval(
                token_states[left], arc_number[right], arc_number[right] + gap_size
            )

    states = {b"": 0}
    target = array("i", [0]) * len(labels)
    for token, gaps in token_states.items():
        target[token] = states.setdefault(gaps.tobytes(), len(states))
    gaps = array("i", b"".join(states))
    gap_bounds = array(
        "q", accumulate((len(state) // gaps.itemsize for state in states), initial=0)
    )
    children, longest, shorter = _build_label_trie(labels, list(token_states))
    return TokenAutomaton(
        labels, arc_number, target, shorter, gaps, gap_bounds, children, longest
    )


def _number_arcs(
    n_tokens: int, byte_tokens: list[int], merges: Sequence[Merge]
) -> tuple[array, list[int]]:
    """Assign arc numbers in preorder, visiting merged tokens as children of their left token, latest merge first.

    Also returns each merge's gap size: the count of its right token plus the tokens that extend it from that merge on.
    """
    subtree_size = [1] * n_tokens
    offset = [0] * n_tokens
    gap_sizes = []
    for left, right, merged in reversed(merges):
        offset[merged] = subtree_size[left]
        subtree_size[left] += subtree_size[merged]
        gap_sizes.append(subtree_size[right])

    arc_number = array("i", [_NO_TOKEN]) * n_tokens
    for token, start in zip(
        byte_tokens,
        accumulate((subtree_size[token] for token in byte_tokens), initial=0),
        strict=False,
    ):
        arc_number[token] = start
    for left, right, merged in merges:
        if (
            _NO_TOKEN in (arc_number[left], arc_number[right])
            or arc_number[merged] != _NO_TOKEN
        ):
            raise ValueError(
                "Each merge must make a new token out of tokens that exist by then"
            )
        arc_number[merged] = arc_number[left] + offset[merged]
    return arc_number, gap_sizes[::-1]


def _add_interval(gaps: array, start: int, end: int) -> array:
    """Merge ``[start, end)`` into the sorted, disjoint intervals in ``gaps`` and return the new endpoints."""
    lo = bisect_left(gaps, start)
    hi = bisect_right(gaps, end)
    endpoints = [
        endpoint for endpoint, index in ((start, lo), (end, hi)) if index % 2 == 0
    ]
    return gaps[:lo] + array("i", endpoints) + gaps[hi:]


def _build_label_trie(
    labels: list[bytes], tokens: list[int]
) -> tuple[dict[int, int], array, array]:
    children = {}
    longest = array("i", [_NO_TOKEN])
    shorter = array("i", [_NO_TOKEN]) * len(labels)
    for token in sorted(tokens, key=lambda token: len(labels[token])):
        node = 0
        for byte in labels[token]:
            child = children.setdefault(256 * node + byte, len(longest))
            if child == len(longest):
                longest.append(longest[node])
            node = child
        shorter[token], longest[node] = longest[node], token
    return children, longest, shorter
