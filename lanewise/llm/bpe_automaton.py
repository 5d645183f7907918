"""Compile BPE merges into a deterministic automaton (Berglund, Martens and van der Merwe, 2024).

Arcs are labelled with tokens, and the automaton accepts exactly the sequences that BPE produces.
Each word therefore has a unique path, which encoding finds without applying any merges.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import count

import numpy as np

# Token ids of a merge rule: (left, right, merged).
Merge = tuple[int, int, int]

# A state is a bitmap of the tokens it has outgoing arcs for, split into pages shared across states.
_State = tuple[bytes, ...]

_PAGE_BITS = 512
_PAGE_SYMBOLS = 16

# Encoding is vectorized across words. Below this many unfinished words, a scalar loop is faster.
_MIN_VECTORIZED_BATCH = 8


class Automaton:
    """Transition tables compiled from base symbols and BPE merges given in priority order.

    All arcs with the same label lead to the same state, so the last token identifies the state.
    """

    def __init__(self, symbols: Sequence[int], merges: Sequence[Merge]) -> None:
        patterns = {symbol: chr(symbol) for symbol in symbols}
        for left, right, merged in merges:
            if merged in patterns or left not in patterns or right not in patterns:
                raise ValueError(
                    "Every merge must make a new token from two earlier ones"
                )
            patterns[merged] = patterns[left] + patterns[right]

        bits, clear_ranges = _assign_token_bits(symbols, merges)
        self._start = max(patterns) + 1
        tokens = range(self._start + 1)
        states = [(b"\xff" * (_PAGE_BITS // 8),) * (len(bits) // _PAGE_BITS + 1)] * len(
            tokens
        )
        for (left, right, merged), bit_range in zip(merges, clear_ranges, strict=True):
            if not (
                left in patterns
                and right in patterns
                and _has_bit(states[left], bits[right])
            ):
                del patterns[
                    merged
                ]  # Unreachable: the pair is never adjacent after earlier merges
                continue
            # Apply the merge: the merged token shares the right token's target state, and the left
            # token now targets a copy of its old state without the arc for the right token.
            states[merged] = states[right]
            states[left] = _clear_bits(states[left], bit_range)

        self._states, self._state_pages, self._arc_bits = _build_state_tables(states)
        self._bits = np.array([bits.get(token, 0) for token in tokens], np.int32)
        self._lengths = np.array(
            [len(patterns.get(token, "")) for token in tokens], np.int32
        )
        self._speller = _AhoCorasickMatcher(patterns, max(symbols) + 1)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by `offsets`, returning flat token ids and per-word offsets.

        At each position, exactly one of the tokens ending there has an arc from its preceding
        state, so the running time is linear in the total word length.
        """
        boundaries = offsets + np.arange(len(offsets))
        # Prefix each word with the start state as a sentinel. Each symbol is overwritten in place
        # with the last token of the path ending at that position.
        buffer = np.insert(symbols.astype(np.int32), offsets[:-1], self._start)

        positions = boundaries[:-1] + 1
        ends = boundaries[1:]
        nodes = np.zeros(len(positions), np.int32)
        while np.count_nonzero(active := positions < ends) >= _MIN_VECTORIZED_BATCH:
            positions, ends = positions[active], ends[active]
            nodes = self._speller.move(nodes[active], buffer[positions])
            pending = positions
            tokens = self._speller.longest[nodes]
            while len(pending):
                buffer[pending] = tokens
                rejected = self._lacks_arc(buffer, pending, tokens)
                pending = pending[rejected]
                tokens = self._speller.shorter[tokens[rejected]]
            positions = positions + 1
        for node, start, end in zip(
            nodes[active], positions[active], ends[active], strict=True
        ):
            self._finish_word(buffer, node, range(start, end))

        on_path = np.zeros(len(buffer), bool)
        positions = boundaries[1:] - 1
        while len(positions := positions[buffer[positions] != self._start]):
            on_path[positions] = True
            positions = positions - self._lengths[buffer[positions]]
        return buffer[on_path], np.append(0, np.cumsum(on_path))[boundaries]

    def _finish_word(self, buffer: np.ndarray, node: int, positions: range) -> None:
        for position in positions:
            node = self._speller.move(node, buffer[position])
            token = self._speller.longest[node]
            while self._lacks_arc(buffer, position, token):
                token = self._speller.shorter[token]
            buffer[position] = token

    def _lacks_arc(
        self, buffer: np.ndarray, ends: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        states = self._states[buffer[ends - self._lengths[tokens]]]
        bits = self._bits[tokens]
        pages = self._state_pages[states + bits // _PAGE_BITS]
        return (
            self._arc_bits[pages + ((bits & _PAGE_BITS - 1) >> 3)] >> (bits & 7) & 1
            == 0
        )


class _AhoCorasickMatcher:
    """Aho-Corasick matcher that finds the tokens ending at each position in a word.

    Each trie node represents a token prefix. `longest` maps a node to the longest token that is
    its suffix, and `shorter` maps a token to the longest token that is its proper suffix.
    """

    def __init__(self, patterns: dict[int, str], alphabet_size: int) -> None:
        tokens = {pattern: token for token, pattern in patterns.items()}
        prefixes = {
            pattern[:end] for pattern in tokens for end in range(len(pattern) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        children = defaultdict(list)
        for prefix, node in nodes.items():
            if prefix:
                children[prefix[:-1]].append(
                    (*divmod(ord(prefix[-1]), _PAGE_SYMBOLS), node)
                )

        self.longest = np.zeros(len(nodes), np.int32)
        self.shorter = np.zeros(max(patterns) + 1, np.int32)
        self._rows = np.zeros(
            (len(nodes), alphabet_size // _PAGE_SYMBOLS + 1), np.int32
        )
        self._pages = np.zeros((len(nodes), _PAGE_SYMBOLS), np.int32)
        for prefix, node in nodes.items():
            # Inherit transitions from the failure link (the longest proper suffix in the trie),
            # then override those that lead to this node's children.
            suffixes = (prefix[start:] for start in count(1))
            failure_link = next(nodes[suffix] for suffix in suffixes if suffix in nodes)
            self._rows[node] = self._rows[failure_link]
            for page, slot, child in children.pop(prefix, ()):
                self._pages[child] = self._pages[self._rows[node, page]]
                self._pages[child, slot] = self._rows[node, page] = child
            self.longest[node] = tokens.get(prefix, self.longest[failure_link])
            if prefix in tokens:
                self.shorter[tokens[prefix]] = self.longest[failure_link]

    def move(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next node for each (node, symbol) pair."""
        pages = self._rows[nodes, symbols // _PAGE_SYMBOLS]
        return self._pages[pages, symbols & _PAGE_SYMBOLS - 1]


def _assign_token_bits(
    symbols: Sequence[int], merges: Sequence[Merge]
) -> tuple[dict, list[range]]:
    """Return each token's index in the state bitmap and the bit range that each merge clears.

    Removing a token's arc also removes the arcs of tokens that later merges form by appending to
    it. Numbering these descendants directly after the token, latest first, keeps them contiguous.
    """
    subtree_sizes: dict[int, int] = defaultdict(lambda: 1)
    bit_offsets, range_sizes = {}, []
    for left, right, merged in reversed(merges):
        bit_offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        range_sizes.append(subtree_sizes[right])

    bits, next_bit = {}, 0
    for symbol in symbols:
        bits[symbol] = next_bit
        next_bit += subtree_sizes[symbol]
    clear_ranges = []
    for left, right, merged in merges:
        bits[merged] = bits[left] + bit_offsets[merged]
        clear_ranges.append(range(bits[right], bits[right] + range_sizes.pop()))
    return bits, clear_ranges


def _has_bit(state: _State, bit: int) -> bool:
    return bool(state[bit // _PAGE_BITS][bit % _PAGE_BITS // 8] >> bit % 8 & 1)


def _clear_bits(state: _State, bit_range: range) -> _State:
    pages = list(state)
    mask = (1 << bit_range.stop) - (1 << bit_range.start)
    for page in range(
        bit_range.start // _PAGE_BITS, (bit_range.stop - 1) // _PAGE_BITS + 1
    ):
        remaining = int.from_bytes(pages[page], "little") & ~(mask >> page * _PAGE_BITS)
        pages[page] = remaining.to_bytes(_PAGE_BITS // 8, "little")
    return tuple(pages)


def _build_state_tables(
    states: Sequence[_State],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate states and pages into flat arrays: row offsets, page offsets and bitmap bytes."""
    row_offsets = defaultdict(count(0, len(states[0])).__next__)
    page_offsets = defaultdict(count(0, _PAGE_BITS // 8).__next__)
    return (
        np.fromiter((row_offsets[state] for state in states), np.int32),
        np.fromiter(
            (page_offsets[page] for state in row_offsets for page in state), np.int32
        ),
        np.frombuffer(b"".join(page_offsets), np.uint8),
    )
