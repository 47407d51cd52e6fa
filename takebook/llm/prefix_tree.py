"""A prefix tree for similarity search over globally ordered token sets.

Tokens are numbered in their global order, and each set is stored as an integer bitmask with one bit per token.
An edge holds a run of tokens, so computing its overlap with a probe takes one AND and one popcount.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple


class TokenSet(NamedTuple):
    """A set of `size` tokens with id `number`. The `tokens` bitmask may omit tokens that occur in no other set."""

    number: int
    size: int
    tokens: int


@dataclass
class _Node:
    """A tree node, where `members` is the bitmask of set ids in its subtree.

    Each of those sets has at least `smallest` tokens in total and at most `longest` tokens after this node.
    """

    edge: int
    smallest: int
    longest: int = 0
    members: int = 0
    children: dict[int, _Node] = field(default_factory=dict)
    ending: list[TokenSet] = field(default_factory=list)

    def split(self, prefix: int) -> _Node:
        """Split the edge and return a new parent node that holds `prefix`."""
        self.edge ^= prefix
        max_suffix_length = self.longest + self.edge.bit_count()
        return _Node(
            prefix,
            self.smallest,
            max_suffix_length,
            self.members,
            {_first_token(self.edge): self},
        )


def _first_token(tokens: int) -> int:
    return (tokens & -tokens).bit_length()


class PrefixTree:
    """An index in which sets with a common prefix share a path. Sets match if their Jaccard index reaches `percent`."""

    def __init__(self, percent: int):
        self._percent, self._root = percent, _Node(0, 0)

    def add(self, token_set: TokenSet) -> None:
        node, suffix = self._root, token_set.tokens
        while True:
            node.smallest, node.longest = min(node.smallest, token_set.size), max(
                node.longest, suffix.bit_count()
            )
            node.members |= 1 << token_set.number
            if not suffix:
                node.ending.append(token_set)
                return
            child = node.children.get(_first_token(suffix)) or _Node(
                suffix, token_set.size
            )
            diff_mask = child.edge ^ suffix
            common_prefix = child.edge & ((diff_mask & -diff_mask) - 1)
            if common_prefix != child.edge:
                child = child.split(common_prefix)
            node.children[_first_token(suffix)] = child
            node, suffix = child, suffix ^ common_prefix

    def similar(
        self, probe: TokenSet, get_candidate_mask: Callable[[], int] = lambda: -1
    ) -> Iterator[int]:
        """Yield the ids of candidate sets similar to `probe`. The candidate bitmask may shrink during the search.

        The overlap along a path is computed once for all sets below it. A subtree is pruned if its smallest set
        would miss the threshold even if all remaining tokens of the probe or of its longest set matched.
        """
        stack = [(self._root, 0)]
        while stack:
            node, overlap = stack.pop()
            if not node.members & get_candidate_mask():
                continue
            overlap += (node.edge & probe.tokens).bit_count()
            remaining = min(
                node.longest, (probe.tokens >> node.edge.bit_length()).bit_count()
            )
            if not self._suffices(overlap + remaining, probe.size + node.smallest):
                continue
            for candidate in node.ending:
                if get_candidate_mask() >> candidate.number & 1 and self._suffices(
                    overlap, probe.size + candidate.size
                ):
                    yield candidate.number
            stack.extend((child, overlap) for child in node.children.values())

    def _suffices(self, overlap: int, total_size: int) -> bool:
        return 100 * overlap >= self._percent * (total_size - overlap)
