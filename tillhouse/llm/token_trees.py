"""A segment tree of token counts, so that an edit only re-encodes the affected part of a text."""

from array import array
from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise, zip_longest

import regex

LEAF_CHARS = 256

# Positions that are always pre-token boundaries in byte-level BPE, so each side can be counted independently.
SAFE_SPLIT_PATTERN = regex.compile(
    r"(?<=[\p{L}\p{N}\p{P}\p{S}])(?=[ \t\r\n])|(?<=[\p{L}\p{N}])(?=\p{P})"
)


class TokenTree:
    """A segment tree whose leaves hold whole pre-tokens and whose nodes sum their subtree's characters and tokens.

    Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``. Unused leaves are empty. ``count`` returns
    the number of tokens in a string, and ``encoded_chars`` tracks the total number of characters passed to it.
    """

    def __init__(
        self,
        text: str,
        count: Callable[[str], int],
        stored: bytes = b"",
        leaf_chars: int = LEAF_CHARS,
    ):
        """Build the tree for ``text``, or deserialize it from ``stored`` if provided."""
        self._count, self._leaf_chars = count, leaf_chars
        self.encoded_chars = 0
        if stored:
            sums = array("I", stored)
            self._chars = sums[: len(sums) // 2]
            self._tokens = sums[len(sums) // 2 :]
            offsets = accumulate(self._chars[len(sums) // 4 :], initial=0)
            self._leaves = [text[start:end] for start, end in pairwise(offsets)]
        else:
            leaves = split_into_segments(text, leaf_chars)
            self._rebuild(leaves, self._counted(leaves))

    @property
    def tokens(self) -> int:
        """The number of tokens in the text."""
        return self._tokens[1]

    @property
    def text(self) -> str:
        """The current text, with all edits applied."""
        return "".join(self._leaves)

    def stored(self) -> bytes:
        """Serialize the character and token counts of all nodes."""
        return (self._chars + self._tokens).tobytes()

    def edit(self, start: int, deleted: int, inserted: str) -> None:
        """Replace ``deleted`` characters at ``start`` with ``inserted``. Out-of-bounds ranges are clamped."""
        length = self._chars[1]
        start, end = (
            min(max(offset, 0), length) for offset in (start, start + max(deleted, 0))
        )
        # Include one unchanged character on each side so the region's boundaries remain safe split points.
        first, region_start = self._leaf_at(start - 1)
        last, _ = self._leaf_at(end)
        region = "".join(self._leaves[first : last + 1])
        region = (
            region[: start - region_start] + inserted + region[end - region_start :]
        )

        slots = range(first, last + 1)
        slot_chars = len(region) // len(slots) + 1
        is_oversized = slot_chars > 4 * self._leaf_chars
        leaves = split_into_segments(
            region,
            self._leaf_chars if is_oversized else max(slot_chars, self._leaf_chars),
        )
        counts = self._counted(leaves)
        if len(leaves) <= len(slots):
            for slot, leaf, count in zip_longest(slots, leaves, counts):
                self._set_leaf(slot, leaf or "", count or 0)
        else:
            all_counts = self._tokens[len(self._leaves) :].tolist()
            self._leaves[first : last + 1], all_counts[first : last + 1] = (
                leaves,
                counts,
            )
            self._rebuild(
                list(filter(None, self._leaves)), list(filter(None, all_counts))
            )

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``offset``, which is clamped to the text."""
        offset = max(min(offset, self._chars[1] - 1), 0)
        node = 1
        leaf_start = 0
        while node < len(self._leaves):
            node *= 2
            if offset >= leaf_start + self._chars[node]:
                node, leaf_start = node + 1, leaf_start + self._chars[node]
        return node - len(self._leaves), leaf_start

    def _counted(self, leaves: Sequence[str]) -> list[int]:
        self.encoded_chars += sum(map(len, leaves))
        return list(map(self._count, leaves))

    def _set_leaf(self, slot: int, leaf: str, num_tokens: int) -> None:
        node = len(self._leaves) + slot
        self._leaves[slot], self._chars[node], self._tokens[node] = (
            leaf,
            len(leaf),
            num_tokens,
        )
        while node := node // 2:
            self._sum_children(node)

    def _rebuild(self, leaves: list[str], counts: list[int]) -> None:
        capacity = 1 << len(leaves).bit_length()
        self._leaves = leaves + [""] * (capacity - len(leaves))
        self._chars = array("I", [0] * capacity + list(map(len, self._leaves)))
        self._tokens = array(
            "I", [0] * capacity + counts + [0] * (capacity - len(counts))
        )
        for node in reversed(range(1, capacity)):
            self._sum_children(node)

    def _sum_children(self, node: int) -> None:
        self._chars[node] = self._chars[2 * node] + self._chars[2 * node + 1]
        self._tokens[node] = self._tokens[2 * node] + self._tokens[2 * node + 1]


def split_into_segments(text: str, min_chars: int) -> list[str]:
    """Split text into segments of whole pre-tokens, each ending at the first safe split point after ``min_chars``."""
    segments, start = [], 0
    while start < len(text):
        boundary = SAFE_SPLIT_PATTERN.search(text, start + min_chars)
        end = boundary.start() if boundary else len(text)
        segments.append(text[start:end])
        start = end
    return segments
