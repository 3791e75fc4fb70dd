"""An FM-index over the word sequences of one shard, with search vectorized across many query sequences.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), with the matching statistics
of Ohlebusch, Gog and Kügel (2010). The index stores neither the text nor its suffix array.
"""

import numpy as np

from clickledger.llm.arrays import RankBitVector, lengths_to_offsets

END = 0


class WaveletTree:
    """A sequence that supports rank queries, compressed to within one bit per symbol of its entropy.

    Frequent symbols have short codes and shallow leaves. Each level is a single bit vector, using the layout of
    Claude, Navarro and Ordóñez, "The Wavelet Matrix" (2015). Every symbol from 0 to the maximum must occur.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        self._depths = np.ceil(np.log2(len(symbols) / counts)).clip(1).astype(np.int8)
        self._codes = np.zeros(len(counts), np.int32)
        self._leaf_starts = np.zeros(len(counts), np.int32)

        # Use the last nodes of each level as its leaves, so symbols with longer codes always form a prefix.
        nodes = np.zeros(1, np.int32)
        widths = [len(symbols)]
        for depth in range(self._depths.max()):
            leaves = np.flatnonzero(self._depths == depth + 1)
            nodes = np.concatenate([nodes, nodes | 1 << depth])
            nodes, self._codes[leaves] = np.split(nodes, [len(nodes) - len(leaves)])
            widths.append(widths[-1] - counts[leaves].sum())
            self._leaf_starts[leaves] = (
                widths[-1] + lengths_to_offsets(counts[leaves])[:-1]
            )

        codes, self.levels = self._codes[symbols], []
        for depth, width in enumerate(widths[1:]):
            bits = codes & 1 << depth != 0
            left = codes.compress(~bits)
            self.levels.append((RankBitVector.of(bits), len(left)))
            codes = np.concatenate([left, codes.compress(bits)])[:width]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in column ``i`` of ``positions``."""
        depths = self._depths[symbols]
        deepest_first = np.argsort(-depths, kind="stable")
        codes = self._codes[symbols[deepest_first]]
        cursors = positions.take(deepest_first, axis=1)
        active_counts = len(symbols) - np.cumsum(np.bincount(depths))[:-1]
        for depth, count in enumerate(active_counts):
            bits, zeros = self.levels[depth]
            ones = bits.rank(cursors[:, :count])
            cursors[:, :count] = np.where(
                codes[:count] & 1 << depth, zeros + ones, cursors[:, :count] - ones
            )
        ranks = np.empty_like(cursors)
        ranks[:, deepest_first] = cursors
        return ranks - self._leaf_starts[symbols]


class MinTree:
    """A segment tree over non-negative values, where node ``i`` stores the minimum of nodes ``2i`` and ``2i + 1``."""

    def __init__(self, values: np.ndarray):
        self._leaves = width = 1 << len(values).bit_length()
        self._nodes = np.zeros(2 * width, np.min_scalar_type(values.max()))
        self.values = self._nodes[width : width + len(values)]
        self.values[:] = values
        while width := width // 2:
            children = self._nodes[2 * width : 4 * width]
            self._nodes[width : 2 * width] = np.minimum(children[::2], children[1::2])

    def any_below(
        self, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return whether each half-open range contains a value below its bound."""
        found = np.zeros(len(bounds), bool)
        active = np.arange(len(bounds))
        low = starts + self._leaves
        high = ends + self._leaves
        while len(pending := np.flatnonzero((low < high) & ~found[active])):
            active = active[pending]
            low = low[pending]
            high = high[pending]
            found[active] = (
                np.minimum(self._nodes[low], self._nodes[high - 1]) < bounds[active]
            )
            low, high = (low + 1) >> 1, high >> 1
        return found

    def nearest_below(
        self, positions: np.ndarray, bounds: np.ndarray, rightwards: bool
    ) -> np.ndarray:
        """Search left or right from each position (inclusive) for the first index valued below its bound. One must exist."""
        nodes = positions + self._leaves
        active = np.arange(len(nodes))
        while len(active := active[self._nodes[nodes[active]] >= bounds[active]]):
            neighbour = nodes[active] + (1 if rightwards else -1)
            nodes[active] = np.where(
                neighbour & 1 == rightwards, neighbour, neighbour >> 1
            )
        active = np.arange(len(nodes))
        while len(active := active[nodes[active] < self._leaves]):
            near_child = 2 * nodes[active] + (not rightwards)
            nodes[active] = near_child ^ (self._nodes[near_child] >= bounds[active])
        return nodes - self._leaves


class FMIndex:
    """Indexes sequences of symbols 1, 2, 3, ... delimited by ``offsets``. ``doc_ids`` gives each sequence's document."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray):
        text = np.insert(symbols, offsets[1:], END)
        suffix_array = _build_suffix_array(text)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._smaller = lengths_to_offsets(np.bincount(text))
        self._shared = MinTree(_build_lcp_array(text, suffix_array))
        self._doc_ids, doc_ranks = np.unique(doc_ids, return_inverse=True)
        self._documents = MinTree(
            np.repeat(doc_ranks, np.diff(offsets) + 1)[suffix_array]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        threshold: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position, among documents with a smaller id.

        Uses backward search: a match that cannot be extended to the left is first shortened on the right. The search
        of a sequence stops early once it cannot reach ``threshold``, so shorter lengths may be reported as 0.
        """
        match_lengths = np.zeros(len(symbols), np.int32)
        start = offsets[:-1]
        pos = offsets[1:] - 1
        length = np.zeros(len(doc_ids), np.int64)
        doc_ranks = np.searchsorted(self._doc_ids, doc_ids)
        intervals = np.tile([[0], [self._size]], len(doc_ids))
        while len(
            active := np.flatnonzero(
                (pos >= start) & (length + pos - start + 1 >= threshold)
            )
        ):
            start = start[active]
            pos = pos[active]
            length = length[active]
            doc_ranks = doc_ranks[active]
            intervals = intervals.take(active, axis=1)
            symbol = symbols[pos]
            extended = self._smaller[symbol] + self._preceding.rank(symbol, intervals)
            can_extend = self._documents.any_below(*extended, doc_ranks)
            must_shorten = ~can_extend & (length > 0)
            intervals = np.where(can_extend, extended, intervals)
            length = length + can_extend
            match_lengths[pos[can_extend]] = length[can_extend]
            intervals[:, must_shorten], length[must_shorten] = self._widened(
                *intervals[:, must_shorten]
            )
            pos = pos - ~must_shorten
        return match_lengths

    def _widened(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's parent LCP interval and prefix length (its longest prefix with more occurrences)."""
        length = np.maximum(self._shared.values[starts], self._shared.values[ends])
        intervals = np.tile([[0], [self._size]], len(length))
        non_root = np.flatnonzero(length)
        intervals[0, non_root] = self._shared.nearest_below(
            starts[non_root], length[non_root], rightwards=False
        )
        intervals[1, non_root] = self._shared.nearest_below(
            ends[non_root], length[non_root], rightwards=True
        )
        return intervals, length


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. End markers are all distinct, so the longest sequence bounds the pass count."""
    size = len(text)
    ranks = np.where(text == END, np.arange(size), text.astype(np.int64) + size)
    prefix_length = 1
    while True:
        distinct, ranks = np.unique(
            ranks * (2 * size) + np.roll(ranks, -prefix_length), return_inverse=True
        )
        if len(distinct) == size:
            suffix_array = np.empty(size, np.int64)
            suffix_array[ranks] = np.arange(size)
            return suffix_array
        prefix_length *= 2


def _build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, with 0 at both ends."""
    lcp = np.zeros(len(text) + 1, np.int32)
    rows, depth = np.arange(1, len(text)), 0
    while len(rows):
        symbol = text[suffix_array[rows] + depth]
        rows = rows[(symbol != END) & (symbol == text[suffix_array[rows - 1] + depth])]
        lcp[rows] = depth = depth + 1
    return lcp
