"""Line similarity criteria, with in-memory MinHash LSH and Jaccard similarity. See also `line_shingles`."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from cityflow.llm.sliding import MULTIPLIER, window_hashes

# Maximum number of a group's shared shingles in one incidence matrix.
_COLUMNS_PER_BATCH = 4096

# Number of hash bits used to index a line's bit sketch, and number of sketch pairs compared per batch.
_SKETCH_HASH_BITS = 12
_PAIRS_PER_BATCH = 1024


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _shingle_hashes(line: str, size: int) -> np.ndarray:
    hashes = np.sort(window_hashes(_code_points(line), size))
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _jaccard(first: str, second: str, size: int) -> float:
    left, right = (
        {line[i : i + size] for i in range(len(line) - size + 1)}
        for line in (first, second)
    )
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def _build_bit_sketches(lines: list[str], size: int) -> np.ndarray:
    """Build one bitmap per line, packed into 64-bit words. Each shingle sets one bit."""
    bit_indices = (
        window_hashes(_code_points("".join(lines)), size) >> 64 - _SKETCH_HASH_BITS
    )
    bitmaps = np.zeros((len(lines), 1 << _SKETCH_HASH_BITS), bool)
    start = 0
    bit_indices += bitmaps.shape[1] // 2
    for bitmap, line in zip(bitmaps, lines):
        bitmap[bit_indices[start : start + len(line) - size + 1]] = True
        start += len(line)
    return np.packbits(bitmaps, axis=1).view(np.uint64)


def _jaccard_upper_bounds(lines: list[str], pairs: np.ndarray, size: int) -> np.ndarray:
    """Return an upper bound on the Jaccard similarity for each pair of indices into `lines`.

    The bound holds despite hash collisions: a bit set in only one sketch implies at least one shingle unique to
    that line.
    """
    sketches = _build_bit_sketches(lines, size)
    shingle_counts = np.fromiter(map(len, lines), np.int64) - size + 1
    upper_bounds = np.empty(len(pairs))
    for start in range(0, len(pairs), _PAIRS_PER_BATCH):
        batch = pairs[start : start + _PAIRS_PER_BATCH].T
        pair_sketches = sketches[batch]
        exclusive_bits = np.bitwise_count(pair_sketches & ~pair_sketches[::-1]).sum(
            axis=2, dtype=np.int64
        )
        max_overlap = (shingle_counts[batch] - exclusive_bits).min(axis=0)
        upper_bounds[start : start + _PAIRS_PER_BATCH] = max_overlap / (
            max_overlap + exclusive_bits.sum(axis=0)
        )
    return upper_bounds


def has_equal_neighbour(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once in a sorted array."""
    equals_previous = np.zeros(len(sorted_values) + 1, bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return equals_previous[1:] | equals_previous[:-1]


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of each pair of different sets as the incidence matrix times its transpose."""
    values = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    order = np.argsort(values)
    order = order[has_equal_neighbour(values[order])]
    values, set_ids = values[order], set_ids[order]
    columns = np.cumsum(np.diff(values, prepend=values[:1]) != 0)
    overlaps = np.zeros((len(sets), len(sets)))
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_BATCH):
        batch = slice(*np.searchsorted(columns, (start, start + _COLUMNS_PER_BATCH)))
        incidence = np.zeros((len(sets), columns[batch][-1] - start + 1), np.float32)
        incidence[set_ids[batch], columns[batch] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps


@dataclass(frozen=True)
class LineSimilarity:
    """Near-duplicate detection for lines, based on character shingles.

    Two lines are similar if their shingle sets of size `shingle_chars` have a Jaccard similarity of at least
    `threshold`. In a short line, one changed word alters too many shingles, so two lines of at most
    `short_line_chars` can also match on shingles of size `short_shingle_chars`. Very long lines would share those
    shorter shingles by chance.

    A pair with similarity s shares no LSH band with probability (1 - s ** rows) ** bands: by default 0.2% at 0.8,
    and three in a million at 0.9. All methods require lines that are at least one shingle long.
    """

    shingle_chars: int = 12
    threshold: float = 0.8
    bands: int = 12
    rows: int = 4
    seed: int = 0
    short_shingle_chars: int = 5
    short_line_chars: int = 256

    @cached_property
    def _permutations(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=(self.bands, self.rows), dtype=np.uint32
            )
            | 1
        )

    def _sizes(self, line: str) -> set[int]:
        """Return the shingle sizes that apply to a line."""
        extra_size = (
            self.short_shingle_chars
            if len(line) <= self.short_line_chars
            else self.shingle_chars
        )
        return {size for size in (self.shingle_chars, extra_size) if size <= len(line)}

    def buckets(self, lines: list[str], size: int | None = None) -> np.ndarray:
        """Return LSH bucket hashes, one row per line and one column per band. `size` defaults to `shingle_chars`."""
        size = size or self.shingle_chars
        lengths = np.fromiter(map(len, lines), np.int64)
        ends = np.cumsum(lengths)
        # Every second range holds shingles that cross a line boundary and is discarded.
        ranges = np.stack([ends - lengths, ends - size + 1], axis=1).ravel()[:-1]
        hashes = (window_hashes(_code_points("".join(lines)), size) >> 32).astype(
            np.uint32
        )
        minima = np.array(
            [
                np.minimum.reduceat(hashes * factor, ranges)[::2]
                for factor in self._permutations.flat
            ]
        )
        buckets = np.arange(self.bands, dtype=np.uint64)[:, None]
        for row in range(self.rows):
            buckets = (buckets * MULTIPLIER + minima[row :: self.rows]) * MULTIPLIER
        return buckets.view(np.int64).T

    def _by_size(self, lines: list[str]) -> dict[int, list[int]]:
        indices_by_size: dict[int, list[int]] = {}
        for i, line in enumerate(lines):
            for size in self._sizes(line):
                indices_by_size.setdefault(size, []).append(i)
        return indices_by_size

    def alike(self, first: str, second: str) -> bool:
        """Check whether two lines are similar, using the exact Jaccard similarity of their shingles."""
        sizes = sorted(self._sizes(first) & self._sizes(second))
        return any(_jaccard(first, second, size) >= self.threshold for size in sizes)

    def _hopeful(self, lines: list[str], pairs: np.ndarray) -> np.ndarray:
        """Return the pairs of indices into `lines` that pass the sketch prefilter, which has no false negatives."""
        is_candidate = np.zeros(len(pairs), bool)
        for size, indices in self._by_size(lines).items():
            subset_indices = np.full(len(lines), -1)
            subset_indices[indices] = np.arange(len(indices))
            in_subset = (subset_indices[pairs] >= 0).all(axis=1)
            upper_bounds = _jaccard_upper_bounds(
                [lines[i] for i in indices], subset_indices[pairs[in_subset]], size
            )
            is_candidate[in_subset] |= upper_bounds >= self.threshold
        return pairs[is_candidate]

    def each_alike(self, left_lines: list[str], right_lines: list[str]) -> np.ndarray:
        """Evaluate `alike` for a batch of pairs, comparing shingles only for those that pass the sketch prefilter."""
        is_similar = np.zeros(len(left_lines), bool)
        lines = left_lines + right_lines
        for a, b in self._hopeful(
            lines, np.arange(len(lines)).reshape(2, -1).T
        ).tolist():
            is_similar[a] = self.alike(lines[a], lines[b])
        return is_similar

    def bridges(self, members: list[dict]) -> list[tuple[int, int]]:
        """Return `component` pairs forming a spanning forest of the components linked by similar `line` values."""
        lines = [member["line"] for member in members]
        labels = np.array([member["component"] for member in members])
        candidate_indices = np.unique(
            self._hopeful(lines, np.argwhere(labels < labels[:, None]))
        )
        lines, labels = [lines[i] for i in candidate_indices], labels[candidate_indices]
        is_candidate = np.zeros((len(lines), len(lines)), bool)
        for size, indices in self._by_size(lines).items():
            hash_sets = [_shingle_hashes(lines[i], size) for i in indices]
            counts = np.array(list(map(len, hash_sets)))
            overlaps = _intersection_sizes(hash_sets)
            is_candidate[np.ix_(indices, indices)] |= (
                overlaps / (counts + counts[:, None] - overlaps) >= self.threshold
            )
        is_candidate &= labels < labels[:, None]
        edges = []
        for a, b in np.argwhere(is_candidate).tolist():
            if labels[a] != labels[b] and self.alike(lines[a], lines[b]):
                edges.append((labels[a], labels[b]))
                labels[labels == labels[b]] = labels[a]
        return edges
