"""Bin packing of one shard by bin completion (Korf, *A New Algorithm for Optimal Bin Packing*).

Items are identified only by size. Sets of sizes and sums are stored as Python integer bitsets.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

Bin = tuple[int, ...]


class _StepLimitExceeded(Exception):
    pass


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _iter_set_bits_desc(bits: int, low: int, high: int) -> Iterator[int]:
    """Yield the positions of set bits from ``high`` down to ``low``, inclusive."""
    bits &= (2 << high) - 1
    while (position := bits.bit_length() - 1) >= max(low, 0):
        yield position
        bits ^= 1 << position


def best_fit_decreasing(size_counts: Mapping[int, int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins_by_residual = defaultdict(list)
    residual_bits = 0
    for size in sorted(Counter(size_counts).elements(), reverse=True):
        residual, items = capacity, []
        if residual_bits >> size:
            residual = size + _lowest_set_bit(residual_bits >> size)
            items = bins_by_residual[residual].pop()
            residual_bits ^= (not bins_by_residual[residual]) << residual
        items.append(size)
        bins_by_residual[residual - size].append(items)
        residual_bits |= 1 << residual - size
    return [tuple(items) for bins in bins_by_residual.values() for items in bins]


def bin_count_lower_bound(size_counts: Mapping[int, int], capacity: int) -> int:
    """Return a lower bound on the bin count, from total item size plus unavoidable waste."""
    waste = carry = 0
    for residual in range(1, (capacity + 1) // 2):
        carry += residual * (
            size_counts.get(residual, 0) - size_counts.get(capacity - residual, 0)
        )
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return -(-(sum(size * n for size, n in size_counts.items()) + waste) // capacity)


class _BinCompletionSearch:
    """Depth-first branch and bound that fills one bin per level.

    While one of its generators is suspended, the items it yielded are removed from ``stock``, the
    count of unpacked items by size.
    """

    def __init__(self, size_counts: Mapping[int, int], capacity: int, steps: int):
        self.stock = Counter(size_counts)
        self.capacity = capacity
        self.steps = steps
        self.sizes = sum(1 << size for size, n in size_counts.items() if n)
        self.total = sum(size * n for size, n in size_counts.items())
        self.best = best_fit_decreasing(size_counts, capacity)
        self.path: list[Bin] = []

    def run(self, target_bins: int) -> None:
        """Improve ``best`` until it has ``target_bins`` bins or is proven optimal."""
        stack = [self._completions(0)]
        while stack and len(self.best) > target_bins:
            del self.path[len(stack) - 1 :]
            items, waste = next(stack[-1], ((), 0))
            if not items:
                stack.pop()
                continue
            self.path.append(items)
            if self.sizes:
                stack.append(self._completions(waste))
            else:
                self.best = list(self.path)

    def _move(self, size: int, delta: int) -> None:
        self.steps -= 1
        if self.steps < 0:
            raise _StepLimitExceeded
        if not self.stock[size] or self.stock[size] == -delta:
            self.sizes ^= 1 << size
        self.stock[size] += delta

    def _completions(self, waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield each undominated bin containing the largest item, with the cumulative waste.

        The fullest bins come first. Ties favour fewer, larger items, which saves the small ones
        for later bins. Iteration stops once the waste is too high to improve on the incumbent.
        """
        largest = self.sizes.bit_length() - 1
        residual = self.capacity - largest
        self._move(largest, -1)
        for subset_sum in self._sums(residual):
            total_waste = waste + residual - subset_sum
            if self.total + total_waste > (len(self.best) - 1) * self.capacity:
                break
            for n_items in range(
                -(-subset_sum // largest),
                subset_sum // max(_lowest_set_bit(self.sizes), 1) + 1,
            ):
                for subset in self._fillings(subset_sum, n_items, 1):
                    if not self._is_dominated(subset, residual - subset_sum):
                        yield (largest, *subset), total_waste
        self._move(largest, +1)

    def _sums(self, residual: int) -> Iterator[int]:
        """Yield the subset sums of unpacked items up to ``residual``, in descending order."""
        sums = 1
        mask = (2 << residual) - 1
        max_sum = residual
        for size in _iter_set_bits_desc(self.sizes, 1, residual):
            for _ in range(min(self.stock[size], residual // size)):
                sums |= sums << size & mask
            if max_sum == residual and sums >> residual:
                max_sum -= 1
                yield residual
        yield from _iter_set_bits_desc(sums, 0, max_sum)

    def _fillings(self, total: int, n_items: int, min_size: int) -> Iterator[Bin]:
        """Yield subsets of ``n_items`` items, each at least ``min_size``, that sum to ``total``."""
        if not n_items:
            yield ()
            return
        min_size = max(min_size, total - (n_items - 1) * (self.sizes.bit_length() - 1))
        for smallest in _iter_set_bits_desc(self.sizes, min_size, total // n_items):
            self._move(smallest, -1)
            for others in self._fillings(total - smallest, n_items - 1, smallest):
                yield (*others, smallest)
            self._move(smallest, +1)

    def _is_dominated(self, subset: Bin, slack: int) -> bool:
        """Check whether an unpacked item could be added, or replace items of no greater total size.

        Swapping an item for one of the same size does not count.
        """
        item_sizes = multi_item_sums = 0
        for size in subset:
            multi_item_sums |= (multi_item_sums | item_sizes) << size
            item_sizes |= 1 << size
        size_ranges = [
            (total, slack + 1)
            for total in _iter_set_bits_desc(multi_item_sums, 0, self.capacity)
        ]
        size_ranges += [(total + 1, slack) for total in (0, *subset)]
        return any(
            self.sizes >> min_size & (1 << width) - 1 for min_size, width in size_ranges
        )


def complete_bins(
    size_counts: Mapping[int, int], capacity: int, steps: int
) -> list[Bin]:
    """Pack items, given as counts by size, into as few bins as the search can find.

    The result is optimal if the search finishes within ``steps``. Otherwise best-fit decreasing
    completes the current branch, and the better of that packing and the incumbent is returned.
    """
    search = _BinCompletionSearch(size_counts, capacity, steps)
    try:
        search.run(bin_count_lower_bound(size_counts, capacity))
    except _StepLimitExceeded:
        remaining = Counter(size_counts) - Counter(
            size for items in search.path for size in items
        )
        return min(
            search.best, search.path + best_fit_decreasing(remaining, capacity), key=len
        )
    return search.best
