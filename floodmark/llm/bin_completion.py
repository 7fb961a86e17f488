"""Bin packing for a bounded group of items: best-fit decreasing, followed by a search for fewer bins.

The search uses bin completion from Korf, "A New Algorithm for Optimal Bin Packing" (2002). The lower
bound and the dominance rule are from Martello and Toth (1990).
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

Bin = list[int]

# Step budget per bin. Once it is exhausted, the search continues with the completions found so far.
_STEPS_PER_BIN = 2_000


def pack_bins(sizes: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Return the best packing found within ``steps`` steps. It is never worse than best-fit decreasing."""
    best = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    while len(best) > lower_bound and steps > 0:
        search = _BinCompletionSearch(sizes, capacity, steps)
        improved = search.within(waste=(len(best) - 1) * capacity - sum(sizes))
        if improved is None:
            break
        best, steps = improved, search.steps
    return best


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, in decreasing size order, to the fullest bin that can hold it."""
    bins: list[Bin] = []
    bins_by_residual: dict[int, list[Bin]] = defaultdict(list)
    residual_mask = 0  # Bit r is set while some bin has residual capacity r.
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_mask |= 1 << (residual - size)
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute a lower bound on the bin count from the total size plus unavoidable waste next to large items."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = available = 0
    for residual in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= residual:
            available += small_sizes.pop()
        waste += max(0, residual - available)
        available = max(0, available - residual)
    return -(-(sum(sizes) + waste) // capacity)


class _BinCompletionSearch:
    """Depth-first search that completes one bin at each level."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self.capacity, self.steps = capacity, steps
        self.left = Counter(sizes)
        self.present = sum(
            1 << size for size in self.left
        )  # Bit s is set while an item of size s is unpacked.

    def within(self, waste: int) -> list[Bin] | None:
        """Return a packing with at most ``waste`` unused capacity, or ``None`` if none is found."""
        packed_bins: list[Bin] = []
        stack: list[Iterator[Bin]] = []
        while self.present:
            if self.steps <= 0:
                return None
            if len(stack) == len(packed_bins):
                stack.append(self._completions(waste))
            if (candidate := next(stack[-1], None)) is not None:
                packed_bins.append(candidate)
                waste -= self.capacity - sum(candidate)
                self._change(candidate, -1)
            elif packed_bins:
                stack.pop()
                waste += self.capacity - sum(packed_bins[-1])
                self._change(packed_bins.pop(), 1)
            else:
                return None
        return packed_bins

    def _change(self, sizes: Bin, delta: int) -> None:
        for size in sizes:
            self.left[size] += delta
            if self.left[size]:
                self.present |= 1 << size
            else:
                self.present ^= 1 << size

    def _completions(self, waste: int) -> Iterator[Bin]:
        """Yield undominated bins with the largest unpacked item and at most ``waste`` unused, fullest first."""
        largest = self.present.bit_length() - 1
        step_cutoff = self.steps - _STEPS_PER_BIN
        partial_fits = []
        for completion, residual in self._fillings(
            [], self.capacity - largest, largest, largest
        ):
            self.steps -= 1
            if residual <= waste and not self._is_dominated(
                largest, completion, residual
            ):
                if residual:
                    partial_fits.append((residual, completion))
                else:
                    yield [largest, *completion]
            if self.steps <= step_cutoff:
                break
        for _, completion in sorted(
            partial_fits, key=lambda fit: (fit[0], len(fit[1]))
        ):
            yield [largest, *completion]

    def _fillings(
        self, selected: Bin, residual: int, max_size: int, largest: int
    ) -> Iterator[tuple[Bin, int]]:
        """Yield every feasible extension of ``selected`` by items up to ``max_size``, with its residual capacity."""
        size_mask = self.present & ((2 << min(residual, max_size)) - 1)
        while size_mask:
            size = size_mask.bit_length() - 1
            size_mask ^= 1 << size
            for count in range(
                min(self.left[size] - (size == largest), residual // size), 0, -1
            ):
                yield from self._fillings(
                    selected + [size] * count,
                    residual - size * count,
                    size - 1,
                    largest,
                )
        yield selected, residual

    def _is_dominated(self, largest: int, completion: Bin, residual: int) -> bool:
        """Check whether an excluded item could be added, or replace part of the completion without adding waste."""
        excluded_mask = self.present
        for size, count in Counter([largest, *completion]).items():
            if count == self.left[size]:
                excluded_mask ^= 1 << size
        single_item_sums, multi_item_sums = (
            0,
            0,
        )  # Subset-sum bitsets: bit t is set if such a subset sums to t.
        for size in completion:
            multi_item_sums |= (multi_item_sums | single_item_sums) << size
            single_item_sums |= 1 << size
        if excluded_mask & multi_item_sums:
            return True
        dominating_mask = (multi_item_sums | single_item_sums | 1) << 1
        covered = 1
        while covered < residual:
            shift = min(covered, residual - covered)
            dominating_mask = dominating_mask | dominating_mask << shift
            covered = covered + shift
        return residual > 0 and bool(excluded_mask & dominating_mask)
