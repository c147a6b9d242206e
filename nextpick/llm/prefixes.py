"""Prefix filtering with k-wise signatures (Wang et al., "Local Similarity Search for Unstructured Text", 2016).

Tokens are sorted by ascending frequency and bucketed into frequency classes. A rare token is a signature
on its own. Frequent tokens would match too many sets, so class k uses combinations of k tokens, and the
prefix is extended to compensate. Each class is hash-partitioned into groups to limit the number of combinations.

Two sets with no common signature share fewer than k prefix tokens in any group, so each token after a
group's first k - 1 guarantees one more mismatch (a token missing from the other set). The prefix ends once
the mismatches exceed what the threshold allows, so sets that meet the threshold always share a signature.
"""

from dataclasses import dataclass

import numpy as np

from nextpick.llm.shingles import mix_hash64
from nextpick.llm.texts import concat_ranges, find_run_bounds


@dataclass(frozen=True)
class PrefixScheme:
    """Generates prefix signatures for a Jaccard similarity threshold of ``percent``.

    A token that occurs in at least ``2 ** class_floors[k - 2]`` documents has class k or higher.
    """

    percent: int = 80
    class_floors: tuple[int, ...] = (5, 14)

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError(f"percent must lie from 1 to 100, got {self.percent}")

    @property
    def top_class(self) -> int:
        """The highest frequency class in use.

        Each class-k group has k - 1 tokens that guarantee no mismatch, and their total must stay below the
        minimum overlap. Lower thresholds mean longer prefixes and more groups, so they support fewer classes.
        """
        classes = range(1, len(self.class_floors) + 2)
        return max(
            k
            for k in classes
            if sum(range(k)) * (100 - self.percent) < 2 * self.percent
        )

    def signatures(
        self, size: int, shared_tokens: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the signatures for a set of ``size`` tokens, given its ``shared_tokens`` in global order.

        Larger sets need more groups, but both sets in a pair must use the same number. That number depends on
        the level, floor(log2) of the smaller set's size, so signatures are generated for every level a match could have.
        """
        min_overlap = -(-self.percent * size // 100)
        # Tokens unique to this set sort first, and each already counts as a mismatch.
        required_mismatches = len(shared_tokens) - min_overlap + 1
        classes = 1 + np.searchsorted(
            self.class_floors[: self.top_class - 1], frequencies, side="right"
        )
        levels = (
            range(min_overlap.bit_length() - 1, size.bit_length())
            if required_mismatches > 0
            else ()
        )
        return np.concatenate(
            [
                shared_tokens[:0],
                *(
                    self._at_level(level, shared_tokens, classes, required_mismatches)
                    for level in levels
                ),
            ]
        )

    def _at_level(
        self,
        level: int,
        tokens: np.ndarray,
        classes: np.ndarray,
        required_mismatches: int,
    ) -> np.ndarray:
        # Use one group per two mismatches allowed for the smallest set at this level.
        n_groups = (100 - self.percent) * (1 << level) // 200
        if n_groups == 0:
            return mix_hash64(tokens[:required_mismatches] + np.uint64(level))
        groups = classes * n_groups + (tokens % np.uint64(n_groups)).astype(np.int64)
        group_order = np.argsort(groups, kind="stable")
        group_sizes = np.diff(find_run_bounds(groups[group_order]))
        adds_mismatch = np.empty(len(tokens), bool)
        adds_mismatch[group_order] = (
            concat_ranges(np.ones_like(group_sizes), group_sizes)
            >= classes[group_order]
        )
        prefix = group_order[
            group_order
            <= np.searchsorted(np.cumsum(adds_mismatch), required_mismatches)
        ]
        return mix_hash64(
            _combination_sums(tokens[prefix], groups[prefix], classes[prefix])
            + np.uint64(level)
        )


def _combination_sums(
    tokens: np.ndarray, groups: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return the sum of every k-token combination within each class-k group. Tokens must be sorted by group."""
    group_ends = np.searchsorted(groups, groups, side="right")
    sums = tokens
    last_indices = np.arange(len(tokens))
    complete_sums = []
    while len(last_indices):
        is_complete = classes[last_indices] == len(complete_sums) + 1
        complete_sums.append(sums[is_complete])
        n_extensions = np.where(
            is_complete, 0, group_ends[last_indices] - last_indices - 1
        )
        last_indices = concat_ranges(last_indices + 1, n_extensions)
        sums = np.repeat(sums, n_extensions) + tokens[last_indices]
    return np.concatenate(complete_sums)
