"""A frequency-class tree for hierarchical softmax, with one leaf per symbol for a vocabulary of any size."""

from typing import NamedTuple, Self

import numpy as np

from riskloom.llm.batches import lengths_to_offsets

_BITS_PER_LEVEL = 5
BRANCHING_FACTOR = 2**_BITS_PER_LEVEL

_EVEN, _ROOT = 0, 1


class ClassTree(NamedTuple):
    """A tree whose root partitions the symbols into classes at the offsets in ``starts``.

    Each class is a subtree with ``depths`` levels and ``BRANCHING_FACTOR`` branches per node. A row of ``priors`` holds
    each branch's fraction of the node's mass, and ``children`` holds the row indices of the child nodes. Nodes whose
    symbols all have equal mass share a single uniform row, so the tree size scales with the number of distinct masses
    rather than the vocabulary size.
    """

    starts: np.ndarray
    depths: np.ndarray
    priors: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, masses: np.ndarray, run_lengths: np.ndarray) -> Self:
        """Build a tree from run-length encoded masses: ``run_lengths[i]`` consecutive symbols each have ``masses[i]``."""
        offsets = lengths_to_offsets(run_lengths)
        cum_mass = np.append(0, np.cumsum(masses * run_lengths))
        starts, depths = _partition_into_classes(offsets, cum_mass)
        branch_masses = [np.ones((1, BRANCHING_FACTOR))]
        children = [np.full((1, BRANCHING_FACTOR), _EVEN)]
        lower_bounds = starts[None]
        spans = BRANCHING_FACTOR ** depths[None]
        last_row = _ROOT
        while len(lower_bounds):
            branch_masses.append(
                np.interp(lower_bounds + spans, offsets, cum_mass)
                - np.interp(lower_bounds, offsets, cum_mass)
            )
            nonuniform = offsets.searchsorted(
                lower_bounds, "right"
            ) < offsets.searchsorted(lower_bounds + spans)
            children.append(
                np.where(
                    nonuniform,
                    last_row + nonuniform.cumsum().reshape(nonuniform.shape),
                    _EVEN,
                )
            )
            last_row += nonuniform.sum()
            spans = np.repeat(
                spans[nonuniform][:, None] // BRANCHING_FACTOR, BRANCHING_FACTOR, axis=1
            )
            lower_bounds = lower_bounds[nonuniform][:, None] + spans * np.arange(
                BRANCHING_FACTOR
            )
        priors = np.vstack(branch_masses)
        return cls(
            starts,
            depths,
            (priors / priors.sum(axis=1, keepdims=True)).astype(np.float32),
            np.vstack(children),
        )

    def choices(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the input index, node, ``priors`` row and branch for each step of each symbol's root-to-leaf path."""
        branches = self.starts.searchsorted(symbols, "right") - 1
        leaf_offsets = symbols - self.starts.take(branches)
        shifts = _BITS_PER_LEVEL * self.depths.take(branches)
        indices = np.arange(len(symbols))
        nodes = np.zeros_like(branches)
        rows = np.full_like(branches, _ROOT)
        steps = [(indices, nodes, rows, branches)]
        while len(active := np.flatnonzero(shifts)):
            indices = indices.take(active)
            shifts = shifts.take(active) - _BITS_PER_LEVEL
            nodes = (nodes * BRANCHING_FACTOR + branches).take(active) + 1
            rows = self.children.take((rows * BRANCHING_FACTOR + branches).take(active))
            branches = leaf_offsets.take(indices) >> shifts & BRANCHING_FACTOR - 1
            steps.append((indices, nodes, rows, branches))
        return tuple(map(np.concatenate, zip(*steps, strict=True)))


def _partition_into_classes(
    offsets: np.ndarray, cum_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and depth of each class.

    A class is deepened until it holds at least half the average remaining mass per class. The last class takes all
    remaining symbols.
    """
    start, depths = 0, []
    for n_remaining in range(BRANCHING_FACTOR, 0, -1):
        start_mass = np.interp(start, offsets, cum_mass)
        depth = 0
        target_mass = (
            start_mass + (cum_mass[-1] - start_mass) / n_remaining / 2
            if n_remaining > 1
            else np.inf
        )
        while (end := start + BRANCHING_FACTOR**depth) < offsets[-1] and np.interp(
            end, offsets, cum_mass
        ) < target_mass:
            depth += 1
        start = end
        depths.append(depth)
    return lengths_to_offsets(BRANCHING_FACTOR ** np.array(depths))[:-1], np.array(
        depths
    )
