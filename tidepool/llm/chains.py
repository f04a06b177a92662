"""Forward and backward recursions over many label chains at once.

The chains of a batch are laid out by time step, longest chain first, so that
one step of the recursion is one small matrix product over all chains that are
still running.  Both the word-level language model of ``language_id`` and the
hidden Markov model of ``markov_lm`` use it.
"""

from __future__ import annotations

import numpy as np


class Chains:
    """Token codes of several chains, ordered by time step."""

    def __init__(self, codes: np.ndarray, lengths: np.ndarray) -> None:
        """codes: all chains one after another; lengths: of each, at least 1."""
        self.lengths = lengths
        self.starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        rank = np.empty(len(lengths), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        running = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        self.steps = np.concatenate(([0], np.cumsum(running)))
        step = np.arange(len(codes)) - np.repeat(self.starts, lengths)
        self.place = self.steps[step] + np.repeat(rank, lengths)
        self.codes = np.empty_like(codes)
        self.codes[self.place] = codes

    def forward(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray, keep: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Natural log of each chain's total weight; with ``keep`` also the
        scaled forward weights and the scale of every token.

        start: (states,), move: (states, states), emit: (codes, states).
        """
        scales = np.empty(len(self.codes), emit.dtype)
        kept = np.empty((len(self.codes) if keep else 0, len(start)), emit.dtype)
        now = None
        for lo, hi in zip(self.steps[:-1], self.steps[1:]):
            now = np.broadcast_to(start, (hi - lo, len(start))) if now is None else now[: hi - lo] @ move
            now = now * emit[self.codes[lo:hi]]
            total = now.sum(axis=1)
            now /= total[:, None]
            scales[lo:hi] = total
            if keep:
                kept[lo:hi] = now
        logs = np.log(scales.astype(np.float64))[self.place]
        return np.add.reduceat(logs, self.starts), kept, scales

    def posteriors(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Log weight of each chain, the state probabilities of every token
        (in the order of ``self.codes``), the expected moves between states,
        and the expected first states."""
        logs, seen, scales = self.forward(start, move, emit, keep=True)
        moves = np.zeros((len(start), len(start)))
        after = None
        for k in range(len(self.steps) - 2, -1, -1):
            lo, hi = self.steps[k], self.steps[k + 1]
            back = np.ones((hi - lo, len(start)), emit.dtype)
            if after is not None:
                n = len(after)
                moves += seen[lo : lo + n].T @ after
                back[:n] = after @ move.T
            after = back * emit[self.codes[lo:hi]] / scales[lo:hi, None]
            seen[lo:hi] *= back
        return logs, seen, moves * move, seen[: self.steps[1]].sum(axis=0)

    def by_chain(self, values: np.ndarray) -> np.ndarray:
        """Sums over each chain of values given in the order of ``self.codes``."""
        return np.stack([np.add.reduceat(column[self.place], self.starts) for column in values.T], axis=1)


def spans(lengths: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Cut a batch of chains into runs of about ``most`` tokens each."""
    group = np.cumsum(lengths) // most
    cuts = np.flatnonzero(np.diff(group)) + 1
    edges = [0, *cuts.tolist(), len(lengths)]
    return [(a, b) for a, b in zip(edges[:-1], edges[1:]) if b > a]
