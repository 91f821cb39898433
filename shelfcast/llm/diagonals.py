"""Align two tokenizations of the same bytes using diagonal run skipping.

Each side is an ascending array of token end offsets. While token `i` of A ends at the same offset as token
`i + shift` of B, the tokens match one-to-one along a diagonal, and probes of doubling width skip that run. Where they
diverge, the side that is behind advances until the end offsets match again, which closes an irregular group and
gives the new shift.

The scan starts from many shared boundaries at once and advances these lanes in lockstep, so NumPy can vectorize it.
"""

from typing import NamedTuple

import numpy as np

# Token stride between lane starts, used where the boundary is shared. Prime, to avoid aliasing with periodic text.
TOKENS_PER_LANE = 61


class Alignment(NamedTuple):
    """Token indices into A and B. The links are the pairs of overlapping tokens, in no particular order."""

    last_a: np.ndarray
    last_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Alignment:
    """Return the last tokens of each aligned group, and all links. Both sides must end at the same offset."""
    is_last_a = np.ones(len(ends_a), bool)
    is_last_b = np.ones(len(ends_b), bool)
    inner_a, inner_b = [], []
    pos, shift, stop = _split_into_lanes(ends_a, ends_b)
    while len(pos):
        pos = _skip_one_to_one(ends_a, ends_b, pos, shift, stop)
        unfinished = np.flatnonzero(pos < stop)
        pos = pos[unfinished]
        shift = shift[unfinished]
        stop = stop[unfinished]

        lanes = np.arange(len(pos))
        a = pos.copy()
        b = pos + shift
        while len(lanes):
            inner_a.append(a)
            inner_b.append(b)
            a_is_behind = ends_a[a] < ends_b[b]
            is_last_a[a], is_last_b[b] = ~a_is_behind, a_is_behind
            a, b = a + a_is_behind, b + ~a_is_behind
            pos[lanes], shift[lanes] = a + 1, b - a
            misaligned = np.flatnonzero(ends_a[a] != ends_b[b])
            lanes = lanes[misaligned]
            a = a[misaligned]
            b = b[misaligned]

    last_a = np.flatnonzero(is_last_a)
    last_b = np.flatnonzero(is_last_b)
    return Alignment(
        last_a,
        last_b,
        np.concatenate([last_a, *inner_a]),
        np.concatenate([last_b, *inner_b]),
    )


def _split_into_lanes(
    ends_a: np.ndarray, ends_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each lane's start index in A, its initial shift and its exclusive stop index."""
    seeds_a = np.arange(TOKENS_PER_LANE - 1, len(ends_a), TOKENS_PER_LANE)
    seeds_b = np.searchsorted(ends_b, ends_a[seeds_a])
    is_shared = ends_b[seeds_b] == ends_a[seeds_a]
    starts = seeds_a[is_shared] + 1
    return (
        np.append(0, starts),
        np.append(0, (seeds_b - seeds_a)[is_shared]),
        np.append(starts, len(ends_a)),
    )


def _skip_one_to_one(
    ends_a: np.ndarray,
    ends_b: np.ndarray,
    pos: np.ndarray,
    shift: np.ndarray,
    stop: np.ndarray,
) -> np.ndarray:
    """Return the index of each lane's next off-diagonal token, or an index at or beyond `stop` if there is none.

    A probe compares every end offset it skips, because two irregular groups may cancel out and restore the shift.
    """
    pos, lanes, width = pos.copy(), np.flatnonzero(pos < stop), 2
    while len(lanes):
        probe = pos[lanes] + np.arange(width)[:, None]
        matches = ends_a.take(probe, mode="clip") == ends_b.take(
            probe + shift[lanes], mode="clip"
        )
        for row in range(1, width):
            matches[row] &= matches[row - 1]
        next_pos = probe[0] + matches.sum(axis=0)
        pos[lanes] = next_pos
        lanes = lanes[matches[-1] & (next_pos < stop[lanes])]
        width = 2 * width
    return pos
