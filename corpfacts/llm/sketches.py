"""SetSketch registers: mergeable, locality-sensitive summaries of hash sets.

Every element of a set yields one exponential variate per register; a register keeps
the smallest, on an exponentially spaced scale and cut to 16 bits.  Two sets agree in
a register about as often as their Jaccard similarity, and the registers of a union
are the larger ones of its parts.
"""

from __future__ import annotations

import math

import numpy as np

from corpfacts.llm.shingles import mix

BASE = 1.0005
LARGEST = 65535
OFFSET = 3.0  # registers hold variates up to e**OFFSET; for one element more is unheard of


def sketch_sets(sets: list[np.ndarray], registers: int) -> np.ndarray:
    """One row of registers for each set of 64-bit hashes; an empty set has zeros.

    An element's variates come in ascending order, each for a random register (a
    Poisson process, split evenly), so it drops out as soon as its next one exceeds
    every minimum of its set.
    """
    sizes = np.array([len(one) for one in sets], dtype=np.int64)
    smallest = np.full((len(sets), registers), np.inf)
    owner = np.repeat(np.arange(len(sets)), sizes)
    elements = np.concatenate([np.empty(0, dtype=np.uint64), *sets])
    reached, step = np.zeros(len(elements)), 0
    while len(elements):
        step += 1
        drawn = mix(elements + np.uint64(step * 0xD1342543DE82EF95 % (1 << 64)))
        reached -= np.log(((drawn >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53) / registers
        register = ((mix(drawn) >> np.uint64(32)) * np.uint64(registers)) >> np.uint64(32)
        np.minimum.at(smallest.reshape(-1), owner * registers + register.astype(np.int64), reached)
        if step < 4 or step % 8 == 0:
            going = reached < smallest.max(axis=1)[owner]
            elements, owner, reached = elements[going], owner[going], reached[going]
    with np.errstate(divide="ignore"):
        levels = np.floor((OFFSET - np.log(smallest)) / math.log(BASE)) + 1
    return np.clip(levels, 0, LARGEST).astype(np.uint16)


def _slope(share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """p(x) = -log_b(1 - x (b-1)/b), the chance that a register is larger, and p'(x)."""
    factor = (BASE - 1) / BASE
    rest = 1 - share * factor
    return -np.log(rest) / math.log(BASE), factor / rest / math.log(BASE)


def _plausible(larger: np.ndarray, equal: np.ndarray, registers: int, sizes: np.ndarray,
               other_sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Is the joint maximum-likelihood estimate of two sets at least ``similarity``?

    The likelihood of (registers larger, smaller, equal) is concave in the Jaccard
    similarity, so its slope at ``similarity`` tells on which side the maximum lies.
    """
    share = sizes / (sizes + other_sizes)
    possible = np.minimum(share, 1 - share) / np.maximum(share, 1 - share) >= similarity
    up, up_slope = _slope(np.maximum(share - (1 - share) * similarity, 1e-12))
    down, down_slope = _slope(np.maximum(1 - share - share * similarity, 1e-12))
    slope = (-larger * (1 - share) * up_slope / up
             - (registers - larger - equal) * share * down_slope / down
             + equal * ((1 - share) * up_slope + share * down_slope)
             / np.maximum(1 - up - down, 1e-12))
    return possible & (slope >= 0)


def plausible_pairs(registers: np.ndarray, sizes: np.ndarray, others: np.ndarray,
                    other_sizes: np.ndarray, similarity: float) -> np.ndarray:
    """For each row: may the two sets be as similar as ``similarity``?"""
    return _plausible(np.count_nonzero(registers > others, axis=1),
                      np.count_nonzero(registers == others, axis=1),
                      registers.shape[1], sizes, other_sizes, similarity)


def plausibly_similar(registers: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Matrix: which sets of a group may be as similar as ``similarity``?"""
    larger = np.empty((len(registers), len(registers)))
    equal = np.empty_like(larger)
    for row, own in enumerate(registers):
        larger[row] = np.count_nonzero(own > registers, axis=1)
        equal[row] = np.count_nonzero(own == registers, axis=1)
    return _plausible(larger, equal, registers.shape[1], sizes[:, None], sizes[None, :], similarity)
