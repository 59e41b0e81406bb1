"""Brute-force reference implementations of the iterative operators."""

import math
from fractions import Fraction


def clipped(values: list[int]) -> tuple:
    remaining, iterations = values, 0
    while True:
        mean = Fraction(sum(remaining), len(remaining))
        variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            return (
                len(values),
                len(remaining),
                iterations,
                float(mean),
                math.sqrt(variance),
                min(remaining),
                max(remaining),
            )
        remaining, iterations = inliers, iterations + 1


def find_connected_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return set(map(frozenset, components.values()))
