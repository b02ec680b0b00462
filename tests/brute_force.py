"""Brute-force reference implementations used to verify the distributed algorithms."""

import math
from collections import defaultdict
from itertools import combinations
from statistics import median_low

import numpy as np


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def similar_pairs(word_sets):
    """Return ``(a, b, similarity)`` for each pair of keys whose word sets have a Jaccard similarity of at least 0.8."""
    return [
        (a, b, len(word_sets[a] & word_sets[b]) / len(word_sets[a] | word_sets[b]))
        for a, b in combinations(sorted(word_sets), 2)
        if word_sets[a]
        and 5 * len(word_sets[a] & word_sets[b]) >= 4 * len(word_sets[a] | word_sets[b])
    ]


def price_tiers(prices):
    """Cluster prices with k-medians and return ``(tier, centre, count, min, max)`` for each non-empty tier."""

    def get_tier_prices(tier):
        return [
            price
            for price in prices
            if min(range(3), key=lambda i: abs(price - centres[i])) == tier
        ]

    centres = [
        sorted(prices)[math.ceil(len(prices) * sextile / 6) - 1]
        for sextile in (1, 3, 5)
    ]
    for _ in range(20):
        centres = [
            median_low(get_tier_prices(tier) or [centres[tier]]) for tier in range(3)
        ]
    return [
        (tier + 1, centres[tier], len(cluster), min(cluster), max(cluster))
        for tier in range(3)
        if (cluster := get_tier_prices(tier))
    ]


def weekly_index(prices):
    """Compute ``(week, product_count, index)`` from ``(product, week, price)`` by two-way fixed-effects regression."""
    weeks = sorted({row[1] for row in prices})
    products = sorted({row[0] for row in prices})
    dummies = [
        [week == w for w in weeks] + [product == p for p in products]
        for product, week, _ in prices
    ]
    effects = np.linalg.lstsq(
        np.array(dummies, float), np.log([row[2] for row in prices]), rcond=None
    )[0]
    edges = [
        (group[0][1], row[1])
        for group in group_by(prices, lambda row: row[0]).values()
        for row in group
    ]
    component_by_week = connected_components(weeks, edges)
    return [
        (
            week,
            sum(row[1] == week for row in prices),
            (
                100 * math.exp(effect - effects[0])
                if component_by_week[week] == weeks[0]
                else None
            ),
        )
        for week, effect in zip(weeks, effects, strict=False)
    ]
