"""Brute-force reference implementations of the market basket algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import combinations


def count_pairs(
    baskets: Iterable[Iterable[int]], min_support: int
) -> dict[tuple[int, int], int]:
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return {pair: count for pair, count in counts.items() if count >= min_support}


def count_sets(
    baskets: Iterable[Iterable[int]], min_support: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each itemset that appears in at least `min_support` baskets, with its support count."""
    baskets_by_item = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for item in basket:
            baskets_by_item[item].add(basket_id)

    def extend_itemset(
        prefix: list[int], candidates: list[tuple[int, set[int]]]
    ) -> Iterator[tuple[list[int], int]]:
        frequent = [
            (item, basket_ids)
            for item, basket_ids in candidates
            if len(basket_ids) >= min_support
        ]
        for position, (item, basket_ids) in enumerate(frequent):
            yield [*prefix, item], len(basket_ids)
            yield from extend_itemset(
                [*prefix, item],
                [
                    (other, basket_ids & other_ids)
                    for other, other_ids in frequent[position + 1 :]
                ],
            )

    return extend_itemset([], sorted(baskets_by_item.items()))


def iterate_page_rank(
    weights: Mapping[tuple[int, int], int], iterations: int
) -> list[tuple[int, int, float]]:
    adjacency = defaultdict(dict)
    for (src, dst), weight in weights.items():
        adjacency[src][dst] = adjacency[dst][src] = weight
    scores = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(iterations):
        score_per_weight = {
            node: scores[node] / sum(adjacency[node].values()) for node in adjacency
        }
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85
            * sum(
                score_per_weight[neighbor] * weight
                for neighbor, weight in adjacency[node].items()
            )
            for node in adjacency
        }
    return [(node, len(adjacency[node]), scores[node]) for node in adjacency]
