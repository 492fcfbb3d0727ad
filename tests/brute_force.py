"""Brute-force reference implementations for verifying the distributed algorithms."""

from collections import defaultdict
from itertools import combinations

import pandas as pd


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        curr_row = [i]
        for j, char_b in enumerate(b):
            curr_row.append(
                min(
                    curr_row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (char_a != char_b),
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def near_pairs(texts: list[tuple[str, str]]) -> list[tuple]:
    """Return ``(group, a, b, distance)`` for each pair in a group within edit distance 2."""
    groups = defaultdict(list)
    for group, text in sorted(texts):
        groups[group].append(text)
    return [
        (group, a, b, distance)
        for group, members in groups.items()
        for a, b in combinations(members, 2)
        if abs(len(a) - len(b)) <= 2 and (distance := edit_distance(a, b)) <= 2
    ]


def component_roots(edges: list[tuple]) -> list[tuple]:
    """Pair each non-root node with its root, the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]


def team_totals(parents: dict, weights: dict) -> list[tuple]:
    """Return each node with its team size, total weight, depth and whether it is in a cycle."""
    teams = {node: {} for node in parents}
    for member in parents:
        node, depth = member, 0
        while node is not None and member not in teams[node]:
            teams[node][member] = depth
            node, depth = parents[node], depth + 1
    return [
        (
            node,
            len(team),
            sum(map(weights.get, team)),
            max(team.values()),
            parents[node] in team,
        )
        for node, team in teams.items()
    ]


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    ranks = scores.fillna(float("-inf")).rank()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )
