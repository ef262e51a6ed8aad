"""Brute-force reference implementations shared by several tests."""

from collections.abc import Iterable


def smallest_connected(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def local_alignment_score(left: list, right: list) -> int:
    """Compute the Smith-Waterman score cell by cell, with 2 for a match and -1 for a mismatch or gap."""
    best_score, prev_row = 0, [0] * (len(right) + 1)
    for left_token in left:
        row = [0]
        for j, right_token in enumerate(right):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if left_token == right_token else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score
