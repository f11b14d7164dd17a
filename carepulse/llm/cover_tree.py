"""Exact search for the largest inner products with two cover trees."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF, CHILDREN = 128, 16


@dataclass
class Node:
    """Points ``begin`` to ``end`` of the tree's order, none farther than ``radius`` from ``centre``."""

    begin: int
    end: int
    centre: np.ndarray
    radius: float
    norm: float
    children: list["Node"] = field(default_factory=list)


def cover_tree(points: np.ndarray) -> tuple[Node, np.ndarray]:
    """The root and the order of the points.

    A node's children are centred on points that lie as far apart as possible: each next centre is the point
    farthest from all before it, and every point joins its nearest centre.
    """
    order = np.arange(len(points))

    def build(begin: int, end: int, centre: np.ndarray) -> Node:
        own = points[order[begin:end]]
        nearest = np.sqrt(((own - centre) ** 2).sum(axis=1))
        node = Node(begin, end, centre, float(nearest.max()), float(np.sqrt(centre @ centre)))
        if end - begin <= LEAF or not node.radius:
            return node
        child, centres = np.zeros(end - begin, int), [centre]
        while len(centres) < CHILDREN and nearest.max() > 0:
            centres.append(own[nearest.argmax()])
            far = np.sqrt(((own - centres[-1]) ** 2).sum(axis=1))
            child[far < nearest] = len(centres) - 1
            nearest = np.minimum(nearest, far)
        order[begin:end] = order[begin:end][np.argsort(child, kind="stable")]
        bounds = begin + np.searchsorted(np.sort(child), np.arange(len(centres) + 1))
        node.children = [build(a, b, c) for a, b, c in zip(bounds, bounds[1:], centres) if b > a]
        return node

    return build(0, len(points), points[0]), order


def largest_products(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores), both (queries, k): each query's best points without itself, ties to the smaller id.

    Both arrays hold whole numbers. Missing places have the lowest possible score. A pair of nodes is left out when
    no product between their points can reach the worst kth score among the node's queries.
    """
    lowest = np.iinfo(np.int64).min
    exact = float(np.abs(queries).max()) * float(np.abs(points).max()) * queries.shape[1] < 2**53
    q_root, q_order = cover_tree(queries.astype(float))
    p_root, p_order = cover_tree(points.astype(float))
    kind = np.float64 if exact else np.int64
    q, q_ids, p, p_ids = queries[q_order].astype(kind), query_ids[q_order], points[p_order].astype(kind), ids[p_order]
    scores, found = np.full((len(q), k), lowest), np.full((len(q), k), np.iinfo(np.int64).max)

    def bound(a: Node, b: Node) -> float:
        most = a.centre @ b.centre + a.norm * b.radius + b.norm * a.radius + a.radius * b.radius
        return most + 1e-9 * abs(most) + 1

    def compare(a: Node, b: Node) -> None:
        rows, cols = slice(a.begin, a.end), slice(b.begin, b.end)
        made = (q[rows] @ p[cols].T).astype(np.int64)
        made[q_ids[rows, None] == p_ids[None, cols]] = lowest
        useful = (made >= scores[rows, -1:]).any(axis=0)
        if not useful.any():
            return
        made, near_ids = made[:, useful], p_ids[cols][useful]
        all_scores = np.concatenate([scores[rows], made], axis=1)
        all_ids = np.concatenate([found[rows], np.where(made == lowest, np.iinfo(np.int64).max, near_ids)], axis=1)
        best = np.lexsort((all_ids, -all_scores.astype(float) if exact else ~all_scores), axis=1)[:, :k]
        scores[rows], found[rows] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)

    pairs = [(q_root, p_root)]
    while pairs:
        a, b = pairs.pop()
        if bound(a, b) < scores[a.begin:a.end, -1].min():
            continue
        if b.children and (b.radius >= a.radius or not a.children):
            pairs += sorted(((a, c) for c in b.children), key=lambda pair: bound(*pair))
        elif a.children:
            pairs += [(c, b) for c in a.children]
        else:
            compare(a, b)
    back = np.argsort(q_order)
    return found[back], scores[back]
