"""Dual-tree maximum inner product search between sparse items and batches of sparse documents.

Items and documents each form a tree whose nodes hold the element-wise maximum of their descendants. Values are
non-negative, so the inner product of two nodes is an upper bound for every item-document pair below them. If it is
less than the minimum k-th best score among those items, all of the pairs are pruned without affecting the result.
"""

from dataclasses import dataclass

import numpy as np

from lineloom.llm.columns import lengths_to_offsets

_ITEM_FAN_OUT = 4
_DOCUMENT_FAN_OUT = 8
_SPLITS = 3
_NO_DOCUMENT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix of positive integers with no empty rows. Row ``i`` has the entries ``starts[i]:starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.starts))

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at ``indices``, in that order."""
        sizes = self.starts[indices + 1] - self.starts[indices]
        starts = lengths_to_offsets(sizes)
        entries = np.repeat(self.starts[indices] - starts[:-1], sizes) + np.arange(
            starts[-1]
        )
        return SparseRows(starts, self.columns[entries], self.values[entries])

    def maxima(self, group_size: int) -> "SparseRows":
        """Return the column-wise maximum of each group of ``group_size`` consecutive rows."""
        num_columns = int(self.columns.max()) + 1
        keys = self.owners() // group_size * num_columns + self.columns
        order = np.argsort(keys, kind="stable")
        run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        parents, columns = np.divmod(keys[order[run_starts]], num_columns)
        return SparseRows(
            lengths_to_offsets(np.bincount(parents)),
            columns,
            np.maximum.reduceat(self.values[order], run_starts),
        )


def _order_by_similarity(rows: SparseRows) -> np.ndarray:
    """Return a sort order that keeps bounds tight: by the columns that split the rows most evenly, then by entry count."""
    imbalance = np.abs(2 * np.bincount(rows.columns) - len(rows))
    split_columns = np.argsort(imbalance, kind="stable")[:_SPLITS]
    bits = np.zeros(len(imbalance), np.int64)
    bits[split_columns] = 1 << np.arange(len(split_columns))[::-1]
    return np.lexsort(
        (np.diff(rows.starts), np.add.reduceat(bits[rows.columns], rows.starts[:-1]))
    )


class MaxTree:
    """A tree of maxima. ``levels[0]`` holds the rows in ``order``; each higher node covers up to ``fan_out`` children."""

    def __init__(self, rows: SparseRows, fan_out: int = _ITEM_FAN_OUT):
        self.fan_out = fan_out
        self.order = _order_by_similarity(rows)
        self.levels = [rows.take(self.order)]
        while len(self.levels) == 1 or len(self.levels[-1]) > 1:
            self.levels.append(self.levels[-1].maxima(fan_out))
        self.height = len(self.levels) - 1

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Return the child indices of the given nodes."""
        child_indices = np.add.outer(
            nodes * self.fan_out, np.arange(self.fan_out)
        ).ravel()
        return child_indices[child_indices < len(self.levels[level - 1])]


class DualTreeSearch:
    """Find the top ``k`` documents for every item, over any number of batches with ``num_columns`` columns.

    Documents that score below an item's entry in ``min_scores`` are excluded for that item. ``scored`` counts the
    pairs that were not pruned.
    """

    def __init__(
        self, items: MaxTree, num_columns: int, k: int, min_scores: np.ndarray
    ):
        self._items, self.scored = items, 0
        self._dense = np.zeros((num_columns, _DOCUMENT_FAN_OUT), np.int64)
        self._scores = np.repeat(min_scores[items.order, None], k, axis=1)
        self._holders = np.full_like(self._scores, _NO_DOCUMENT)
        self._weakest = [
            np.full(-(-len(level) // items.fan_out) * items.fan_out, _NO_DOCUMENT)
            for level in items.levels
        ]
        self._raise_thresholds(np.arange(len(min_scores)))

    def search(
        self, documents: SparseRows
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item indices, document indices and scores of the pairs that enter the running top ``k``.

        Ties go to the earlier row within a batch, and to the current batch over earlier ones. The combined results
        of all batches therefore contain the top ``k`` under any tie-breaking order that each batch is sorted by.
        """
        self._holders[:] = _NO_DOCUMENT
        doc_tree = MaxTree(documents, _DOCUMENT_FAN_OUT)
        self._visit(
            self._items.height, np.array([0]), doc_tree, doc_tree.height, np.array([0])
        )
        items, ranks = np.nonzero(self._holders != _NO_DOCUMENT)
        return (
            self._items.order[items],
            self._holders[items, ranks],
            self._scores[items, ranks],
        )

    def _visit(
        self,
        item_level: int,
        item_nodes: np.ndarray,
        doc_tree: MaxTree,
        doc_level: int,
        doc_node: np.ndarray,
    ) -> None:
        """Compute bounds between item nodes and one document node's children, and recurse into the unpruned pairs.

        Item nodes are expanded before document nodes, so individual items can still prune groups of documents.
        """
        children = doc_tree.children(doc_level, doc_node)
        maxima = doc_tree.levels[doc_level - 1].take(children)
        self._dense[maxima.columns, maxima.owners()] = maxima.values
        item_nodes, bounds = self._hopeful(item_level, item_nodes, len(children))
        while len(item_nodes) and item_level > max(doc_level - 2, 0):
            item_nodes = self._items.children(item_level, item_nodes)
            item_level = item_level - 1
            item_nodes, bounds = self._hopeful(item_level, item_nodes, len(children))
        self._dense[maxima.columns] = 0

        if doc_level == 1:
            self._admit(item_nodes, bounds, doc_tree.order[children])
            return
        for child in np.argsort(-bounds.sum(axis=0, dtype=float)):
            candidates = item_nodes[
                bounds[:, child] >= self._weakest[item_level][item_nodes]
            ]
            if len(candidates):
                self.scored += len(candidates) * _DOCUMENT_FAN_OUT * (doc_level == 2)
                self._visit(
                    item_level,
                    candidates,
                    doc_tree,
                    doc_level - 1,
                    children[child, None],
                )

    def _hopeful(
        self, level: int, nodes: np.ndarray, num_children: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item nodes whose threshold is met by any child's bound, with their bounds for all children."""
        rows = self._items.levels[level].take(nodes)
        products = self._dense.take(rows.columns, axis=0) * rows.values[:, None]
        bounds = np.add.reduceat(products, rows.starts[:-1])[:, :num_children]
        is_candidate = bounds.max(axis=1) >= self._weakest[level][nodes]
        return nodes[is_candidate], bounds[is_candidate]

    def _admit(
        self, items: np.ndarray, scores: np.ndarray, documents: np.ndarray
    ) -> None:
        if len(items):
            doc_indices = np.hstack(
                [self._holders[items], np.broadcast_to(documents, scores.shape)]
            )
            scores = np.hstack([self._scores[items], scores])
            top_k = (
                np.arange(len(items))[:, None],
                np.lexsort((doc_indices, -scores))[:, : self._scores.shape[1]],
            )
            self._scores[items], self._holders[items] = (
                scores[top_k],
                doc_indices[top_k],
            )
            self._raise_thresholds(items)

    def _raise_thresholds(self, nodes: np.ndarray) -> None:
        self._weakest[0][nodes] = self._scores[nodes, -1]
        for child_thresholds, parent_thresholds in zip(
            self._weakest, self._weakest[1:]
        ):
            nodes = nodes // self._items.fan_out
            parent_thresholds[nodes] = child_thresholds.reshape(
                -1, self._items.fan_out
            )[nodes].min(axis=1)
