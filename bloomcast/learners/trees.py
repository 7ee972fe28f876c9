"""Random forests of CART trees for regression and classification, grown level by level.

All trees of a forest grow together: at each depth the rows of every open node, times
each node's candidate features, are sorted once by (node, feature, value), and segmented
prefix sums give the impurity of every possible split. This keeps the work in a few large
NumPy operations per level instead of many small ones per node.
"""

from __future__ import annotations

import numpy as np


class Forest:
    """Fitted trees in flat arrays; ``predict`` averages the trees' leaf values."""

    def __init__(self, roots, feature, threshold, left, right, value):
        self.roots, self.feature, self.threshold = roots, feature, threshold
        self.left, self.right, self.value = left, right, value

    def predict(self, X: np.ndarray) -> np.ndarray:
        X = np.asarray(X, dtype=float)
        n = len(X)
        node = np.repeat(self.roots[:, None], n, axis=1)
        cols = np.broadcast_to(np.arange(n), node.shape)
        while True:
            f = self.feature[node]
            inner = f >= 0
            if not inner.any():
                break
            x = X[cols[inner], f[inner]]
            go_left = x <= self.threshold[node[inner]]
            node[inner] = np.where(go_left, self.left[node[inner]], self.right[node[inner]])
        return self.value[node].mean(axis=0)


    def as_arrays(self) -> dict:
        """The nodes as plain lists, with the class shares node by node and the most steps from a root to a leaf."""
        depth, level = 0, self.roots
        while len(level := level[self.feature[level] >= 0]):
            depth, level = depth + 1, np.concatenate([self.left[level], self.right[level]])
        return {"depth": depth, "roots": self.roots.tolist(), "feature": self.feature.tolist(), "threshold": self.threshold.tolist(),
                "left": self.left.tolist(), "right": self.right.tolist(), "shares": self.value.ravel().tolist()}


def _sorted_entries(seg: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``seg`` and ``code`` in order of segment, value code and row, and their codes.

    The three numbers are packed into one integer where they fit, as sorting integers is much faster.
    """
    n, width = seg.shape
    row_bits, code_bits = n.bit_length(), int(code.max()).bit_length()
    if int(seg.max()).bit_length() + code_bits + row_bits > 63:
        order = np.lexsort((code.ravel(), seg.ravel()))
        return order // width, code.ravel()[order]
    key = ((((seg << code_bits) | code) << row_bits) | np.arange(n)[:, None]).ravel()
    key.sort()
    return key & ((1 << row_bits) - 1), (key >> row_bits) & ((1 << code_bits) - 1)


def _grow(X: np.ndarray, row: np.ndarray, target: np.ndarray, weight: np.ndarray, tree_of: np.ndarray, n_trees: int,
          impurity: str, max_depth: int | None, max_features: int, rng: np.random.Generator) -> Forest:
    """Grow ``n_trees`` trees; entry m is row ``row[m]`` of ``X`` in tree ``tree_of[m]``, with ``weight[m]``
    and target row ``target[m]`` (one column for regression, class one-hot otherwise).

    The nodes of a level are numbered in a row, so each level adds one block to the flat arrays."""
    n_feat = X.shape[1]
    gini = impurity == "gini"
    codes = np.column_stack([np.unique(X[:, j], return_inverse=True)[1] for j in range(n_feat)])
    stats = [column * weight for column in (target.T if gini else (target[:, 0], target[:, 0] ** 2))]
    mf = min(max_features, n_feat)
    levels = []
    node, n_open, n_nodes, depth = tree_of, n_trees, n_trees, 0
    while n_open:
        w_tot = np.bincount(node, weights=weight, minlength=n_open)
        s_tot = np.column_stack([np.bincount(node, weights=s, minlength=n_open) for s in stats])
        rows = np.bincount(node, minlength=n_open)
        if gini:
            value = s_tot / np.where(w_tot > 0, w_tot, 1.0)[:, None]
            imp = w_tot - (s_tot ** 2).sum(axis=1) / np.where(w_tot > 0, w_tot, 1.0)
        else:
            mean = s_tot[:, 0] / np.where(w_tot > 0, w_tot, 1.0)
            value = mean[:, None]
            imp = s_tot[:, 1] - s_tot[:, 0] * mean
        feature, threshold, left, right = np.full(n_open, -1), np.zeros(n_open), np.full(n_open, -1), np.full(n_open, -1)
        levels.append((feature, threshold, left, right, value))
        can = (rows >= 2) & (imp > 1e-12 * np.maximum(1.0, np.abs(w_tot))) & (max_depth is None or depth < max_depth)
        split_nodes = np.nonzero(can)[0]
        n_split = len(split_nodes)
        if not n_split:
            break
        if mf >= n_feat:
            cand = np.tile(np.arange(n_feat), (n_split, 1))
        else:
            cand = np.argsort(rng.random((n_split, n_feat)), axis=1)[:, :mf]
        # Entries of nodes that may split, once per candidate feature, by node, feature and value.
        inside = np.nonzero(can.take(node))[0]
        node, row, weight, stats = node.take(inside), row.take(inside), weight.take(inside), [s.take(inside) for s in stats]
        split_no = (np.cumsum(can) - 1).take(node)
        wanted = codes.take(row, axis=0) if mf >= n_feat else codes[row[:, None], cand.take(split_no, axis=0)]
        entry, code = _sorted_entries(split_no[:, None] * mf + np.arange(mf), wanted)
        sizes = np.repeat(rows[split_nodes], mf)
        ends = np.cumsum(sizes)
        cuts = code[1:] != code[:-1]
        cuts[ends[:-1] - 1] = False
        at = np.nonzero(cuts)[0]
        n_cuts = np.diff(np.concatenate([[0], np.cumsum(cuts), [len(at)]])[np.concatenate([[0], ends])])
        seg = np.repeat(np.arange(len(sizes)), n_cuts)
        cut_node = seg // mf
        cut_parent = split_nodes[cut_node]

        def up_to_cut(values: np.ndarray) -> np.ndarray:
            total = np.zeros(len(entry) + 1)
            np.cumsum(values.take(entry), out=total[1:])
            return total[1:].take(at) - np.repeat(total[ends - sizes], n_cuts)

        lw = up_to_cut(weight)
        rw = w_tot.take(cut_parent) - lw
        ls = [up_to_cut(s) for s in stats]
        rs = [s_tot[:, i].take(cut_parent) - s for i, s in enumerate(ls)]
        heavy = (lw > 0) & (rw > 0)
        if not heavy.all():
            at, seg, cut_node, lw, rw = at[heavy], seg[heavy], cut_node[heavy], lw[heavy], rw[heavy]
            ls, rs = [s[heavy] for s in ls], [s[heavy] for s in rs]
        if not len(at):
            break
        if gini:
            cost = (lw - sum(s ** 2 for s in ls) / lw) + (rw - sum(s ** 2 for s in rs) / rw)
        else:
            cost = (ls[1] - ls[0] ** 2 / lw) + (rs[1] - rs[0] ** 2 / rw)
        # The first of the cheapest cuts of each node.
        starts = np.nonzero(np.diff(cut_node, prepend=-1))[0]
        lowest = np.repeat(np.minimum.reduceat(cost, starts), np.diff(starts, append=len(cost)))
        cheapest = np.nonzero(cost == lowest)[0]
        best = cheapest[np.diff(cut_node[cheapest], prepend=-1) > 0]
        b_node, b_feat = split_nodes[cut_node[best]], cand[cut_node[best], seg[best] % mf]
        lo, hi = X[row[entry[at[best]]], b_feat], X[row[entry[at[best] + 1]], b_feat]
        thr = 0.5 * (lo + hi)
        thr = np.where(thr >= hi, lo, thr)
        m = len(best)
        feature[b_node], threshold[b_node] = b_feat, thr
        left[b_node] = n_nodes + 2 * np.arange(m)
        right[b_node] = left[b_node] + 1
        # Move the entries of split nodes to their children.
        moving = np.nonzero(feature.take(node) >= 0)[0]
        node, row, weight, stats = node.take(moving), row.take(moving), weight.take(moving), [s.take(moving) for s in stats]
        goes_right = ~(X[row, feature.take(node)] <= threshold.take(node))
        node = left.take(node) + goes_right - n_nodes
        n_open, n_nodes, depth = 2 * m, n_nodes + 2 * m, depth + 1
    return Forest(np.arange(n_trees), *[np.concatenate(part) for part in zip(*levels)])


def _bootstrap(n: int, n_trees: int, rng: np.random.Generator):
    drawn = rng.integers(0, n, (n_trees, n)) + n * np.arange(n_trees)[:, None]
    counts = np.bincount(drawn.ravel(), minlength=n_trees * n).reshape(n_trees, n)
    tree_of, row = np.nonzero(counts)
    return tree_of, row, counts[tree_of, row].astype(float)


def fit_regression_forest(X: np.ndarray, y: np.ndarray, n_trees: int = 100, seed: int = 0,
                          max_depth: int | None = None) -> Forest:
    """Unpruned regression trees on bootstrap samples, every predictor tried at each split."""
    rng = np.random.default_rng(seed)
    X = np.asarray(X, dtype=float)
    tree_of, row, w = _bootstrap(len(y), n_trees, rng)
    target = np.asarray(y, dtype=float)[row].reshape(-1, 1)
    return _grow(X, row, target, w, tree_of, n_trees, "mse", max_depth, X.shape[1], rng)


def fit_classification_forest(X: np.ndarray, y: np.ndarray, classes: np.ndarray, sample_weight: np.ndarray,
                              n_trees: int = 100, max_depth: int | None = 5, seed: int = 0) -> Forest:
    """Weighted Gini trees on bootstrap samples with sqrt(p) candidate features per split;
    leaves hold weighted class shares, so predictions are class probabilities."""
    rng = np.random.default_rng(seed)
    X = np.asarray(X, dtype=float)
    tree_of, row, counts = _bootstrap(len(y), n_trees, rng)
    onehot = (np.asarray(y)[row].reshape(-1, 1) == classes.reshape(1, -1)).astype(float)
    w = counts * np.asarray(sample_weight, dtype=float)[row]
    max_features = max(1, int(np.sqrt(X.shape[1])))
    return _grow(X, row, onehot, w, tree_of, n_trees, "gini", max_depth, max_features, rng)
