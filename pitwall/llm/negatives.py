"""Hard negatives: rows of another label that score almost as high with an anchor as
its positives do.

The rows are dealt by label and packed into trees of bounding boxes by
sort-tile-recursive order: sorted into slabs along one coordinate, each of these into
slabs along the next, down to boxes of a few rows.  A box gives an interval for each
coordinate, and so for the inner product with an anchor.  An anchor's search opens the
box with the highest possible score first.  It skips boxes that lie outside all score
windows, and those that can't reach the k-th best row found so far; an equal score is
still looked at, as a smaller id may win.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.components import stored

#: Rows of a tree and anchors of a block; together they bound a task's memory.
TREE_ROWS, ANCHORS = 2048, 256
#: Rows of a lowest box, and boxes of a higher one.
LEAF, FANOUT = 32, 8

LOWEST, HIGHEST = np.iinfo(np.int64).min // 2, np.iinfo(np.int64).max // 2


def tile_order(table: np.ndarray) -> np.ndarray:
    """Row numbers such that each ``LEAF`` of them in a row make up one tile.

    The coordinates that spread the most are cut first.
    """
    axes = np.argsort(-np.ptp(table, axis=0), kind="stable") if len(table) else np.zeros(0, int)

    def tiles(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        pages = -(-len(rows) // LEAF)
        if pages <= 1 or depth == len(axes):
            return [rows]
        slabs = max(2, int(np.ceil(pages ** (1 / (len(axes) - depth)))))
        rows = rows[np.argsort(table[rows, axes[depth]], kind="stable")]
        size = -(-pages // slabs) * LEAF
        return [x for a in range(0, len(rows), size) for x in tiles(rows[a : a + size], depth + 1)]

    return np.concatenate(tiles(np.arange(len(table)), 0))


class Tree:
    """Boxes over rows in tile order.  Nodes are numbered from the lowest boxes up."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, table: np.ndarray):
        self.ids, self.labels, self.table = ids, labels, table
        low, high = (f.reduceat(table, np.arange(0, len(table), LEAF)) for f in (np.minimum, np.maximum))
        first, last = (f.reduceat(labels, np.arange(0, len(table), LEAF)) for f in (np.minimum, np.maximum))
        levels, self.children, at = [(low, high, first, last)], [None] * len(low), 0
        while len(low) > 1:
            starts = np.arange(0, len(low), FANOUT)
            self.children += [range(at + a, at + min(a + FANOUT, len(low))) for a in starts]
            at += len(low)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            first, last = np.minimum.reduceat(first, starts), np.maximum.reduceat(last, starts)
            levels.append((low, high, first, last))
        self.low, self.high, self.first, self.last = map(np.concatenate, zip(*levels, strict=True))

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest inner product of each anchor with each node."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T


def best_in_windows(
    tree: Tree, anchor: np.ndarray, low: list, high: list, open_: list[bool], fits: Callable[[slice], np.ndarray], windows: list[tuple[int, int]], k: int
) -> list[list[tuple[int, int]]]:
    """The first ``k`` (negated score, id) of each window of scores, both ends included.

    ``low`` and ``high`` bound the scores of each node, ``open_`` says which nodes can
    hold a row that ``fits``.
    """
    best: list[list[tuple[int, int]]] = [[] for _ in windows]
    least = [a for a, _ in windows]  # of each window, what a row must still reach

    def useful(node: int) -> bool:
        return open_[node] and any(high[node] >= a and low[node] <= b for a, (_, b) in zip(least, windows, strict=True))

    root = len(tree.children) - 1
    queue = [(-high[root], root)]
    while queue:
        _, node = heapq.heappop(queue)
        if not useful(node):
            continue
        if tree.children[node] is not None:
            for child in tree.children[node]:
                if useful(child):
                    heapq.heappush(queue, (-high[child], child))
            continue
        rows = slice(node * LEAF, (node + 1) * LEAF)
        scores, fit, ids = tree.table[rows] @ anchor, fits(rows), tree.ids[rows]
        for w, (_, b) in enumerate(windows):
            found = np.flatnonzero(fit & (scores >= least[w]) & (scores <= b))
            if len(found):
                best[w] = sorted(best[w] + [(-int(scores[i]), int(ids[i])) for i in found])[:k]
                if len(best[w]) == k:
                    least[w] = -best[w][-1][0]
    return best


def _items(vectors: DataFrame, scale: float) -> DataFrame:
    """``vec_id``, ``label`` and whole-number ``values`` of the rows that take part."""
    inside = F.forall("embedding", lambda x: x.isNotNull() & (x > float("-inf")) & (x < float("inf")))
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null").where(inside)
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    item = F.min(F.struct(F.col("label").cast("long").alias("label"), values.alias("values")))
    return rows.groupBy("vec_id").agg(item.alias("item")).select(F.col("vec_id").cast("long").alias("vec_id"), "item.*")


def _blocks(rows: DataFrame, size: int, tiled: bool = False) -> DataFrame:
    """Rows packed into matrices of up to ``size`` vectors, padded with zeros; what
    ``rows`` has behind ``values`` goes along as lists."""
    more = rows.columns[3:]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, size):
                part = batch.slice(a, size)
                lengths = part.column(2).value_lengths().to_numpy()
                table = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
                table[np.arange(table.shape[1]) < lengths[:, None]] = part.column(2).flatten().to_numpy()
                if tiled:
                    order = tile_order(table)
                    part, table = part.take(pa.array(order)), table[order]
                labels = part.column(1).to_numpy()
                lists = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(c)) for c in (0, 1, *range(3, part.num_columns))]
                yield pa.RecordBatch.from_arrays(
                    [*lists[:2], pa.array([table.tobytes()], pa.binary()), *(pa.array([int(x)], pa.int64()) for x in (labels.min(), labels.max())), *lists[2:]],
                    ["ids", "labels", "vectors", "first", "last", *more],
                )

    kinds = [f"{c} array<{rows.schema[c].dataType.simpleString()}>" for c in more]
    return rows.mapInArrow(pack, ", ".join(["ids array<long>", "labels array<long>", "vectors binary", "first long", "last long", *kinds]))


def _search(blocks: DataFrame, trees: DataFrame, k: int, window: tuple[int, int] | None = None) -> DataFrame:
    """The first ``k`` rows for each anchor and each of its ``partners`` (id, score).

    With a ``window``, rows of other labels that score between these percentages of
    the partner's score; without one, rows of the anchor's label with any score.
    """
    same_label = window is None
    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, vectors, partners, *boxes in zip(*(batch.column(c) for c in range(batch.num_columns)), strict=True):
                ids, labels, tree_ids, tree_labels = (x.values.to_numpy() for x in (ids, labels, *boxes[:2]))
                anchors, table = (np.frombuffer(v.as_py(), np.int64).reshape(n, -1) for v, n in ((vectors, len(ids)), (boxes[2], len(tree_ids))))
                width = min(anchors.shape[1], table.shape[1])
                anchors, table = anchors[:, :width], table[:, :width]
                if float(np.abs(anchors).max(initial=0)) * float(np.abs(table).max(initial=0)) * width < 2**52:
                    anchors, table = anchors.astype(float), table.astype(float)  # still exact, and faster
                tree = Tree(tree_ids, tree_labels, table)
                low, high = tree.bounds(anchors)
                found = []
                for i, wanted in enumerate(partners.as_py()):
                    label, own = labels[i], ids[i]
                    if same_label:
                        open_ = (tree.first <= label) & (label <= tree.last)
                        fits = lambda rows, label=label, own=own: (tree.labels[rows] == label) & (tree.ids[rows] != own)
                    else:
                        open_ = (tree.first != label) | (tree.last != label)
                        fits = lambda rows, label=label: tree.labels[rows] != label
                    windows = [(LOWEST, HIGHEST) if same_label else (-(-window[0] * x["score"] // 100), window[1] * x["score"] // 100) for x in wanted]
                    best = best_in_windows(tree, anchors[i], low[i].tolist(), high[i].tolist(), open_.tolist(), fits, windows, k)
                    found += [(own, x["id"], x["score"], vec, -score) for x, rows in zip(wanted, best, strict=True) for score, vec in rows]
                columns = zip(*found, strict=True) if found else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)

    both = blocks.select("ids", "labels", "vectors", "partners", "first", "last").alias("a").join(
        trees.select(*(F.col(c).alias(f"tree_{c}") for c in trees.columns)),
        (F.col("first") <= F.col("tree_last")) & (F.col("tree_first") <= F.col("last"))
        if same_label
        else (F.col("first") != F.col("last")) | (F.col("tree_first") != F.col("tree_last")) | (F.col("first") != F.col("tree_first")),
    )
    both = both.select("ids", "labels", "vectors", "partners", "tree_ids", "tree_labels", "tree_vectors")
    place = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    found = both.mapInArrow(search, ", ".join(f"{n} long" for n in names))
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, k: int = 5, window: tuple[int, int] = (80, 100), scale: float = 256.0
) -> DataFrame:
    """The ``k`` hardest negatives for each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``embedding`` and a whole-number ``label``;
    ``is_anchor`` picks anchors by ``vec_id``.  Components x count as
    floor(``scale`` * x); scores are inner products and must fit a long.  An anchor's
    positives are the best other rows of its label.  A negative has another label and
    scores between the two percentages ``window`` of the positive's score, both
    included.  Equal scores go by the smaller id.  Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``; fewer rows where fewer fit.

    Rows with a null id, label or vector, or a null or non-finite component, take no
    part.  Vectors of different lengths count as padded with zeros.  Of rows that
    share an id, the one with the smallest label, then vector, counts.  The anchors
    meet all other rows in blocks; other columns are not read.
    """
    items = stored(_items(vectors, scale), "vectors")
    # Slabs by label and one coordinate, however common a label is.
    slabs = items.repartitionByRange("label", F.get("values", F.lit(0)), "vec_id")
    trees = stored(_blocks(slabs, TREE_ROWS, tiled=True), "vector-trees")
    anchors = items.where(is_anchor)

    near = _search(_blocks(anchors.withColumn("partners", F.expr("array(struct(null::long AS id, null::long AS score))")), ANCHORS), trees, positives)
    partners = near.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("partners"))
    asked = anchors.join(partners, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "values", "partners")
    found = _search(_blocks(stored(asked, "anchors"), ANCHORS), trees, k, window)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
