"""Hard negatives: for an anchor and a row of its own label, rows of other labels that
are almost, but not quite, as similar to the anchor.

Vectors become whole numbers, so that every score is exact.  All anchors meet all rows
in tiles of both: a tile of scores is a product of two integer matrices, multiplied by
Strassen's recursion, and only the best few of each anchor leave it, as heaps that
merge.  A first pass over tiles that share a label finds the positives.  A second one
finds the negatives, whose window of scores each positive sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from goldmeld.llm.texts import staged
from goldmeld.operators.ids import number_rows

# Rows of one tile.
TILE_ROWS = 2048
# Strassen's recursion ends where a side is no longer than this.
_LEAF = 32
# Marks an empty place in a heap.
_EMPTY = np.iinfo(np.int64).min
# Tiles of anchors whose heaps a task merges before it passes them on.
_HELD_TILES = 64

Heap = tuple[np.ndarray, np.ndarray]


def _leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """An exact product.  Floating point multiplies faster and is exact as long as no
    sum can reach 2 ** 53."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if bound < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices, with seven half-size products in place of eight.
    Odd sides are padded with zeros."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= _LEAF:
        return _leaf_product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.split(half, 2, axis=1) for half in np.split(a, 2))
    (b11, b12), (b21, b22) = (np.split(half, 2, axis=1) for half in np.split(b, 2))
    # Winograd's order of the additions.
    s1, t1 = a21 + a22, b12 - b11
    s2, t2 = s1 - a11, b22 - t1
    first = strassen(a11, b11)
    both = first + strassen(s2, t2)
    corner = both + strassen(a11 - a21, b22 - b12)
    side = strassen(s1, t1)
    product = np.empty((len(a), b.shape[1]), dtype=np.int64)
    top, left = len(a) // 2, b.shape[1] // 2
    product[:top, :left] = first + strassen(a12, b21)
    product[:top, left:] = both + side + strassen(a12 - s2, b22)
    product[top:, :left] = corner - strassen(a22, t2 - b21)
    product[top:, left:] = corner + side
    return product[:rows, :columns]


def merged_heaps(one: Heap, other: Heap, size: int) -> Heap:
    """The best ``size`` entries of each row of two heaps: highest scores first, then
    smallest ids.  A heap is a matrix of scores and one of ids."""
    scores, ids = (np.concatenate(pair, axis=1) for pair in zip(one, other))
    order = np.lexsort((ids, ~scores), axis=1)[:, :size]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


def whole_vectors(rows: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, vector`` with each component x as floor(scale * x), without rows that
    lack an id, a label or a vector or have a component that is NULL or not finite."""
    vector = F.col(vector_col).cast("array<double>")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    present = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull()
    return rows.where(present).where(~F.coalesce(odd, F.lit(True))).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"),
    )


_TILE = "tile bigint, low bigint, high bigint, ids binary, labels binary, vectors binary"


def _tiles(rows: DataFrame, tile_rows: int) -> DataFrame:
    """``rows`` packed into tiles of up to ``tile_rows``, in the order of their labels;
    ``low`` and ``high`` are the lowest and highest label in a tile."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        vectors, labels = table["vector"].combine_chunks(), table["label"].to_numpy()
        sizes = vectors.value_lengths().to_numpy()
        # Shorter vectors end in zeros.
        whole = np.zeros((len(sizes), sizes.max()), dtype=np.int64)
        whole[np.arange(whole.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
        columns = [table["tile"][:1].combine_chunks(), [labels.min()], [labels.max()]]
        columns += [[array.tobytes()] for array in (table["id"].to_numpy(), labels, whole)]
        return pa.table(columns, ["tile", "low", "high", "ids", "labels", "vectors"])

    numbered = number_rows(rows, ["label", "id"], "_row", start=0)
    tiled = numbered.select(F.floor(F.col("_row") / tile_rows).alias("tile"), "id", "label", "vector")
    return staged(tiled.groupBy("tile").applyInArrow(pack, _TILE), "vector-tiles")


def _meetings(anchors: DataFrame, others: DataFrame, condition: str) -> DataFrame:
    """Tiles of anchors beside the tiles of rows (``other_...``) for which ``condition``
    holds.  Vectors are copied only to where they are needed."""
    others = others.select(*[F.col(c).alias(f"other_{c}") for c in others.columns])
    count = others.count()
    numbers = F.explode(F.sequence(*(F.lit(n).cast("long") for n in (0, max(count - 1, 0))))).alias("other_tile")
    needed = (
        anchors.select("tile", "low", "high", numbers)
        .join(others.select("other_tile", "other_low", "other_high"), "other_tile")
        .where(condition)
        .select("tile", "other_tile")
    )
    # Small in bytes, but long to multiply: one task for each tile, as far as there are cores.
    tasks = max(1, min(count, 4 * anchors.sparkSession.sparkContext.defaultParallelism))
    beside = needed.join(anchors, "tile").repartition(tasks, "other_tile")
    return beside.join(others.repartition(tasks, "other_tile"), "other_tile")


def _best_of_each(
    meetings: DataFrame, heap_of: Callable[[dict, np.ndarray], tuple[np.ndarray, Heap]], size: int
) -> DataFrame:
    """``tile, slot, rank, id, score``: the best ``size`` rows for each slot of an anchor
    tile.  ``heap_of`` gets two tiles and their scores and returns the slots and their heaps."""

    def rows_of(tile: int, slots: np.ndarray, heap: Heap) -> pa.RecordBatch:
        place, column = np.nonzero(heap[0] != _EMPTY)
        values = [np.full(len(place), tile), slots[place], heap[1][place, column], heap[0][place, column]]
        return pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["tile", "slot", "id", "score"])

    def run(batches):
        held: dict[int, tuple[np.ndarray, Heap]] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}
                for name in ("ids", "labels", "vectors"):
                    row[name], row[f"other_{name}"] = (np.frombuffer(row[c], np.int64) for c in (name, f"other_{name}"))
                a, b = (row[f"{side}vectors"].reshape(len(row[f"{side}ids"]), -1) for side in ("", "other_"))
                width = max(a.shape[1], b.shape[1])
                a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
                slots, heap = heap_of(row, strassen(a, np.ascontiguousarray(b.T)))
                if row["tile"] in held:
                    heap = merged_heaps(held[row["tile"]][1], heap, size)
                held[row["tile"]] = slots, heap
                if len(held) > _HELD_TILES:
                    yield from (rows_of(tile, *held.pop(tile)) for tile in list(held))
        yield from (rows_of(tile, *rest) for tile, rest in held.items())

    best = Window.partitionBy("tile", "slot").orderBy(F.desc("score"), "id")
    found = meetings.mapInArrow(run, "tile bigint, slot bigint, id bigint, score bigint")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)


def _positive_heap(size: int):
    def heap_of(row: dict, scores: np.ndarray) -> tuple[np.ndarray, Heap]:
        same = row["labels"][:, None] == row["other_labels"]
        same &= row["ids"][:, None] != row["other_ids"]
        scores, at = np.where(same, scores, _EMPTY), np.arange(len(scores))
        heap = np.empty((2, len(scores), min(size, scores.shape[1])), dtype=np.int64)
        for i in range(heap.shape[2]):
            # Ids ascend, and the first of equal maxima is taken.
            best = scores.argmax(axis=1)
            heap[0, :, i], heap[1, :, i] = scores[at, best], row["other_ids"][best]
            scores[at, best] = _EMPTY
        return at, (heap[0], heap[1])

    return heap_of


def _negative_heap(size: int, percent: tuple[int, int]):
    def heap_of(row: dict, scores: np.ndarray) -> tuple[np.ndarray, Heap]:
        scores = np.where(row["labels"][:, None] != row["other_labels"], scores, _EMPTY)
        order = np.argsort(~scores, axis=1, kind="stable")
        scores = np.take_along_axis(scores, order, axis=1)
        anchors, positives = (np.array(row[c], dtype=np.int64) for c in ("anchors", "positive_scores"))
        # Whole numbers s with low * p <= 100 * s <= high * p.
        low, high = -(-percent[0] * positives // 100), percent[1] * positives // 100
        heap = np.full((2, len(anchors), size), _EMPTY)
        for start in range(0, len(anchors), len(scores)):
            part = slice(start, start + len(scores))
            first = (scores[anchors[part]] > high[part, None]).sum(axis=1)
            for i in range(size):
                column = np.minimum(first + i, scores.shape[1] - 1)
                score = scores[anchors[part], column]
                fits = (first + i < scores.shape[1]) & (score >= low[part]) & (score != _EMPTY)
                heap[0, part, i] = np.where(fits, score, _EMPTY)
                heap[1, part, i] = row["other_ids"][order[anchors[part], column]]
        return np.array(row["slots"], dtype=np.int64), (heap[0], heap[1])

    return heap_of


def hard_negatives(
    rows: DataFrame,
    anchors: str | Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` is a condition on ``rows``.  An anchor's positives are the ``positives``
    other rows of its label with the highest scores, or all if there are fewer.  For each
    of them come the ``negatives`` best rows of other labels, or fewer, whose score is
    between the two ``percent`` of the positive's.  A score is the inner product of two
    vectors of whole numbers floor(``scale`` * x); ties go to the smaller id.

    Rows without an id, a label (a whole number) or a vector, or with a component that is
    NULL or not finite, take no part.  Shorter vectors count as if they ended in zeros.
    Repeated rows count as often as they stand, but a row is never the positive of a row
    with its own id.  Other columns are ignored, and an empty table gives an empty result.
    Scores must stay below 2 ** 56.
    """
    names = (id_col, vector_col, label_col)
    others = _tiles(whole_vectors(rows, scale, *names), tile_rows)
    queries = _tiles(whole_vectors(rows.where(anchors), scale, *names), tile_rows)

    shared = _meetings(queries, others, "low <= other_high AND other_low <= high")
    found = staged(_best_of_each(shared, _positive_heap(positives), positives), "positives")
    # A slot of the second pass is one positive of one anchor.
    slot = (F.col("slot") * positives + F.col("rank") - 1).alias("slot")
    found = found.select("tile", slot, F.col("slot").alias("anchor"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    lists = found.groupBy("tile").agg(F.collect_list(F.struct("slot", "anchor", "positive_score")).alias("_found"))
    windows = queries.join(lists, "tile").select(
        *queries.columns,
        F.col("_found.slot").alias("slots"),
        F.col("_found.anchor").alias("anchors"),
        F.col("_found.positive_score").alias("positive_scores"),
    )
    different = _meetings(windows, others, "NOT (low = high AND other_low = other_high AND low = other_low)")
    mined = _best_of_each(different, _negative_heap(negatives, percent), negatives)

    def anchor_ids(batches):
        for batch in batches:
            for tile, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.frombuffer(ids, np.int64)
                columns = [np.full(len(ids), tile), np.arange(len(ids)), ids]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["tile", "anchor", "anchor_id"])

    named = queries.select("tile", "ids").mapInArrow(anchor_ids, "tile bigint, anchor bigint, anchor_id bigint")
    return (
        mined.select("tile", "slot", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        .join(found, ["tile", "slot"])
        .join(named, ["tile", "anchor"])
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
