"""Near-duplicate documents by a MinHash LSH forest.

A document is the set of its word shingles.  Documents with equal sets form a
class, and only one of each class is compared.  Its signature is cut into trees of
several hashes each, and every tree sorts all classes by its hashes.  Classes that
agree in a long prefix stand next to each other there, so each one's candidates
are its nearest neighbours with at least ``MIN_PREFIX`` hashes in common.  Where a
region of the order is crowded the neighbours agree in more hashes, where it is
sparse in fewer.  A sort by range splits crowded regions between tasks.

Candidates whose signatures rule out the wanted similarity are dropped, with a
margin of four standard deviations.  The others are confirmed on the full shingle
sets: first each class with its likeliest partner, then every candidate pair that
the links found so far don't already put into one group.

Where more classes share a prefix than the neighbours cover, such as many copies
that are similar only to their original, the rest is compared too.  Those that links
already put into one group need no comparison with each other.  All others are dealt
into blocks, and each pair of blocks is compared on the full shingle sets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldmeld.llm.exact_dedup import key_filter, with_hits
from goldmeld.llm.texts import small, staged, utf8, window_hashes, word_hashes
from goldmeld.operators.graph import component_labels

TREES = 16
TREE_HASHES = 8
MIN_PREFIX = 3
REACH = 3
BLOCK = 500

_HASHES = TREES * TREE_HASHES
_FACTORS = np.random.default_rng(7).integers(0, 1 << 31, _HASHES, dtype=np.uint32) * 2 + 1
_SHIFTS = np.random.default_rng(11).integers(0, 1 << 32, _HASHES, dtype=np.uint32)


def shingles(text: bytes, size: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text, A-Z read as a-z."""
    return np.unique(window_hashes(word_hashes(text.lower().split()), size))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a set of shingles."""
    least = np.full(_HASHES, 0xFFFFFFFF, dtype=np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1024):
        mixed = short[start : start + 1024, None] * _FACTORS
        mixed += _SHIFTS
        np.minimum(least, mixed.min(axis=0), out=least)
    return least


def described(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, n_shingles, set_id, signature, sketch``: equal sets have equal ``set_id``;
    ``sketch`` has one byte of each hash."""

    def run(batches):
        for batch in small(batches):
            counts, sets, signatures, sketches = [], [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), shingle_words)
                least = signature(found)
                counts.append(len(found))
                sets.append(xxhash.xxh3_128_digest(found.tobytes()))
                signatures.append(least.tobytes())
                sketches.append((least & np.uint32(255)).astype(np.uint8).tobytes())
            columns = [batch.column(0), pa.array(counts, pa.int64())]
            columns += [pa.array(c, pa.binary()) for c in (sets, signatures, sketches)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "signature", "sketch"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), utf8(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, n_shingles bigint, set_id binary, signature binary, sketch binary")


def neighbours(classes: DataFrame) -> DataFrame:
    """``a, b`` (a < b): pairs of ids near each other in the order of some tree."""
    width = 4 * TREE_HASHES
    trees = F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.substring("signature", t * width + 1, F.lit(width))
    )
    ordered = (
        classes.select("id", F.posexplode(trees).alias("tree", "key"))
        .repartitionByRange("tree", "key", "id")
        .sortWithinPartitions("tree", "key", "id")
    )

    def run(batches: Iterator[pa.RecordBatch]):
        ids, heads = np.empty(0, np.int64), np.empty((0, MIN_PREFIX + 1), np.uint32)
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(-1, TREE_HASHES)
            trees = batch.column(1).to_numpy().astype(np.uint32)
            ids = np.concatenate([ids[-REACH:], batch.column(0).to_numpy()])
            heads = np.concatenate([heads[-REACH:], np.column_stack([trees, keys[:, :MIN_PREFIX]])])
            for step in range(1, REACH + 1):
                near = np.flatnonzero((heads[step:] == heads[:-step]).all(axis=1))
                one, other = ids[near], ids[near + step]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(one, other)), pa.array(np.maximum(one, other))], ["a", "b"]
                )

    return ordered.mapInArrow(run, "a bigint, b bigint").distinct()


def _with_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """``pairs`` plus ``left`` and ``right``: ``column`` of either id."""
    return pairs.join(values.select(F.col("id").alias("a"), F.col(column).alias("left")), "a").join(
        values.select(F.col("id").alias("b"), F.col(column).alias("right")), "b"
    )


def likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``a, b, agree``: pairs whose signatures allow a similarity of ``percent``."""
    wanted = percent / 100
    least = (wanted - 4 * (wanted * (1 - wanted) / _HASHES) ** 0.5) * _HASHES

    def run(batches):
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, _HASHES) for i in (2, 3)
            )
            agree = (left == right).sum(axis=1)
            table = pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(agree.astype(np.int32))], ["a", "b", "agree"]
            )
            yield table.filter(pa.array(agree >= least))

    both = _with_both(pairs, classes, "sketch").select("a", "b", "left", "right")
    return both.mapInArrow(run, "a bigint, b bigint, agree int")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: the pairs whose shingle sets share ``percent`` of their union."""

    def run(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                one, other = (np.frombuffer(x.as_py(), np.uint64) for x in (left, right))
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _with_both(pairs, sets, "shingles").select("a", "b", "left", "right").mapInArrow(run, "a bigint, b bigint")


def shingle_sets(docs: DataFrame, ids: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``id, shingles`` for the documents in ``ids``.  A filter of bounded size keeps the
    texts of nearly all others from being shuffled."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"))
    rows = with_hits(rows, "id", key_filter(ids, "id")).where("maybe").select("id", "text")

    def run(batches):
        for batch in small(batches):
            sets = [shingles(text.as_py(), shingle_words).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    return rows.join(ids, "id").dropDuplicates(["id"]).mapInArrow(run, "id bigint, shingles binary")


def similar_links(
    docs: DataFrame, classes: DataFrame, shingle_words: int, percent: int, id_col: str, text_col: str
) -> DataFrame:
    """``a, b``: confirmed links that connect all similar classes among the candidates."""
    pairs = staged(likely(neighbours(classes), classes, percent), "pairs")
    ends = pairs.select(F.col("a").alias("id"), F.col("b").alias("other"), "agree").unionByName(
        pairs.select(F.col("b").alias("id"), F.col("a").alias("other"), "agree")
    )
    sets = staged(shingle_sets(docs, ends.select("id").distinct(), shingle_words, id_col, text_col), "shingles")
    best = ends.groupBy("id").agg(F.min(F.struct(-F.col("agree"), "other"))["other"].alias("other"))
    first = best.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    links = staged(confirmed(first, sets, percent), "links")
    groups = component_labels(links)
    open_pairs = (
        pairs.select("a", "b")
        .join(first, ["a", "b"], "left_anti")
        .join(groups.select(F.col("id").alias("a"), F.col("label").alias("_a")), "a", "left")
        .join(groups.select(F.col("id").alias("b"), F.col("label").alias("_b")), "b", "left")
        .where("NOT coalesce(_a = _b, false)")
        .select("a", "b")
    )
    return links.unionByName(staged(confirmed(open_pairs, sets, percent), "links"))


def crowds(classes: DataFrame, labels: DataFrame) -> DataFrame:
    """``bucket, low, high, block, id, label``: the pairs of blocks to compare, ``low`` with
    ``high``, and the classes in either.

    A bucket holds the classes with one prefix in one tree.  Its largest group is never
    compared with itself, and buckets that neighbours cover or that are one group are left out.
    """
    width = 4 * TREE_HASHES
    prefixes = F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)),
        lambda t: F.xxhash64(t, F.substring("signature", t * width + 1, F.lit(4 * MIN_PREFIX))),
    )
    members = classes.select("id", F.explode(prefixes).alias("bucket"))
    large = staged(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > REACH + 1), "buckets")
    members = staged(
        members.join(large.select("bucket"), "bucket")
        .join(labels, "id", "left")
        .select("bucket", "id", F.coalesce("label", "id").alias("label")),
        "members",
    )
    blocks = lambda n: F.ceil(n / BLOCK)
    unlinked = (
        members.groupBy("bucket", "label")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("bucket")
        .agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("n"))
        .where("main.n < n")
        .select(
            "bucket",
            F.col("main.label").alias("main"),
            blocks(F.col("main.n")).alias("main_blocks"),
            blocks(F.col("n") - F.col("main.n")).alias("other_blocks"),
        )
    )
    in_main, salt = F.col("label") == F.col("main"), F.xxhash64("id")
    main_blocks, other_blocks = F.col("main_blocks"), F.col("other_blocks")
    block = F.when(in_main, other_blocks + F.pmod(salt, main_blocks)).otherwise(F.pmod(salt, other_blocks))
    last = other_blocks - 1 + F.when(in_main, 0).otherwise(main_blocks)
    return (
        members.join(unlinked, "bucket")
        .select("bucket", "id", "label", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
        .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "label")
    )


def shared_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, width: int = 4096) -> np.ndarray:
    """How many shingles each set of ``left`` shares with each of ``right``, both given as indexes."""
    hashes, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, columns, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    repeated = counts > 1
    owners, columns = owners[repeated[columns]], (np.cumsum(repeated) - 1)[columns[repeated[columns]]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    shared = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, int(repeated.sum()), width):
        first, stop = np.searchsorted(columns, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owners[first:stop], columns[first:stop] - start] = 1
        shared += (has[left] @ has[right].T).astype(np.int64)
    return shared


def joining_pairs(pairs: np.ndarray, labels: list[int]) -> list[int]:
    """Indexes of the pairs that connect groups which the pairs before them don't."""
    parents = {label: label for label in labels}

    def root(label: int) -> int:
        while parents[label] != label:
            parents[label] = label = parents[parents[label]]
        return label

    joining = []
    for i, (one, other) in enumerate(pairs.tolist()):
        one, other = root(labels[one]), root(labels[other])
        if one != other:
            parents[one] = other
            joining.append(i)
    return joining


def crowd_links(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: confirmed links that connect all similar classes within the ``cells`` of ``crowds``."""

    def run(cell: pa.Table) -> pa.Table:
        ids, block, labels = (cell[name].to_numpy() for name in ("id", "block", "label"))
        shingles = [np.frombuffer(x.as_py(), np.uint64) for x in cell["shingles"]]
        left, right = (np.flatnonzero(block == cell[side][0].as_py()) for side in ("low", "high"))
        sizes = np.array([len(x) for x in shingles])
        shared = shared_counts(shingles, left, right)
        similar = 100 * shared >= percent * (sizes[left][:, None] + sizes[right] - shared)
        one, other = np.nonzero(similar & (labels[left][:, None] != labels[right]))
        pairs = np.column_stack([left[one], right[other]])
        ends = ids[pairs[joining_pairs(pairs, labels.tolist())]].reshape(-1, 2)
        return pa.table({"a": ends.min(axis=1), "b": ends.max(axis=1)})

    return cells.join(sets, "id").groupBy("bucket", "low", "high").applyInArrow(run, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``shingle_words``-word shingles share
    ``percent`` of their union, and ``component_id`` is the smallest id that links
    lead to.  A text with fewer words is one shingle.  NULL, empty and blank texts
    have none and are linked with nothing.  Rows with the same id count as one
    document, those without an id are kept and linked with nothing.
    """
    rows = staged(described(docs, shingle_words, id_col, text_col), "signatures")
    classes = staged(
        rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "signature", "sketch")).alias("least"))
        .select("set_id", F.col("least.doc_id").alias("id"), "least.signature", "least.sketch"),
        "classes",
    )
    links = similar_links(docs, classes, shingle_words, percent, id_col, text_col)
    labels = component_labels(links)
    cells = staged(crowds(classes, labels), "crowds")
    if not cells.isEmpty():
        sets = staged(shingle_sets(docs, cells.select("id").distinct(), shingle_words, id_col, text_col), "shingles")
        labels = component_labels(links.unionByName(staged(crowd_links(cells, sets, percent), "links")))
    grouped = classes.select("set_id", "id").join(labels, "id", "left").select(
        "set_id", F.coalesce("label", "id").alias("component_id")
    )
    return (
        rows.select("doc_id", "n_shingles", "set_id")
        .join(grouped, "set_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
