"""Packing documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut; whole pieces fill sequences of their own
and the rest are packed by best-fit decreasing, group by group.  Dual feasible
functions give a lower bound on the sequences each group needs.  Where a group
meets its bound, its sequences are final, except for the emptiest, which may still
take in something from elsewhere.  Where it doesn't, the documents in all its
unfilled sequences go back.  What the groups gave back is dealt anew to fewer
groups and packed again, for as long as that saves sequences.

Only lengths and piece numbers take part in this; token ids are written once and
meet their places in one join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldmeld.llm.texts import small, staged
from goldmeld.llm.tokens import text_encoder, whole_text

SEQUENCE_TOKENS = 1024
# Pieces that one task packs together.
GROUP_PIECES = 50_000


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that these lengths need at least.

    Any function that never gives more than 1 to lengths that fit together turns a
    packing into a bound.  Used are the share of the capacity; the same with lengths
    under a threshold counted as nothing and those that leave less than it free
    counted as full; and shares rounded down to steps of 1/k.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    best = -(-int(counts @ sizes) // capacity)
    for threshold in range(1, capacity // 2 + 1):
        full = int(counts[capacity - threshold + 1 :].sum())
        middle = slice(threshold, capacity - threshold + 1)
        best = max(best, full - (-int(counts[middle] @ sizes[middle]) // capacity))
    for k in range(1, 20):
        scaled = (k + 1) * sizes
        exact = scaled % capacity == 0
        # In units of 1 / (k * capacity).
        value = np.where(exact, k * sizes, scaled // capacity * capacity)
        best = max(best, -(-int(counts @ value) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """The sequence and offset of each length, and how full each sequence is.

    Longer ones come first, and each goes where it leaves the least room; ``open_rooms``
    has a bit for every amount of room that some sequence has left.
    """
    sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, place = capacity, len(used)
            used.append(0)
        sequence[i], offset[i] = place, used[place]
        used[place] += length
        room -= length
        by_room[room].append(place)
        open_rooms |= 1 << room
    return sequence, offset, used


def pack_group(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, offset and whether the piece may move on to another group."""
    sequence, offset, used = best_fit_decreasing(lengths, capacity)
    filled = np.array(used, dtype=np.int64)
    if len(used) == lower_bound(lengths, capacity):
        moves = np.arange(len(used)) == np.argmin(filled)
    else:
        moves = filled < capacity
    return sequence, offset, moves[sequence]


def pack_lengths(items: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``piece_id, sequence_id, offset`` for rows of ``piece_id, length``, where each
    length is between 1 and ``capacity`` and ids are unique."""
    place = "piece_id bigint, length bigint, sequence_id bigint, offset bigint, moves boolean"

    def packer(attempt):
        def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            sequence, offset, moves = pack_group(table["length"].to_numpy(), capacity)
            first = (attempt << 56) + (key[0].as_py() << 28)
            return pa.table(
                {"piece_id": table["piece_id"], "length": table["length"], "sequence_id": sequence + first,
                 "offset": offset, "moves": moves}
            )

        return pack

    final, left, before = [], items, None
    for attempt in range(1 << 7):
        groups = -(-left.count() // group_pieces) or 1
        dealt = left.select("piece_id", F.col("length").cast("long")).withColumn(
            "_group", F.pmod(F.xxhash64("piece_id", F.lit(attempt)), F.lit(groups))
        )
        packed = staged(dealt.groupBy("_group").applyInArrow(packer(attempt), place), "places")
        if before is not None and packed.select("sequence_id").distinct().count() >= before:
            final.append(left)
            break
        final.append(packed.where("NOT moves"))
        left = packed.where("moves")
        before = left.select("sequence_id").distinct().count()
        if groups == 1 or before < 2:
            final.append(left)
            break
    else:
        final.append(left)
    result = final[0]
    for more in final[1:]:
        result = result.unionByName(more)
    return result.select("piece_id", "sequence_id", "offset")


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, piece, start, length, ids`` and a unique ``piece_id``: every document's
    ids with the end id, cut so that only the first piece can be short."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches):
        encoder, number = text_encoder(tokenizer), 0
        for batch in small(batches):
            rows = []
            first = batch.column(2)[0].as_py() << 40 if batch.num_rows else 0
            for doc_id, ids in zip(batch.column(0), encoder.encode_all(batch.column(1))):
                doc_id, ids = doc_id.as_py(), ids + end
                total = len(ids) // 4
                bounds = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start : 4 * stop], first + number))
                    number += 1
            columns = zip(*rows) if rows else [[]] * 6
            kinds = (batch.schema[0].type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids", "piece_id"]
            )

    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col), F.spark_partition_id().alias("task"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary, piece_id bigint"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """``doc_id, piece, start, length, ids, sequence_id, offset``: every document's token
    ids, and where they stand in the training sequences.

    NULL and empty texts consist of the end id alone and are packed like others, and
    so is each repeated row.  Places in a sequence follow each other without gaps.
    """
    cut = staged(pieces(docs, tokenizer, capacity, end_id, id_col, text_col), "pieces")
    whole = cut.where(F.col("length") == capacity).withColumns(
        {"sequence_id": -1 - F.col("piece_id"), "offset": F.lit(0).cast("long")}
    )
    short = cut.where(F.col("length") < capacity)
    places = pack_lengths(short.select("piece_id", "length"), capacity, group_pieces)
    return whole.unionByName(short.join(places, "piece_id")).drop("piece_id")
