"""Files of token ids that give access to single short documents.

A store is a folder of two Parquet tables, so any file system that Spark writes
can hold it and a lost task leaves nothing half-written:

``dictionary``  one row: ``dictionary_hash`` and the zstandard dictionary
``blocks``      runs of documents in ascending id order.  ``frames`` holds one
                zstandard frame per document, back to back; ``doc_ids``, ``ends``
                (where each frame ends) and ``starts`` (ids in this write task's
                earlier documents) are its index; ``first_id`` and ``last_id`` let a
                reader skip blocks, and ``dictionary_hash`` names the dictionary.

Short arrays compress badly by themselves, so all frames share one dictionary,
trained on the serialised ids of a bounded sample of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from goldmeld.llm.tokens import text_encoder, token_ids, whole_text

SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 1 << 20
_BLOCK = (
    "task int, block int, first_id bigint, last_id bigint, dictionary_hash bigint, "
    "doc_ids array<bigint>, ends array<bigint>, starts array<bigint>, n_tokens bigint, frames binary"
)


def train_dictionary(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, end: bytes) -> bytes:
    """A zstandard dictionary from the ids of at most ``SAMPLE_DOCUMENTS`` documents of
    at most ``SAMPLE_CHARS`` characters.  Too few for training serve as they are."""
    short = docs.where(F.length(text_col).between(1, SAMPLE_CHARS)).select(id_col, text_col)
    sample = short.orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE_DOCUMENTS)
    arrays = [bytes(r["ids"]) + end for r in token_ids(sample, tokenizer, id_col, text_col).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        return b"".join(arrays)[:DICTIONARY_BYTES]


def write_token_store(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` and write a store to the new folder ``path``.

    NULL and empty texts consist of the end id alone.  Repeated rows are all
    written, next to each other.  Rows without an id come first.
    """
    spark = docs.sparkSession
    end = np.array([end_id], dtype="<u4").tobytes()
    dictionary = train_dictionary(docs, tokenizer, id_col, text_col, end)
    dictionary_hash = xxhash.xxh3_64_intdigest(dictionary) >> 1
    spark.createDataFrame([(dictionary_hash, dictionary)], "dictionary_hash bigint, dictionary binary").write.parquet(
        f"{path}/dictionary"
    )

    def run(batches):
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        encoder = text_encoder(tokenizer)
        written, number, block, size = 0, 0, [], 0

        def close():
            ids, frames, starts = zip(*block)
            known = [i for i in ids if i is not None] or [None]
            row = (task, number, known[0], known[-1], dictionary_hash, list(ids))
            row += (np.cumsum([len(f) for f in frames]).tolist(), list(starts), written - starts[0], b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            task = batch.column(2)[0].as_py() if batch.num_rows else 0
            for doc_id, ids in zip(batch.column(0), encoder.encode_all(batch.column(1))):
                ids += end
                frame = compressor.compress(ids)
                block.append((doc_id.as_py(), frame, written))
                written += len(ids) // 4
                size += len(frame)
                if size >= BLOCK_BYTES:
                    yield close()
                    number, block, size = number + 1, [], 0
        if block:
            yield close()

    names = [field.split()[0] for field in _BLOCK.replace("array<bigint>", "array").split(", ")]
    longs = pa.list_(pa.int64())
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), longs, longs, longs, pa.int64(), pa.binary()]
    ordered = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col)).repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id").withColumn("task", F.spark_partition_id())
    ordered.mapInArrow(run, _BLOCK).write.option("compression", "none").option("parquet.block.size", 32 << 20).parquet(
        f"{path}/blocks"
    )


def read_token_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id, start, ids`` from a store: all documents, or those in ``doc_ids``, for
    which only the blocks that can hold them are read and only their frames unpacked.

    ``start`` counts the ids of all documents before this one.
    """
    dictionary_hash, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    dictionary = bytes(dictionary)
    blocks = spark.read.schema(_BLOCK).parquet(f"{path}/blocks")
    # One row per write task.
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = blocks.groupBy("task").agg(F.sum("n_tokens").alias("n")).select(
        "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        low, high = (min(wanted), max(wanted)) if wanted else (0, -1)
        blocks = blocks.where((F.col("last_id") >= low) & (F.col("first_id") <= high))

    def run(batches):
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        for batch in batches:
            for block in batch.to_pylist():
                if block["dictionary_hash"] != dictionary_hash:
                    raise ValueError("a block was written with another dictionary")
                rows, begin = [], 0
                for doc_id, end, start in zip(block["doc_ids"], block["ends"], block["starts"]):
                    if wanted is None or doc_id in wanted:
                        rows.append((doc_id, block["before"] + start, unpack(block["frames"][begin:end])))
                    begin = end
                if rows:
                    columns = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))],
                        ["doc_id", "start", "ids"],
                    )

    used = blocks.join(F.broadcast(tasks), "task").select(
        "dictionary_hash", "doc_ids", "ends", "starts", "before", "frames"
    )
    return used.mapInArrow(run, "doc_id bigint, start bigint, ids binary")
