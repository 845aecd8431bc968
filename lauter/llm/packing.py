"""Pack documents into fixed-length training sequences by concatenating and chunking them.

The first pass tokenizes each partition and keeps a running token count. Prefix sums over the
partition totals give each document its offset in the global token stream, and the second pass
splits that stream into sequences. Only the last sequence can be incomplete, and no tokens are
shuffled.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lauter.llm.arrays import to_binary_array, split_batches
from lauter.llm.tokens import Encoder
from lauter.operators.skew import skew_join
from lauter.sources.scratch import materialize

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    sequence_length: int = 2_048,
) -> DataFrame:
    """Tokenize documents in input order and split them into pieces at sequence boundaries.

    Each document is encoded as its token ids followed by `end_id`, `doc_tokens` in total. Each
    output row is a piece of `length` tokens that begins at `start` in the document and at `offset`
    in sequence `sequence_id`. `ids` holds the token ids as bytes. `doc_start` is the document's
    offset in the global token stream and distinguishes documents with the same `doc_id`.

    A null or empty text is encoded as just `end_id`, and a long text can span multiple sequences.
    All rows are packed, including duplicates and rows with a null id. Other columns are ignored.
    Empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    with_offsets = _add_document_offsets(
        _encode_documents(docs, tokenizer_file, end_id)
    )
    first_sequence = F.expr(f"doc_start div {sequence_length}")
    last_sequence = F.expr(f"(doc_start + doc_tokens - 1) div {sequence_length}")
    sequence_start = F.col("sequence_id") * sequence_length
    piece_start = F.greatest("doc_start", sequence_start)
    piece_end = F.least(
        F.col("doc_start") + F.col("doc_tokens"), sequence_start + sequence_length
    )
    start = piece_start - F.col("doc_start")
    length = piece_end - piece_start
    pieces = with_offsets.withColumn(
        "sequence_id", F.explode(F.sequence(first_sequence, last_sequence))
    )
    return pieces.select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        "doc_start",
        F.substring(
            "ids", start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize
        ).alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2_048
) -> DataFrame:
    """Combine pieces into one training row per sequence, with `n_tokens`, `ids` and `boundaries`.

    `boundaries` records each piece's position and origin, for cross-document attention masking.
    `ids` is padded to `sequence_length` unless its length is already a power of two.
    """
    piece = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length)
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(ids, padding).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode_documents(
    docs: DataFrame, tokenizer_file: str | Path, end_id: int
) -> DataFrame:
    """Tokenize the documents, materializing them so counting and splitting read the same rows."""
    definition = Path(tokenizer_file).read_text("utf-8")
    tokenizer = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    encoded = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_encode_partition, tokenizer, end_id),
        "doc_id long, tokens_before long, doc_tokens long, ids binary",
    )
    return materialize(
        encoded.withColumn("partition", F.spark_partition_id()), "tokens"
    )


def _encode_partition(
    tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcasts across tasks, so storing the encoder here preserves its word cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
    encoder = tokenizer.value["encoder"]
    tokens_before = 0
    for batch in split_batches(batches, "text"):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids.astype(ID_TYPE, copy=False), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "tokens_before": tokens_before + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
        )
        tokens_before += len(ids)


def _add_document_offsets(encoded: DataFrame) -> DataFrame:
    """Add `doc_start`. The prefix sums run over one row per partition, not per document."""
    totals = encoded.groupBy("partition").agg(F.sum("doc_tokens").alias("total"))
    prefix_sum = F.sum("total").over(Window.orderBy("partition")) - F.col("total")
    offsets = materialize(
        totals.select("partition", prefix_sum.alias("partition_start")), "starts"
    )
    with_offsets = skew_join(encoded, offsets, ["partition"], "tokens_before")
    return with_offsets.withColumn(
        "doc_start", F.col("partition_start") + F.col("tokens_before")
    )
