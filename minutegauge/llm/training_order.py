"""Write token ids to disk in training order, so that a trainer can read them sequentially.

A keyed permutation assigns each sequence a *slot*, its position in the training order. Shard k
stores a fixed range of slots as raw little-endian ids. Sequences have a fixed size, so the byte
offset of any slot can be computed without an index. Training resumes by seeking to that offset.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    expr,
    pmod,
    regexp_extract,
    xxhash64,
)

from minutegauge.llm import words
from minutegauge.llm.feistel import Permutation
from minutegauge.llm.frames import integer_divide, total_text_bytes, with_running_offset
from minutegauge.llm.runtime import CHECKPOINT_CONF, prepare_workers
from minutegauge.llm.shared_files import create_output_folder, open_file, published_file
from minutegauge.llm.tokens import default_tokenizer, token_pieces, vocabulary_size
from minutegauge.session import override_if_unset
from minutegauge.sources.files import qualify_path
from minutegauge.sources.workspace import materialized

PAD_ID = 0

_INDEX_SCHEMA = "slot long, sequence_id long, n_tokens long, doc_ids array<long>"
_TEXT_BYTES_PER_BLOCK = 4 << 20
_READ_BYTES = 4 << 20


@dataclass(frozen=True)
class Layout:
    """Metadata needed to read the shards. Written last, so it also marks the folder as complete."""

    sequences: int
    sequence_length: int
    shard_sequences: int
    id_type: str
    key: str

    @classmethod
    def load(cls, folder_uri: str) -> "Layout":
        with open_file(f"{folder_uri}/layout.json") as file:
            return cls(**json.loads(file.read()))

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.id_type).itemsize

    def require_whole(self, shard: int, size: int) -> None:
        """Raise ValueError unless `size` is the expected byte size of the complete shard."""
        num_slots = min(
            self.shard_sequences, self.sequences - shard * self.shard_sequences
        )
        if size != num_slots * self.stride:
            raise ValueError(
                f"shard {shard} has {size} bytes instead of {num_slots * self.stride}"
            )


def write_training_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    *,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    waves: int = 3,
) -> Layout:
    """Tokenize (`doc_id`, `text`) rows and write the sequences in the order determined by `key`.

    See `token_pieces` for the input format and the handling of nulls and duplicate rows. Documents
    are hash-partitioned by id and length into blocks of a few megabytes, concatenated within each
    block, and split into sequences; only a block's last sequence is padded. Rows with the same id
    and length have their pieces interleaved. Token ids use two bytes if the vocabulary fits,
    otherwise four. The output is independent of the input partitioning. Empty input produces a
    layout with no sequences.

    `folder` must be empty. Shards are written in `waves` sequential passes, each covering a range
    of slots, so that only that fraction of the corpus is shuffled at a time.
    """
    if min(sequence_length, shard_sequences, waves) < 1:
        raise ValueError("sequence_length, shard_sequences and waves must be positive")
    spark = documents.sparkSession
    folder_uri = create_output_folder(spark, folder)
    tokenizer_file = tokenizer_file or default_tokenizer()
    id_type = np.dtype("<u2" if vocabulary_size(tokenizer_file) <= 1 << 16 else "<u4")
    pieces = token_pieces(documents, tokenizer_file, sequence_length, id_type=id_type)
    num_blocks = total_text_bytes(documents) // _TEXT_BYTES_PER_BLOCK + 1

    with (
        override_if_unset(spark, CHECKPOINT_CONF),
        materialized(
            _build_sequences(pieces, num_blocks, sequence_length, id_type)
        ) as sequences,
        materialized(_bases(sequences, num_blocks)) as block_offsets,
    ):
        layout = Layout(
            sequences.count(), sequence_length, shard_sequences, id_type.str, key
        )
        slotted = _with_slots(
            sequences, block_offsets, Permutation(layout.sequences, key)
        )
        shard_bounds = sorted(
            {layout.shards * wave // waves for wave in range(waves + 1)}
        )
        index_uri = create_output_folder(spark, f"{folder_uri}/index")
        for start, end in pairwise(shard_bounds):
            _write_shards(slotted, folder_uri, layout, range(start, end)).write.parquet(
                index_uri, "append"
            )
    with published_file(f"{folder_uri}/layout.json") as file:
        file.write(json.dumps(asdict(layout)).encode())
    return layout


def read_in_order(
    folder_uri: str, start: int = 0, end: int | None = None
) -> Iterator[np.ndarray]:
    """Yield sequences from slot `start` onward as 2-D arrays, one sequence per row.

    No Spark session is needed. `folder_uri` must include the scheme, e.g. file:/data/shards. A
    shard of the wrong size raises ValueError before any of it is read.
    """
    layout = Layout.load(folder_uri)
    end = layout.sequences if end is None else min(end, layout.sequences)
    while start < end:
        shard, position = divmod(start, layout.shard_sequences)
        shard_end = min(end, (shard + 1) * layout.shard_sequences)
        with open_file(_shard_path(folder_uri, shard)) as file:
            layout.require_whole(shard, file.size())
            file.seek(position * layout.stride)
            while start < shard_end:
                count = min(shard_end - start, _READ_BYTES // layout.stride + 1)
                ids = np.frombuffer(file.read(count * layout.stride), layout.id_type)
                yield ids.reshape(count, layout.sequence_length)
                start += count


def read_training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each sequence as `slot`, `shard` and padded `ids`, encoded in the layout's id type."""
    prepare_workers(spark)
    folder_uri = qualify_path(spark, folder)
    layout = Layout.load(folder_uri)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard for batch in batches for shard in batch["shard"].to_pylist()
        ):
            slot = shard * layout.shard_sequences
            for ids in read_in_order(folder_uri, slot, slot + layout.shard_sequences):
                binary_ids = words.to_binary_array(
                    ids, np.full(len(ids), layout.sequence_length)
                )
                slots = np.arange(slot, slot + len(ids))
                shards = np.full(len(ids), shard)
                yield pa.record_batch(
                    {"slot": slots, "shard": shards, "ids": binary_ids}
                )
                slot += len(ids)

    # Scan the files to give Spark a realistic size estimate, or a join might broadcast the rows.
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="shard-*.bin")
    shards = files.select(
        regexp_extract("path", r"(\d+)\.bin$", 1).cast("long").alias("shard")
    )
    return shards.mapInArrow(read_partition, "slot long, shard long, ids binary")


def read_training_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `sequence_id`, `n_tokens` (excluding padding) and `doc_ids` of each `slot`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _shard_path(folder_uri: str, shard: int) -> str:
    return f"{folder_uri}/shard-{shard:08d}.bin"


def _build_sequences(
    pieces: DataFrame, num_blocks: int, length: int, id_type: np.dtype
) -> DataFrame:
    def pack_block(block: pa.Table) -> pa.Table:
        sort_keys = ("doc_id", "doc_tokens", "start", "ids")
        block = block.sort_by([(name, "ascending") for name in sort_keys])
        ids = words.flatten_binary_array(block["ids"], id_type)
        starts = np.arange(0, len(ids), length)
        piece_starts = words.lengths_to_offsets(block["length"].to_numpy())[:-1]
        first_pieces = np.searchsorted(piece_starts, starts, "right") - 1
        piece_counts = np.searchsorted(piece_starts, starts + length) - first_pieces
        piece_indices = np.repeat(first_pieces, piece_counts) + words.segment_positions(
            piece_counts
        )
        doc_ids = block["doc_id"].combine_chunks().take(piece_indices)
        padded = np.pad(ids, (0, -len(ids) % length), constant_values=PAD_ID)
        return pa.table(
            {
                "block": np.full(len(starts), block["block"][0].as_py()),
                "number": np.arange(len(starts)),
                "n_tokens": np.minimum(len(ids) - starts, length),
                "doc_ids": pa.ListArray.from_arrays(
                    words.lengths_to_offsets(piece_counts), doc_ids
                ),
                "ids": words.to_binary_array(padded, np.full(len(starts), length)),
            }
        )

    schema = "block long, number long, n_tokens long, doc_ids array<long>, ids binary"
    block_pieces = pieces.withColumn(
        "block", pmod(xxhash64("doc_id", "doc_tokens"), num_blocks)
    )
    sequences = block_pieces.groupBy("block").applyInArrow(pack_block, schema)
    return sequences.withColumn("doc_ids", array_distinct("doc_ids"))


def _bases(sequences: DataFrame, num_blocks: int) -> DataFrame:
    """Return each block's base offset: the number of sequences in all preceding blocks.

    Materialize the result so that Spark can decide whether to broadcast it.
    """
    counts = sequences.groupBy("block").count()
    offsets = with_running_offset(counts, col("count"), [], ["block"], num_blocks)
    return offsets.select("block", col("running_offset").alias("base"))


def _with_slots(
    sequences: DataFrame, block_offsets: DataFrame, permutation: Permutation
) -> DataFrame:
    @arrow_udf("long")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(sequence_ids.to_numpy()))

    indexed = sequences.join(block_offsets, "block").withColumn(
        "sequence_id", expr("base + number")
    )
    return indexed.withColumn("slot", assign_slots("sequence_id"))


def _write_shards(
    sequences: DataFrame, folder_uri: str, layout: Layout, shards: range
) -> DataFrame:
    """Return the index rows for `shards`. Evaluating them writes one shard file per task."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = shards[TaskContext.get().partitionId()]
        with published_file(_shard_path(folder_uri, shard)) as file:
            for batch in batches:
                file.write(b"".join(batch["ids"].to_pylist()))
                yield batch.drop_columns("ids")
            layout.require_whole(shard, file.tell())

    partition_id = (
        integer_divide(col("slot"), layout.shard_sequences) - shards.start
    ).cast("int")
    return (
        sequences.select("slot", "sequence_id", "n_tokens", "doc_ids", "ids")
        .filter(partition_id.between(0, len(shards) - 1))
        .repartitionById(len(shards), partition_id)
        .sortWithinPartitions("slot")
        .mapInArrow(write_partition, _INDEX_SCHEMA)
    )
