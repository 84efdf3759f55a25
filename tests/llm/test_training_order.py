import shutil
from pathlib import Path
from random import Random
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from minutegauge.llm import training_order
from minutegauge.llm.feistel import Permutation
from minutegauge.llm.shared_files import published_file
from minutegauge.llm.tokens import default_tokenizer
from tests.building import inject_task_failure
from tests.comparing import collect_records, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

ROWS = [
    (doc_id, generate_text(Random(doc_id), 1 + doc_id)) for doc_id in range(150)
] + make_edge_case_rows(500)
OPTIONS = {"sequence_length": 128, "shard_sequences": 200, "key": "test"}


def write(rows, output_dir: Path, **options) -> training_order.Layout:
    with mock.patch.object(training_order, "_TEXT_BYTES_PER_BLOCK", 100_000):
        return training_order.write_training_shards(
            rows, str(output_dir), **OPTIONS, **options
        )


def read_shard_bytes(shard_dir: Path) -> list[bytes]:
    return [file.read_bytes() for file in sorted(shard_dir.glob("shard-*.bin"))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("shards")
    write(inject_task_failure(documents(spark, ROWS)), path)
    return path


@settings(deadline=None)
@given(st.integers(0, 3000), st.text(max_size=3))
def test_permutation_is_bijective_and_round_trips(size, key):
    permutation = Permutation(size, key)
    permuted = permutation.forward(np.arange(size))
    assert (
        sorted(permuted) == permutation.backward(permuted).tolist() == list(range(size))
    )


def test_different_keys_produce_uncorrelated_permutations():
    values = np.arange(5000)
    order_a, order_b = (Permutation(10**15, key).forward(values) for key in "ab")
    assert (
        np.abs(
            np.corrcoef([values, order_a, order_b, np.roll(order_a, 1)]) - np.eye(4)
        ).max()
        < 0.06
    )
    with pytest.raises(ValueError, match="between 0 and 9"):
        Permutation(10, "a").forward(np.array([10]))


def test_shards_contain_each_document_once_in_permuted_order(spark, folder):
    index = collect_records(
        training_order.read_training_index(spark, str(folder)).sort("sequence_id")
    )
    shards = read_shard_bytes(folder)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    sequences = np.frombuffer(b"".join(shards), "<u2").reshape(-1, 128)

    assert len(shards) > 3 and {len(shard) for shard in shards[:-1]} == {200 * 128 * 2}
    slots = Permutation(len(sequences), "test").forward(np.arange(len(sequences)))
    assert [(row["sequence_id"], row["slot"]) for row in index] == list(
        enumerate(slots)
    )
    assert not any(sequences[row["slot"], row["n_tokens"] :].any() for row in index)

    token_stream = np.concatenate(
        [sequences[row["slot"], : row["n_tokens"]] for row in index]
    ).tolist()
    ordered_doc_ids = dict.fromkeys(
        doc_id for row in index for doc_id in row["doc_ids"]
    )
    texts = [
        text or ""
        for target_id in ordered_doc_ids
        for doc_id, text in ROWS
        if doc_id == target_id
    ]
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert len(texts) == len(ROWS)
    assert token_stream == [
        token for encoding in encodings for token in (*encoding.ids, 1)
    ]


@pytest.mark.parametrize("start", [0, 199, 200, 531, 10**6])
def test_reading_resumes_at_any_slot(folder, start):
    actual = b"".join(
        ids.tobytes() for ids in training_order.read_in_order(f"file:{folder}", start)
    )
    assert actual == b"".join(read_shard_bytes(folder))[start * 256 :]


def test_rejects_truncated_shard_before_reading(folder, tmp_path):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    first_shard = min(copy_dir.glob("shard-*.bin"))
    first_shard.write_bytes(
        first_shard.read_bytes()[:-256]
    )  # Deliberately truncate the shard.
    with pytest.raises(ValueError, match="shard 0 has 50944 bytes instead of 51200"):
        next(training_order.read_in_order(f"file:{copy_dir}", 0, 1))


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(OSError, match="full"), published_file(
        f"file:{tmp_path}/a.bin"
    ) as file:
        file.write(b"half")
        raise OSError("the disk is full")
    assert not list(tmp_path.iterdir())


def test_rejects_negative_wave_count(spark, tmp_path):
    with pytest.raises(ValueError, match="must be positive"):
        write(documents(spark, ROWS), tmp_path, waves=-1)


def test_spark_reader_matches_shard_files(spark, folder):
    actual = collect_rows(
        training_order.read_training_shards(spark, str(folder)).orderBy("slot")
    )
    assert [row[:2] for row in actual] == [
        (slot, slot // 200) for slot in range(len(actual))
    ]
    assert b"".join(ids for *_, ids in actual) == b"".join(read_shard_bytes(folder))


def test_output_is_independent_of_partitioning_and_wave_count(spark, folder, tmp_path):
    write(documents(spark, ROWS[::-1]).repartition(3), tmp_path, waves=1)
    assert read_shard_bytes(tmp_path) == read_shard_bytes(folder)
