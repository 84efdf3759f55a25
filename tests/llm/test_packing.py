import os
from collections import Counter
from itertools import accumulate, product
from pathlib import Path
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from minutegauge.llm.cutting_stock import (
    solve_cutting_stock,
    bucket_lengths,
    solve_lp_relaxation,
)
from minutegauge.llm.packing import assemble_sequences, pack_documents
from minutegauge.llm.tokens import ID, Encoder, default_tokenizer
from tests.brute_force import group_by_key
from tests.building import inject_task_failure
from tests.comparing import collect_records
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

FRAGMENTS = [
    *(" ", " ", "\n", "\x1c", "\xa0", "\u0301", "'", "'s", "'LL", ".", ",", "!?", "7"),
    *(
        "Word",
        "the",
        "É",
        "ß",
        "µ",
        "İ",
        "ΟΔΟΣ",
        "漢字",
        "𝄞",
        "<|endoftext|>",
        "<",
        "|>",
        "\x00",
    ),
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_matches_full_text_tokenization(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json, 200)
    rng = Random(1)
    for _ in range(10):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(300)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_default_tokenizer_uses_fast_path_for_plain_words():
    encoder = Encoder(Path(default_tokenizer()).read_text(encoding="utf-8"))
    encoder.encode(pa.array(["first words,"]))
    with mock.patch.object(encoder, "_ids_of", side_effect=AssertionError):
        encoder.encode(pa.array(["Größere, été"]))


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 10**11), max_size=25))
def test_cutting_stock_assigns_each_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for pattern in solve_cutting_stock(histogram, 60):
        assert 0 < sum(length * count for length, count in pattern.counts.items()) <= 60
        assigned_counts.update(
            {
                length: count * pattern.repeats
                for length, count in pattern.counts.items()
            }
        )
    assert assigned_counts == histogram


@settings(deadline=None, max_examples=40)
@given(
    st.dictionaries(
        st.integers(4, 30), st.integers(10**4, 10**6), min_size=1, max_size=4
    )
)
def test_lp_relaxation_is_optimal_within_tolerance(histogram):
    lengths, demand = map(np.array, zip(*sorted(histogram.items())))
    basis, amounts = solve_lp_relaxation(lengths, demand, 30)
    all_patterns = np.array(
        list(product(*(range(30 // length + 1) for length in lengths)))
    )
    pattern_values = all_patterns[all_patterns @ lengths <= 30] @ np.linalg.inv(
        basis
    ).sum(axis=0)

    assert basis @ amounts == pytest.approx(demand)
    assert (
        pattern_values.max() < 1.002 or amounts.sum() < 1.002 * (lengths @ demand) / 30
    )


def test_column_generation_beats_first_fit_on_its_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert (
        sum(pattern.repeats for pattern in solve_cutting_stock(histogram, 100)) == 9000
    )


def test_rare_lengths_round_up_to_next_bucket():
    assert bucket_lengths({5: 100, 6: 1, 7: 100, 90: 1}, 3) == {5: 100, 7: 101, 90: 1}


@pytest.mark.parametrize("is_awkward", [False, True])
def test_packs_each_token_once_with_high_utilization(spark, is_awkward):
    rng = Random(2)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    rows = [
        (n, generate_text(rng, int(rng.expovariate(0.02)))) for n in range(400)
    ] + make_edge_case_rows(500)
    if is_awkward:
        rows = [(index, "a " * 140) for index in range(60)]
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    expected = {
        doc_id: [*encoding.ids, 1] for (doc_id, _), encoding in zip(rows, encodings)
    }

    packed_df = pack_documents(
        inject_task_failure(documents(spark, rows)), sequence_length=256
    )

    pieces = collect_records(packed_df.orderBy("offset"))
    coverage = Counter()
    for piece in pieces:
        ids, start = expected[piece["doc_id"]], piece["start"]
        assert (
            np.frombuffer(piece["ids"], ID).tolist()
            == ids[start : start + piece["length"]]
        )
        assert piece["doc_tokens"] == len(ids) and (is_awkward or start % 256 == 0)
        coverage.update(
            (piece["doc_id"], start + offset) for offset in range(piece["length"])
        )
    assert coverage == Counter((i, n) for i, _ in rows for n in range(len(expected[i])))

    sequences = group_by_key((piece["sequence_id"], piece) for piece in pieces)
    assert sorted(sequences) == list(range(len(sequences)))
    assert (len(sequences) - 1) * 256 * 0.99 <= coverage.total()
    for row in collect_records(assemble_sequences(packed_df, 256, pad_id=7)):
        sequence_pieces = sequences.pop(row["sequence_id"])
        end_offsets = list(accumulate(piece["length"] for piece in sequence_pieces))
        assert [piece["offset"] for piece in sequence_pieces] + [row["n_tokens"]] == [
            0,
            *end_offsets,
        ]
        assert row["ids"] == b"".join(
            p["ids"] for p in sequence_pieces
        ) + b"\7\0\0\0" * (256 - end_offsets[-1])
    assert not sequences


def test_rejects_zero_sequence_length(spark):
    with pytest.raises(ValueError, match="sequence_length"):
        pack_documents(documents(spark, []), sequence_length=0)
