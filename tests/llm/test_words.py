import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from minutegauge.llm import words

TEXT_FRAGMENTS = st.sampled_from([" ", "\n", "a", "A", "é", "\x00", "b" * 7, "c" * 16])
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=14).map("".join),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    expected = [(text or "").encode().lower().split() for text in texts]
    tokenized = words.TokenizedTexts(
        pa.array(["cut off", *texts], pa.string())[1:], words.WHITESPACE_SPLIT_TABLE
    )

    assert tokenized.counts.tolist() == list(map(len, expected))
    tokens = sum(expected, [])
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(TEXTS)
def test_chunks_cover_each_text_once_and_exceed_limit_by_at_most_one_text(texts):
    chunks = [
        texts[chunk]
        for chunk in words.iter_chunk_slices(pa.array(texts, pa.string()), 20)
    ]
    assert sum(chunks, []) == texts
    assert all(
        sum(len((text or "").encode()) for text in chunk[:-1]) <= 20 for chunk in chunks
    )
