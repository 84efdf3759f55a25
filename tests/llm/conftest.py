import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory, small_archive) -> str:
    """Create a corpus directory of empty tables with the expected schemas."""
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(f"{small_archive}/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
