"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from minutegauge.schemas import LONG, STRING
from tests.building import table

SYLLABLES = {
    "aa": "the an re tion ing ou st wh ea ly".split(),
    "bb": "sch ei ung ü ver keit pf ge ß lich".split(),
    "cc": "ción ñ os que ll rr ado í ja mente".split(),
}

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key row score spans found shard slot size component first copy ids piece node length start "
    "candidates statistics draw digest payload sha1 redacted hit_words _block _label"
).split()


def generate_text(rng: Random, num_words: int, language: str = "aa") -> str:
    """Generate `num_words` words in a synthetic language, grouped into sentences."""
    syllables = SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 11]) for start in range(0, num_words, 11)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with random strings."""
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = "".join(rng.choices("bcdfgh", k=9))
    return " ".join(words)


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Build (id, text) rows with nulls, empty and long texts, duplicates and special characters."""
    texts = [
        *(
            None,
            None,
            "",
            " \t\r\n",
            "x",
            "12 ...",
            "\x00",
            "\ufeff𝄞 É é İ",
            "y" * 70_000,
        ),
        generate_text(Random(first_id), 30_000),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (-first_id, "a row that comes twice over")
    return [*rows, duplicate_row, duplicate_row, (None, "a row without any id at all")]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (id, text) rows, plus columns to expose name collisions."""
    return add_conflicting_columns(table(spark, rows, doc_id=LONG, text=STRING))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
