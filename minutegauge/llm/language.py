"""Language identification by cross-parsing entropy.

A text is greedily parsed into the longest phrases that occur in a labelled sample of a language.
Each phrase costs the bits needed to encode a sample offset or a literal byte, which makes samples
of different sizes comparable. The language with the shortest encoding is predicted.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    substr,
    xxhash64,
)

from minutegauge.llm import words
from minutegauge.llm.cross_parsing import PhraseCounter, build_chunk_matrix
from minutegauge.llm.frames import nested_literal
from minutegauge.llm.runtime import prepare_workers

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_LETTER = r"\p{L}"

# Raw code lengths give overconfident scores, so it takes this many saved bits to double the odds.
_BITS_PER_DOUBLING = 8


@dataclass(frozen=True)
class LanguageModel:
    """Per-language text samples, lowercased and with a single space between runs of letters."""

    samples: dict[str, bytes]

    def predict(self, text: Column) -> Column:
        """Return a struct of `lang_pred` and `score` that depends only on the full text.

        The score is the predicted language's probability, normalized over all languages and an
        "unknown language" baseline. Ties are broken by language name, ascending. The result is
        'und' with a score of 0 if the text is null or has no letters, or if the model is empty.
        """
        prepare_workers(SparkSession.active())

        @arrow_udf("lang_pred string, score double")
        def cross_parse(texts: pa.Array) -> pa.Array:
            return words.map_in_chunks(self._predict_batch, texts)

        return cross_parse(make_valid_utf8(text))

    def _predict_batch(self, texts: pa.Array) -> pa.Array:
        languages = sorted(self.samples)
        tokenized = _lowercase_and_tokenize(texts)
        chunks, first_chunk_indices = build_chunk_matrix(tokenized)
        bits = np.empty((len(languages) + 1, len(texts)))
        for row, lang in enumerate(languages):
            sample = self.samples[lang]
            phrase_counts = _phrase_counter(sample).phrases(chunks)
            bits[row] = np.add.reduceat(
                phrase_counts, first_chunk_indices, dtype=int
            ) * np.log2(len(sample) + 256)
        bits[-1] = 8 * np.diff(tokenized.offsets)

        best_indices = bits[: max(len(languages), 1)].argmin(axis=0)
        odds = np.exp2((bits.min(axis=0) - bits) / _BITS_PER_DOUBLING)
        scores = odds[best_indices, np.arange(len(texts))] / odds.sum(axis=0)
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        has_prediction = has_letter.to_numpy(zero_copy_only=False) & bool(languages)
        labels = pa.array([*languages, UNDETERMINED]).take(
            np.where(has_prediction, best_indices, len(languages))
        )
        return pa.StructArray.from_arrays(
            [labels, scores * has_prediction], ["lang_pred", "score"]
        )


def fit_languages(
    labelled_df: DataFrame, *, sample_texts: int = 256, sample_chars: int = 32_768
) -> LanguageModel:
    """Fit a model on the (`text`, `lang`) rows that have a label and at least one letter.

    Each language's sample has at most `sample_chars` characters, taken as equal-length excerpts
    from at most `sample_texts` distinct texts. Texts and excerpts are selected by text hash, so
    duplicates and partitioning do not affect the model. Raises `ValueError` if there are more
    than `MAX_LANGUAGES` distinct labels.
    """
    valid_df = labelled_df.filter(
        isnotnull("lang") & col("text").rlike(_LETTER)
    ).select("lang", "text", pmod(xxhash64("text"), 1 << 53).alias("draw"))
    counts_df = valid_df.groupBy("lang").agg(approx_count_distinct("draw"))
    counts = dict(counts_df.limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")

    num_texts = nested_literal(counts, "map<string, long>")[col("lang")]
    length = floor(sample_chars / least(num_texts, lit(sample_texts)))
    start = col("draw") % greatest(F.length("text") - length + 1, lit(1)) + 1
    excerpts_df = (
        valid_df.filter(col("draw") / (1 << 53) * num_texts < 2 * sample_texts + 32)
        .select(
            "lang",
            "draw",
            make_valid_utf8(substr("text", start, length)).alias("excerpt"),
        )
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("rank") <= sample_texts)
        .groupBy("lang")
        .agg(array_join(array_sort(collect_list("excerpt")), " "))
    )
    return LanguageModel(
        {
            lang: _lowercase_and_tokenize(pa.array([text])).data.tobytes()
            for lang, text in excerpts_df.collect()
        }
    )


def filter_by_language(
    documents: DataFrame, model: LanguageModel, *, min_score: float = 0.25
) -> DataFrame:
    """Keep rows whose `text` scores at least `min_score` for one of the model's languages.

    Rows are returned unchanged. Null texts and texts without letters are always dropped. An empty
    model keeps all other rows.
    """
    if not model.samples:
        return documents.filter(col("text").rlike(_LETTER))
    score = model.predict(col("text"))["score"]
    return documents.filter((score > 0) & (score >= min_score))


@lru_cache(maxsize=16)
def _phrase_counter(sample: bytes) -> PhraseCounter:
    """Build the sample's automaton. Each takes about 10 MB, so the per-worker cache is bounded."""
    return PhraseCounter(sample)


def _lowercase_and_tokenize(texts: pa.Array) -> words.TokenizedTexts:
    return words.TokenizedTexts(pc.utf8_lower(texts), words.NON_LETTER_SPLIT_TABLE)
