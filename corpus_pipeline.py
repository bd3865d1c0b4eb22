"""Five-stage pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last preserve the input columns. See the operators in `heliospark.llm` for how nulls, ties and
duplicate rows are handled. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliospark.llm import bpe
from heliospark.llm.inputs import read_multilingual_vocabulary, read_documents
from heliospark.llm.jaccard import drop_near_duplicates
from heliospark.llm.language import identify_languages, train_language_model
from heliospark.llm.mixing import apply_mix
from heliospark.llm.queries import build_standard_mix, with_token_digests
from heliospark.llm.secret_scan import find_secrets, redacted
from heliospark.storage.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5
UNKNOWN_LANGUAGE_ODDS = 0.01


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or scores below `MIN_LANGUAGE_SCORE`.

    The model is trained on the input's `lang` labels. Without any labels, every text containing a
    letter is kept. Text that matches no trained language, such as unlabelled text in another
    script, is dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored = identify_languages(
        _nest_metadata(docs),
        model,
        keep=("text", "row"),
        unknown_odds=UNKNOWN_LANGUAGE_ODDS,
    )
    return _unnest_metadata(scored.filter(F.col("score") >= MIN_LANGUAGE_SCORE))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest `doc_id` in each near-duplicate cluster.

    Documents are linked when they share at least 80% of their five-word shingles. Duplicate rows
    are reduced to one, and texts without words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, keeping all rows and leaving other text unchanged."""
    scanned = find_secrets(_nest_metadata(docs))
    return _update_char_count(
        _unnest_metadata(scanned.withColumn("text", redacted("text", "spans")))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard source mix, emitting each zero, one or two times.

    Rows are returned in schedule order. Text is never truncated, so a source's last document may
    overshoot its target. Texts without words are dropped, and null counts as a separate source.
    """
    return _update_char_count(apply_mix(docs, build_standard_mix(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, `token_ids`, the token count and round-trip digests per row.

    Null or empty text produces no tokens.
    """
    vocabulary = read_multilingual_vocabulary(spark)
    return with_token_digests(
        bpe.encode(docs, vocabulary, ("doc_id", "source"), round_trip=True)
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("source_mix", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing to Parquet between stages."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _nest_metadata(docs: DataFrame) -> DataFrame:
    """Keep `text` and nest the other columns in a `row` struct so operators can't overwrite them."""
    return docs.select("text", F.struct("*").withField("text", F.lit("")).alias("row"))


def _unnest_metadata(df: DataFrame) -> DataFrame:
    return df.select(F.col("row").withField("text", F.col("text")).alias("row")).select(
        "row.*"
    )


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
