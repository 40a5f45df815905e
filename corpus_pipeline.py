"""Preprocess raw documents into packed training sequences.

The pipeline filters out toxic documents and unidentified languages, removes near-duplicates,
redacts PII, then tokenizes the text and packs it into sequences. Each stage's output is
materialized before the next stage reads it, so executor loss recomputes at most one stage's tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from wardlight.llm import jaccard, language, packing, pii, toxicity
from wardlight.llm.batches import set_default_arrow_batch_size
from wardlight.llm.pii_examples import generate_synthetic_examples
from wardlight.llm.queries import is_held_out, read_corpus_table
from wardlight.llm.tokens import default_tokenizer_path
from wardlight.scaling.scratch import new_scratch_path, scratch_scope
from wardlight.sources import files
from wardlight.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    set_default_arrow_batch_size(spark)
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return toxicity.drop_toxic(docs, toxicity.train_toxicity_model(docs, labels))


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not identified as one of the corpus languages."""
    set_default_arrow_batch_size(spark)
    return language.drop_unidentified(
        docs, language.train_filters(docs.filter(~is_held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping the lowest `doc_id` in each group."""
    set_default_arrow_batch_size(spark)
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with entity type placeholders and recompute `n_chars`."""
    set_default_arrow_batch_size(spark)
    redacted_df = pii.redact_personal_data(
        docs, pii.train_tagger(generate_synthetic_examples(spark))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a position in a 4,096-token sequence."""
    set_default_arrow_batch_size(spark)
    pieces = packing.split_into_pieces(docs, default_tokenizer_path())
    return packing.pack_pieces(pieces).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed pieces.

    Each stage overwrites the table named after it in `output_dir`. If `output_dir` is omitted,
    tables are written to the shared scratch directory and deleted when the application exits.
    The language stage drops null and empty texts, and the deduplication stage drops duplicate
    rows. Extra columns are preserved until the packing stage. Empty input yields an empty result.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(
                table_path(base_dir, name)
            )
        if output_dir is None:
            files.remove_at_exit(spark, base_dir)
        docs = read_corpus_table(spark, base_dir, name)
    return docs
