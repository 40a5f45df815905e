"""Queries that run the corpus operators on a directory of tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from wardlight.llm import (
    bpe,
    jaccard,
    language,
    learned_index,
    packing,
    pii,
    sharding,
    top_k,
    toxicity,
)
from wardlight.llm.pii_examples import generate_synthetic_examples
from wardlight.llm.tokens import default_tokenizer_path
from wardlight.scaling.scratch import new_scratch_path
from wardlight.sources.tables import table_path

SHARDS = 8


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `folder` using its stored schema."""
    return spark.read.parquet(table_path(folder, table_name))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return learned_index.find_nearest_neighbours(
        learned_index.build_index(embeddings), embeddings.filter("vec_id % 100 = 0")
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 integer inner products for each embedding whose id is divisible by 100."""
    quantized_df = top_k.quantize(read_corpus_table(spark, folder, "embeddings"))
    return top_k.find_top_inner_products(
        quantized_df, quantized_df.filter("id % 100 = 0")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (Jaccard >= 0.8 on 5-word shingles)."""
    return jaccard.assign_similarity_classes(
        read_corpus_table(spark, folder, "documents")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model fitted on the training split."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = toxicity.train_toxicity_model(docs, labels.filter(~is_held_out()))
    return toxicity.score_toxicity(docs, model, result_column="score").select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with filters built from the training split."""
    docs = read_corpus_table(spark, folder, "documents")
    filters = language.train_filters(docs.filter(~is_held_out()))
    return language.identify_languages(docs, filters).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("identified.language").alias("lang_pred"),
        "identified.score",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List every document's PII spans, with counts and a digest of the pattern matches."""
    docs = read_corpus_table(spark, folder, "documents")
    pii_df = pii.find_personal_data(
        docs, pii.train_tagger(generate_synthetic_examples(spark))
    )

    def format_spans(spans_column: str) -> Column:
        return array_join(
            transform(
                spans_column,
                lambda span: concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("matches", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii_df.withColumn(
        "matches", F.filter("spans", lambda span: span.by_pattern)
    ).select(
        "doc_id",
        *map(count_matches, pii.PATTERNS),
        sha2(format_spans("matches"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the ids and decoded text."""
    tokenizer_path = default_tokenizer_path()
    encoded_df = bpe.encode_texts(
        read_corpus_table(spark, folder, "documents"), tokenizer_path
    )
    return bpe.decode_ids(encoded_df, tokenizer_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of every piece."""
    pieces = packing.split_into_pieces(
        read_corpus_table(spark, folder, "documents"), default_tokenizer_path()
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_shards(
    spark: SparkSession, folder: str, slot_map_folder: str | None = None
) -> DataFrame:
    """Split the documents into eight shards of similar byte size and return each document's shard and position."""
    records = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
    )
    sharded_df = sharding.shard_records(
        records, slot_map_folder or new_scratch_path(spark, "slot-map"), SHARDS
    )
    return sharded_df.select(
        *records.columns,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
