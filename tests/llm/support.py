"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "row",
    "group",
    "slice",
    "count",
    "digest",
    "node",
    "cell",
    "score",
    "rank",
    "vector",
    "toxic",
    "language",
    "ids",
    "number",
    "first",
    "offset",
    "shard",
    "spans",
    "class_id",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "12345 !!!",
    "\0",
    "İstanbul ΟΔΟΣ ǅ ﬁn Straße",
    "é̖ 한국어 각 日本語 😀👩‍👩‍👧",
    "a b c\x1cd\x0be\r\nf",
    "it's <|endoftext|> we'll<|startoftext|>!'s",
]


def create_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) tuples, or from texts using their zero-based index as the ID."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
        )
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *[
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ka lo mi ne ru sa te vo an el ur im",
) -> str:
    """Generate a text of `n_words` random words built from the given syllables."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
