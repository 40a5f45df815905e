"""End-to-end tests of each corpus pipeline stage. All documents, insults and addresses are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import generate_text
from wardlight.llm.queries import read_corpus_table


def write_corpus(directory, rows):
    doc_ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = [text for _, text in rows]
    columns = {
        "doc_id": doc_ids,
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(
            ["xx" if doc_id < 200 else None for doc_id, _ in rows], pa.string()
        ),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
        "digest": pa.repeat("extra", len(rows)),
    }
    pq.write_table(pa.table(columns), directory / "documents.parquet")
    toxic_labels = pa.array(
        ["idiot" in (text or "") for text in texts], pa.bool_()
    ).cast(pa.int32())
    pq.write_table(
        pa.table({"doc_id": doc_ids, "toxic": toxic_labels})[:150],
        directory / "labels.parquet",
    )
    return str(directory)


def test_each_stage_produces_expected_output(spark, tokenizer, tmp_path):
    rng = random.Random(1)
    texts = {
        doc_id: generate_text(rng, 120) + " idiot" * (doc_id >= 120)
        for doc_id in range(150)
    }
    texts |= {
        200: f"{generate_text(rng, 80)} 1d10t",
        201: None,
        202: "",
        203: "12 345",
        204: "ξψω ωψξ",
    }
    texts |= {
        205: texts[1],
        206: f"{texts[2]} ka",
        207: f"{generate_text(rng, 5000)} ada@example.org",
    }
    input_dir = write_corpus(tmp_path, [*texts.items(), (3, texts[3])])
    output_dir = str(tmp_path / "out")

    pieces = (
        corpus_pipeline.run(spark, input_dir, output_dir)
        .orderBy("doc_id", "piece")
        .collect()
    )

    expected_ids = set(texts)
    dropped_ids_by_stage = {
        "toxicity": {*range(120, 150), 200},
        "language_id": {201, 202, 203, 204},
        "near_duplicates": {205, 206},
    }
    for stage, dropped_ids in dropped_ids_by_stage.items():
        stage_df, expected_ids = (
            read_corpus_table(spark, output_dir, stage),
            expected_ids - dropped_ids,
        )
        assert (
            stage_df.columns == pq.read_schema(f"{input_dir}/documents.parquet").names
        )
        assert {row.doc_id: row.text for row in stage_df.collect()} == {
            doc_id: texts[doc_id] for doc_id in expected_ids
        }
    texts[207] = texts[207].replace("ada@example.org", "[EMAIL]")
    redacted_rows = (
        read_corpus_table(spark, output_dir, "pii")
        .select("doc_id", "text", "n_chars")
        .collect()
    )
    assert sorted(redacted_rows) == [
        (doc_id, texts[doc_id], len(texts[doc_id])) for doc_id in sorted(expected_ids)
    ]
    packed_tokens = np.frombuffer(
        b"".join(piece.ids for piece in pieces), "<u4"
    ).tolist()
    encoded = [
        tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [1]
        for doc_id in sorted(expected_ids)
    ]
    assert packed_tokens == sum(encoded, [])


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
