"""Each pipeline stage filters exactly the expected rows from its input."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from feedloom.llm.queries import read_corpus_table
from feedloom.workspace import written
from tests.compare import collect_sorted_rows
from tests.llm.corpus import TextGenerator

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "score": pa.string(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def write_corpus(output_dir, **tables) -> str:
    for name, fields in SCHEMAS.items():
        rows = [dict(zip(fields, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_each_stage_drops_expected_rows(spark, tmp_path):
    generator = TextGenerator(12)
    benchmark_text = generator.text(30)
    clean_rows = [(n, generator.text(60 + n)) for n in range(80)] + [
        (None, generator.text(90))
    ]
    drops_by_stage = {
        "language_id": [(100, None), (101, ""), (102, "12 34 !!")],
        # Synthetic low-quality text: words separated by symbols.
        "quality": [
            (n, " ### ".join(generator.words(n - 170))) for n in range(200, 240)
        ],
        "near_duplicates": [
            clean_rows[0],
            (300, clean_rows[1][1]),
            (301, generator.edited(clean_rows[70][1], 1)),
        ],
        "decontamination": [
            (400, f"{generator.text(40)} {benchmark_text} {generator.text(40)}")
        ],
        "sentencepiece": [],
    }
    remaining_rows = clean_rows + [
        row for rows in drops_by_stage.values() for row in rows
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None if doc_id == 5 else "aa", "own")
            for doc_id, text in remaining_rows
        ],
        labels=[(n, 1) for n in range(60)] + [(n, 0) for n in range(200, 230)],
        benchmark=[(0, benchmark_text)],
    )

    docs_df = read_corpus_table(spark, data_dir, "documents")
    assert [name for name, _ in corpus_pipeline.STAGES] == list(drops_by_stage)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = written(stage(spark, docs_df, data_dir))
        for row in drops_by_stage[name]:
            remaining_rows.remove(row)
        assert docs_df.columns == list(SCHEMAS["documents"]) and set(
            collect_sorted_rows(docs_df, "score")
        ) == {("own",)}
        assert sorted(
            collect_sorted_rows(docs_df, "doc_id", "text"), key=repr
        ) == sorted(remaining_rows, key=repr), name
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert len(encoded) == len(clean_rows) and all(
        row.round_trips and row.n_pieces == len(row.ids) > 0 for row in encoded
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (
        result_df.columns == ["doc_id", "ids", "n_pieces", "round_trips"]
        and result_df.count() == 0
    )
