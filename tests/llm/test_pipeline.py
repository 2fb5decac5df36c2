"""Test that each pipeline stage removes only the content it targets. All texts are synthetic."""

from pathlib import Path

import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from shelfcensus.llm.queries import BYTE_TOKENIZER_FILE
from shelfcensus.llm.tables import CORPUS_TABLES, read_corpus_table, tokenizer_path
from shelfcensus.storage import scratch_scope, checkpoint_to_scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    generate_text,
    table,
    add_colliding_columns,
)
from tests.support import assert_rows

ITEM = generate_text("item", 20)
PASSAGE = generate_text("passage", 60)
RESULT_COLUMNS = (
    "score",
    "emptied",
    "deleted_lines",
    "component_id",
    "n_words",
    "contaminated",
    "token_ids",
)

CLEAN = [
    *((n, generate_text(n, 40)) for n in range(300)),
    *enumerate(EDGE_CASE_TEXTS, 300),
    (None, generate_text("unnamed", 40)),
    (320, generate_text("long", 100_000)),
    (321, f"{PASSAGE}\nThe first to say so."),
]
TOXIC = [
    (n, f"{generate_text(n, 20)} grrawk quxxor {generate_text(-n, 20)}")
    for n in range(400, 440)
]
DUPLICATES = [(500, PASSAGE), (501, f"Said again:\n{PASSAGE}")]
NEAR_DUPLICATES = [
    CLEAN[7],
    (600, f"{generate_text(8, 40)} more"),
    (601, generate_text(8, 40)),
]
CONTAMINATED = [(700, f"{generate_text(700, 30)} {ITEM}")]
EXPECTED_RETAINED = [*CLEAN, (501, "Said again:")]


def data_folder(spark, base_dir: Path, texts) -> str:
    rows_by_table = {
        "documents": [
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in texts
        ],
        "labels": [
            (doc_id, None, int((doc_id, text) in TOXIC)) for doc_id, text in texts
        ],
        "benchmark": [(1, ITEM)],
    }
    for name, rows in rows_by_table.items():
        df = add_colliding_columns(
            table(spark, CORPUS_TABLES[name], rows), *RESULT_COLUMNS
        )
        df.write.parquet(f"{base_dir}/{name}.parquet")
    return str(base_dir)


def test_each_stage_produces_expected_rows(spark, tmp_path):
    data_dir = data_folder(
        spark, tmp_path, CLEAN + TOXIC + DUPLICATES + NEAR_DUPLICATES + CONTAMINATED
    )
    docs_df = read_corpus_table(spark, data_dir, "documents")
    expected_by_stage = [
        CLEAN + DUPLICATES + NEAR_DUPLICATES + CONTAMINATED,
        EXPECTED_RETAINED + NEAR_DUPLICATES + CONTAMINATED,
        EXPECTED_RETAINED + CONTAMINATED,
        EXPECTED_RETAINED,
    ]
    for (_, stage), expected in zip(STAGES, expected_by_stage):
        input_dtypes = docs_df.dtypes
        docs_df = checkpoint_to_scratch(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        assert_colliding_columns_preserved(docs_df)
        expected_rows = [
            (doc_id, text, text and len(text) or None, *RESULT_COLUMNS)
            for doc_id, text in expected
        ]
        assert_rows(
            docs_df.select("doc_id", "text", "n_chars", *RESULT_COLUMNS), expected_rows
        )

    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER_FILE))
    encoded = [
        (doc_id, tokenizer.encode(text or "").ids) for doc_id, text in EXPECTED_RETAINED
    ]
    assert_rows(
        STAGES[-1][1](spark, docs_df, data_dir),
        [(doc_id, ids, len(ids)) for doc_id, ids in encoded],
    )


@pytest.mark.parametrize("texts", [[], [(1, "alone"), (2, "ALONE"), *CONTAMINATED]])
def test_full_run_retains_only_final_scratch_table(spark, tmp_path, texts):
    with scratch_scope(spark) as scratch_tables:
        assert_rows(
            run(spark, data_folder(spark, tmp_path, texts)).select("doc_id"),
            [(1,)] * bool(texts),
        )
        assert len(scratch_tables) == 1
