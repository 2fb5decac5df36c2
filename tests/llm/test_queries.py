"""Validate queries on generated tables against SQL, the tokenizers library, plain Python and held-out labels."""

import zlib
from hashlib import sha256
from itertools import accumulate, groupby

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfcensus.llm import queries
from shelfcensus.llm.tables import read_corpus_table, tokenizer_path
from tests.llm import test_line_runs, test_personal_data, test_text_stats
from tests.llm.corpus import table
from tests.support import assert_rows, get_generated_data_dir, watching


@pytest.fixture(scope="module")
def data_dir():
    return get_generated_data_dir("sf0.001")


@pytest.fixture(scope="module")
def sql(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "conversations", "pages"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return lambda statement: connection.sql(statement).fetchall()


@pytest.fixture(scope="module")
def texts(sql):
    return dict(sql("SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"))


def digest(text):
    return sha256(text.encode()).hexdigest()


def reference_token_ids(file_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(file_name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            list(texts.values()), add_special_tokens=False
        )
    ]


def run_without_python_udfs(spark, query, data_dir):
    """Collect the query's rows, asserting that its plans contain no Python UDFs or nested loop joins."""
    with watching(spark) as metrics:
        rows = query(spark, data_dir).collect()
    assert not any(
        marker in plan
        for plan in metrics.plans
        for marker in ("Python", "InArrow", "InPandas", "NestedLoop")
    )
    return rows


def test_benchmark_overlap(spark, data_dir, sql, statements):
    assert_rows(
        run_without_python_udfs(spark, queries.benchmark_overlap, data_dir),
        sql(statements["benchmark_overlap"]),
    )


def test_shingle_components(spark, data_dir, sql, statements):
    assert_rows(
        queries.shingle_components(spark, data_dir),
        sql(statements["shingle_components"]),
    )


def test_url_verdicts(spark, data_dir, sql):
    rows = run_without_python_udfs(spark, queries.url_verdicts, data_dir)
    assert_rows([(row.page_id,) for row in rows], sql("SELECT page_id FROM pages"))
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    assert all(
        row.verdict
        == verdict_by_rule.get(row.rule, "block" if row.purity >= 0.8 else "allow")
        for row in rows
    )


def test_texts_without_repeated_runs(spark, data_dir, texts):
    cleaned = test_line_runs.brute_force_delete_runs(
        texts.items(), min_lines=3, min_words=50
    )
    expected = [
        (doc_id, text, len(lines), emptied) for doc_id, text, lines, emptied in cleaned
    ]
    assert_rows(queries.texts_without_repeated_runs(spark, data_dir), expected)


def test_quality_verdicts(spark, data_dir, texts):
    rows = queries.quality_verdicts(spark, data_dir).collect()
    assert_rows(
        [row[:6] for row in rows],
        [
            (doc_id, *test_text_stats.reference_text_stats(text))
            for doc_id, text in texts.items()
        ],
    )
    for row in rows:
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not row.kept if row.base_failed else row.kept or row.n_removed_lines


def test_encoding_round_trip(spark, data_dir, texts):
    encoded = zip(
        texts.items(), reference_token_ids(queries.BYTE_TOKENIZER_FILE, texts)
    )
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for (doc_id, text), ids in encoded
    ]
    assert_rows(
        queries.encoding_round_trip(spark, data_dir).drop(
            "n_chunks", "n_reused_chunks"
        ),
        expected,
    )


def test_token_store_round_trip(spark, data_dir, texts):
    encoded = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(queries.WORD_TOKENIZER_FILE, texts)
    ]
    docs_with_offsets = zip(texts, accumulate(map(len, encoded), initial=0), encoded)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for doc_id, start, ids in docs_with_offsets
    ]
    assert_rows(queries.token_store_round_trip(spark, data_dir), expected)


def test_transcript_digests(spark, data_dir, sql):
    def build_expected_row(conv_id, turns):
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        return (
            conv_id,
            len(turns),
            digest(full_text),
            len(assistant_text),
            digest(assistant_text),
        )

    rows = sql("SELECT conv_id, role, text FROM conversations ORDER BY conv_id, turn")
    conversations = groupby(rows, lambda row: row[0])
    actual_df = queries.transcript_digests(
        read_corpus_table(spark, data_dir, "conversations")
    )
    assert_rows(
        actual_df.drop("formatted_chars"),
        [build_expected_row(conv_id, list(turns)) for conv_id, turns in conversations],
    )


def test_personal_data_digests(spark, data_dir, texts):
    def build_expected_row(doc_id, text):
        spans = sorted(
            test_personal_data.reference_spans(text), key=lambda span: span[1]
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in test_personal_data.REFERENCE_PATTERNS
        ]
        return doc_id, *counts, digest(serialized_spans), serialized_spans

    empty_annotations_df = table(spark, test_personal_data.ANNOTATED_SCHEMA, [])
    actual_df = queries.personal_data_digests(
        read_corpus_table(spark, data_dir, "documents"), empty_annotations_df
    )
    assert_rows(
        actual_df.drop("redacted_chars"),
        [build_expected_row(*row) for row in texts.items()],
    )


def test_toxicity_on_held_out_labels(spark):
    data_dir = get_generated_data_dir("sf0.1")
    labelled_df = queries.toxicity_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.8 and positive_rate_by_label[0] < 0.02


def test_held_out_labels_do_not_leak_into_model(spark):
    documents_df, labels_df = (
        read_corpus_table(spark, get_generated_data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    )
    baseline_model, flipped_model = (
        queries.train_model_from_labels(documents_df, df)
        for df in (labels_df, flipped_labels_df)
    )
    assert (
        len(baseline_model.cues)
        and baseline_model.weights.tolist() == flipped_model.weights.tolist()
    )
