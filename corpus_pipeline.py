"""Turn raw documents into training token ids: filter toxicity, deduplicate, decontaminate, then tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder with the labels and the benchmark.
All stages but the last preserve their input columns, including extra columns of any name.
Null and empty texts pass every stage and produce no tokens, long texts are never truncated, rows with the same
id and text are collapsed during near-duplicate removal, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.llm.chunk_encoding import encode_documents
from shelfcensus.llm.decontamination import mark_contamination
from shelfcensus.llm.line_runs import delete_repeated_runs
from shelfcensus.llm.parity_join import drop_near_copies
from shelfcensus.llm.queries import (
    BYTE_TOKENIZER_FILE,
    TOXICITY_THRESHOLD,
    train_model_from_labels,
)
from shelfcensus.llm.tables import read_corpus_table, tokenizer_path
from shelfcensus.llm.toxicity import score_toxicity
from shelfcensus.session import build_session
from shelfcensus.storage import releases_scratch, checkpoint_to_scratch, write_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to id and text, nesting the other columns in a struct to avoid name collisions."""
    passthrough_df = docs.drop("text")
    packed_df = docs.select(
        "doc_id", "text", F.struct(passthrough_df["*"]).alias("others")
    )
    output_cols = (
        F.col("others")[name] if name in passthrough_df.columns else F.col("text")
        for name in docs.columns
    )
    return transform(packed_df).select(*output_cols).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents and their labels, and drop those it classifies as toxic."""
    model = train_model_from_labels(docs, read_corpus_table(spark, sf_dir, "labels"))
    return _apply_preserving_columns(
        docs,
        lambda df: score_toxicity(df, model).where(F.col("score") < TOXICITY_THRESHOLD),
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen runs of lines, drop the documents this empties, and update ``n_chars``."""

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        deduped_df = delete_repeated_runs(df).where(~F.col("emptied"))
        n_chars = F.when(F.size("deleted_lines") > 0, F.length("text")).otherwise(
            F.col("others.n_chars")
        )
        return deduped_df.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )

    return _apply_preserving_columns(docs, deduplicate_lines)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_copies(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs,
        lambda df: mark_contamination(df, benchmark_df).where(~F.col("contaminated")),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with byte-level BPE and return ``doc_id``, ``token_ids`` and ``n_tokens``."""
    encoded_df = encode_documents(docs, tokenizer_path(BYTE_TOKENIZER_FILE))
    return encoded_df.select(
        "doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens")
    )


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


@releases_scratch
def _run_stages(
    spark: SparkSession, sf_dir: str, stages: list[tuple[str, Stage]]
) -> DataFrame:
    """Run ``stages`` and return the final checkpoint. Intermediate checkpoints are released once consumed."""
    if not stages:
        return read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, stage) = stages
    return checkpoint_to_scratch(
        stage(spark, _run_stages(spark, sf_dir, upstream_stages), sf_dir)
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir``, checkpointing each stage's output as Parquet."""
    return _run_stages(spark, sf_dir, STAGES)


def main() -> None:
    """Turn the documents of a data folder into a Parquet table of token ids."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with documents, labels and benchmark as NAME.parquet",
    )
    parser.add_argument("--output", required=True, help="folder to write to")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    write_table(
        encode(spark, _run_stages(spark, args.data_dir, STAGES[:-1]), args.data_dir),
        args.output,
    )


if __name__ == "__main__":
    main()
