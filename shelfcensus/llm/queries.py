"""Queries that run each operator over the full tables of a data folder, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.llm.chunk_encoding import decode_tokens, encode_documents
from shelfcensus.llm.decontamination import mark_contamination
from shelfcensus.llm.kernels.spans import BASE_KINDS
from shelfcensus.llm.line_frequency import remove_frequent_lines
from shelfcensus.llm.line_runs import delete_repeated_runs
from shelfcensus.llm.parity_join import similarity_components
from shelfcensus.llm.personal_data import redact_personal_data, train_span_model
from shelfcensus.llm.reply_trees import (
    format_reply_trees,
    parse_transcripts,
    build_reply_chains,
)
from shelfcensus.llm.tables import read_corpus_table, tokenizer_path
from shelfcensus.llm.text_stats import TEXT_STATS, with_text_stats
from shelfcensus.llm.token_store import read_token_documents, write_token_store
from shelfcensus.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from shelfcensus.llm.url_filter import Rule, apply_rules, judge_urls
from shelfcensus.storage import create_scratch_folder

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# Minimum score at which a document is classified as toxic.
TOXICITY_THRESHOLD = 0.3

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Words that mark a page as gambling, pornography or pharmacy spam.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
)


def _digest(values: Column) -> Column:
    """Return the SHA-256 of an array's values, joined by commas."""
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the boilerplate filter."""
    cleaned = remove_frequent_lines(
        with_text_stats(read_corpus_table(spark, data_dir, "documents"))
    )
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    return cleaned.select(
        "doc_id",
        *TEXT_STATS,
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("depleted")).alias("kept"),
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        F.length("text").cast("long").alias("clean_chars"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allow or block. Pages blocked by a rule or containing ``SPAM_WORDS`` are labelled bad."""
    pages = read_corpus_table(spark, data_dir, "pages")
    is_spam = F.col("html").rlike(rf"(?i)\b({'|'.join(SPAM_WORDS)})\b")
    labels = apply_rules(pages, URL_RULES).select(
        "url", (F.col("verdict").eqNullSafe("block") | is_spam).alias("bad")
    )
    classified = judge_urls(pages, labels, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def texts_without_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing previously seen runs of at least three lines or fifty words."""
    cleaned = delete_repeated_runs(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        F.size("deleted_lines").cast("long").alias("n_deleted_lines"),
        "emptied",
    )


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and digest of each document's byte-level BPE token ids, and the digest of the decoded text."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER_FILE)
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2(decode_tokens("token_ids", tokenizer), 256).alias("decoded_sha256"),
        "n_chunks",
        "n_reused_chunks",
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compressed token store and read back each document's stream offset, token count and token id CRC-32."""
    store_path = create_scratch_folder(spark, "tokens")
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        store_path,
        tokenizer_path(WORD_TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return read_token_documents(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four-word shingle count and its connected component at a Jaccard threshold of 0.85."""
    return similarity_components(
        read_corpus_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_model_from_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a 75% split of ``labels`` (doc_id, toxic), with toxic rows as positives and their rate as the prior."""
    training = labels.where(~_is_held_out())
    prior = training.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    return train_toxicity_model(documents, training.where("toxic = 1"), prior)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(documents, train_model_from_labels(documents, labels))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """Round-trip each conversation through its transcript, and return the size and digest of its turns and loss text."""
    parsed = parse_transcripts(format_reply_trees(build_reply_chains(conversations)))
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("transcript").cast("long").alias("formatted_chars"),
    )


def personal_data_digests(documents: DataFrame, annotated: DataFrame) -> DataFrame:
    """Return the counts and digest of each document's strict pattern matches, plus all spans including the model's."""

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span.probability.isNull())
    return redact_personal_data(documents, train_span_model(annotated)).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        _digest(format_spans(base_spans)).alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
        F.length("redacted").cast("long").alias("redacted_chars"),
    )
