"""Per-host boilerplate removal: drop lines that appear in too many of a host's documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcensus.llm.frames import (
    materialise_for_merge_join,
    text_or_empty,
    with_derived_columns,
    join_findings,
    remove_lines,
)
from shelfcensus.storage import releases_scratch, checkpoint_to_scratch


def normalise_line(line: Column) -> Column:
    """Lowercase the line, strip non-alphanumeric characters and replace each number with 0.

    This makes lines that differ only in dates or counters count as duplicates.
    """
    letters_and_digits = F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", "")
    return F.regexp_replace(letters_and_digits, r"\p{N}+", "0")


def _word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\S+"))


@releases_scratch
def remove_frequent_lines(
    documents: DataFrame,
    host: str = "source",
    max_documents: int = 10,
    max_share: float = 0.001,
    min_kept_words: int = 10,
    min_kept_share: float = 0.25,
) -> DataFrame:
    """Remove frequent lines from the ``text`` of ``documents``, and flag documents left with too little content.

    A line is frequent on a ``host`` if, once normalised, it appears in more than ``max_documents`` distinct
    documents of that host and in more than ``max_share`` of them. A document with lines removed is depleted if
    fewer than ``min_kept_words`` words or less than ``min_kept_share`` of its characters remain. ``text`` is
    overwritten, and ``removed_lines`` (original 0-based line numbers) and ``depleted`` are added or overwritten.

    All rows are preserved regardless of length, and ids are ignored. Identical texts count once, so duplicate
    documents and rows don't inflate line frequencies. A null host is treated as its own group. Null and empty texts,
    and lines without a letter or digit, are left unchanged. Empty input returns an empty DataFrame.
    """
    host_key = F.xxhash64(host)
    page_key = F.xxhash64(host, "text")
    pages_df = documents.select(
        host_key.alias("site"), page_key.alias("key"), text_or_empty().alias("text")
    )
    exploded_df = pages_df.select(
        "site", "key", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines_df = checkpoint_to_scratch(
        exploded_df.withColumn("line", F.xxhash64(normalise_line(F.col("line"))))
    )

    page_count = F.count_distinct("key").alias("pages")
    line_counts_df = (
        lines_df.where(F.col("line") != F.xxhash64(F.lit("")))
        .groupBy("site", "line")
        .agg(page_count)
    )
    limits_df = (
        lines_df.where("number = 0")
        .groupBy("site")
        .agg((page_count * max_share).alias("limit"))
    )
    candidates_df = line_counts_df.where(F.col("pages") > max_documents).join(
        materialise_for_merge_join(limits_df), "site"
    )
    frequent_df = materialise_for_merge_join(
        candidates_df.where(F.col("pages") > F.col("limit")).select("site", "line")
    )
    findings_df = (
        lines_df.join(frequent_df, ["site", "line"], "semi")
        .groupBy("key")
        .agg(F.collect_set("number").alias("lines"))
    )

    def build_output_columns(cleaned_text: Column) -> dict[str, Column]:
        is_too_short = (F.length(cleaned_text) < F.length("text") * min_kept_share) | (
            _word_count(cleaned_text) < min_kept_words
        )
        return {
            "text": F.coalesce(cleaned_text, "text"),
            "depleted": cleaned_text.isNotNull() & is_too_short,
        }

    annotated_df = join_findings(
        documents,
        page_key,
        materialise_for_merge_join(findings_df),
        lambda finding: {
            "removed_lines": F.coalesce(F.sort_array(finding.lines), F.array())
        },
    )
    removed_lines = F.col("removed_lines")
    return with_derived_columns(
        annotated_df,
        F.when(F.size(removed_lines) > 0, remove_lines(F.col("text"), removed_lines)),
        build_output_columns,
    )
