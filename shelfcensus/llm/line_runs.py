"""Remove runs of lines that occur earlier in the corpus, using winnowing over line hashes.

In every window that meets the minimum run length, the line with the smallest hash is a fingerprint,
so two occurrences of a run are guaranteed to share one. Each occurrence of a repeated fingerprint is
expanded in both directions, and the resulting windows are grouped by content. This finds the first
occurrence of each run without a self-join on fingerprint, where a common line can have millions of rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcensus.llm.frames import (
    covered_positions,
    document_key,
    let,
    index_range,
    materialise_for_merge_join,
    text_or_empty,
    join_findings,
    remove_lines,
)
from shelfcensus.storage import releases_scratch, checkpoint_to_scratch

_WHITESPACE = " \t\r\x0b\x0c"


def _hash_lines(min_words: int) -> Column:
    """Return the line number, hash, checksum and word count (capped at ``min_words``) of each non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        word_count = F.size(F.split(line, r"\s+", min_words))
        fields = {
            "number": line_number,
            "hash": F.xxhash64(line),
            "checksum": F.crc32(line),
            "words": word_count,
        }
        return F.when(
            line != "", F.struct(*(value.alias(name) for name, value in fields.items()))
        )

    trimmed = F.transform(
        F.split(text_or_empty(), "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    )
    return F.array_compact(F.transform(trimmed, hash_line))


def _is_valid_run(run: list[Column], min_lines: int, min_words: int) -> Column:
    """Check that these consecutive lines all exist and reach ``min_lines`` lines or ``min_words`` words."""
    word_count = sum(line.words for line in run)
    return word_count.isNotNull() if len(run) == min_lines else word_count >= min_words


def _least(values: list[Column]) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def _select_fingerprints(
    documents: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Select the minimum-hash line of each window, with an ``around`` array of context lines centred on it."""

    def winnow(lines: Column) -> Column:
        def min_hash_positions(start: Column) -> Column:
            window = [F.get(lines, start + offset) for offset in range(min_lines)]
            hashes = [
                F.struct(line.hash.alias("hash"), (start + offset).alias("at"))
                for offset, line in enumerate(window)
            ]
            sizes = range(1, min_lines + 1)
            return F.array(
                *(
                    F.when(
                        _is_valid_run(window[:n], min_lines, min_words),
                        _least(hashes[:n]).at,
                    )
                    for n in sizes
                )
            )

        positions = F.array_distinct(
            F.array_compact(
                F.flatten(F.transform(index_range(F.size(lines)), min_hash_positions))
            )
        )
        offsets = range(1 - min_lines, min_lines)
        return F.transform(
            positions,
            lambda position: F.array(
                *(F.get(lines, position + offset) for offset in offsets)
            ),
        )

    context = F.explode(let(_hash_lines(min_words), winnow))
    fingerprints = documents.select(document_key().alias("key"), "text").select(
        "key", context.alias("around")
    )
    return fingerprints.withColumn("fingerprint", F.col("around")[min_lines - 1].hash)


def _expand_to_windows(matches: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return each window in which a matched line has the minimum hash. Longer repeated runs span several windows."""

    def build_window(start: int, stop: int) -> Column:
        run = [F.col("around")[index] for index in range(start, stop)]
        is_match = _is_valid_run(run, min_lines, min_words) & (
            _least([line.hash for line in run]) == F.col("fingerprint")
        )
        content_hash = F.xxhash64(
            *(part for line in run for part in (line.hash, line.checksum))
        )
        line_range = run[0].number.alias("first"), run[-1].number.alias("last")
        return F.when(is_match, F.struct(content_hash.alias("content"), *line_range))

    bounds = [
        (start, stop)
        for start in range(min_lines)
        for stop in range(min_lines, start + min_lines + 1)
    ]
    runs = F.array_compact(
        F.array(*(build_window(start, stop) for start, stop in bounds))
    )
    return matches.select("key", "fingerprint", F.inline(runs))


@releases_scratch
def delete_repeated_runs(
    documents: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Delete from ``documents`` (doc_id, text) every run of lines that also starts at an earlier position.

    A run needs at least ``min_lines`` lines or ``min_words`` words, so a repeated paragraph is removed but
    a repeated greeting is kept. Occurrences are ordered by document id, then by line number; the first
    occurrence of a line is never deleted. Lines are trimmed before comparison. Blank lines are ignored when
    matching and deleted only inside a run. Replaces ``text``, and adds or replaces ``deleted_lines`` (the
    original zero-based line numbers) and ``emptied`` (true if a deletion left only whitespace).

    Every row is kept, regardless of length. Null and empty texts are unchanged, and empty input returns no rows.
    Null ids sort first, and texts that share an id are ordered by hash. Rows with the same id and text are
    treated as one document, so they get the same result and are not deduplicated against each other.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    fingerprints = checkpoint_to_scratch(
        _select_fingerprints(documents, min_lines, min_words)
    )
    repeated = materialise_for_merge_join(
        fingerprints.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    runs = checkpoint_to_scratch(
        _expand_to_windows(
            fingerprints.join(repeated, "fingerprint", "semi"), min_lines, min_words
        )
    )

    run_keys = ["fingerprint", "content"]
    position = F.struct("key", "first")
    originals = runs.groupBy(run_keys).agg(
        F.min(position).alias("original"), F.count("*").alias("count")
    )
    duplicates = runs.join(
        materialise_for_merge_join(originals.where("count > 1")), run_keys
    ).where(position > F.col("original"))
    findings = duplicates.groupBy("key").agg(
        covered_positions(F.collect_set(F.struct("first", "last"))).alias("lines")
    )

    def build_output_columns(finding: Column) -> dict[str, Column]:
        return {
            "text": F.when(finding.isNull(), F.col("text")).otherwise(
                remove_lines(F.col("text"), finding.lines)
            ),
            "deleted_lines": F.coalesce(finding.lines, F.array()),
        }

    cleaned = join_findings(
        documents,
        document_key(),
        materialise_for_merge_join(findings),
        build_output_columns,
    )
    return cleaned.withColumn(
        "emptied", (F.size("deleted_lines") > 0) & ~F.col("text").rlike(r"\S")
    )
