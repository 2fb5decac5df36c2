"""Finding benchmark passages in training documents, by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Of the word k-grams in any span of a given length, the one with the least hash is a fingerprint.
Equal spans choose the same k-gram, so joining fingerprints finds every shared span of that length,
though only about 2 in 7 positions take part. Each hit is then extended to the windows around it,
whose words are compared exactly. Everything runs in built-in functions.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcensus.llm.frames import (
    covered_positions,
    document_key,
    index_range,
    materialise_for_merge_join,
    text_or_empty,
    join_findings,
)
from shelfcensus.storage import releases_scratch, checkpoint_to_scratch

# Listed one by one: Java looks single characters up in a table, but tests ranges through a chain of calls.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)

# A run of ASCII letters, digits and anything beyond ASCII.
WORD_PATTERN = f"[^{_SEPARATORS}]+"

# The most fingerprints, of three integers each, that are broadcast. More take a shuffle join.
BROADCAST_FINGERPRINTS = 2_000_000


def _extract_words() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)


def _normalise_phrase(words: Column) -> Column:
    """The form in which windows are compared."""
    return F.translate(
        F.array_join(words, " "), ascii_uppercase, ascii_lowercase
    ).alias("phrase")


def _with_word_hashes(rows: DataFrame) -> DataFrame:
    """The hashes ignore case altogether, which is quicker than for A-Z alone and can only add hits."""
    return rows.withColumn(
        "hashes", F.transform("words", lambda word: F.hash(F.lower(word)))
    )


def _pack_kgram(at: Column, size: int) -> Column:
    """A k-gram's hash in the high half and its position in the low, so that the least of equal ones is the first."""
    return F.shiftleft(
        F.hash(*(F.get("hashes", at + step) for step in range(size))).cast("long"), 32
    ).bitwiseOR(at)


def _min_kgram(start: Column, gram: int, span: int) -> Column:
    if span <= gram:
        return _pack_kgram(start, span)
    return F.least(
        *(_pack_kgram(start + step, gram) for step in range(span - gram + 1))
    )


def winnow(rows: DataFrame, gram: int, spans: list[int]) -> DataFrame:
    """Each row once for every ``fingerprint`` of its ``words``, with the position that this is ``at``.

    For each length in ``spans``, a run of words slides along, and its least k-gram is taken whenever that changes.
    """
    start = F.col("start")

    def changed(span: int) -> Column:
        least = F.col(f"least_{span}")
        size = min(gram, span)
        entered = least.bitwiseAND(2**32 - 1) == start + span - size
        left = _pack_kgram(start - 1, size) < least
        return F.when(
            (start + span <= F.size("hashes")) & (entered | (start == 0) | left), least
        )

    # Rows, unlike lambdas, run as generated code, and none of them is copied before a join has kept it.
    runs = _with_word_hashes(rows).withColumn(
        "start", F.explode(index_range(F.size("hashes") - min(spans) + 1))
    )
    runs = runs.withColumns(
        {f"least_{span}": _min_kgram(start, gram, span) for span in spans}
    )
    marks = runs.withColumn("mark", F.explode(F.array(*map(changed, spans)))).where(
        F.col("mark").isNotNull()
    )
    return marks.select(*rows.columns, *_unpack_fingerprint(F.col("mark"), "at"))


def _unpack_fingerprint(mark: Column, position: str) -> list[Column]:
    return [
        F.shiftright(mark, 32).alias("fingerprint"),
        mark.bitwiseAND(2**32 - 1).cast("int").alias(position),
    ]


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    words = F.col("words")
    starts = index_range(
        F.greatest(F.size(words) - window + 1, F.least(F.size(words), F.lit(1)))
    )
    placed = benchmark.select("item_id", _extract_words().alias("words")).withColumn(
        "start", F.explode(starts)
    )
    return placed.select(
        "item_id", _normalise_phrase(F.slice(words, F.col("start") + 1, window))
    ).distinct()


def _build_anchors(windows: DataFrame, gram: int, spans: list[int]) -> DataFrame:
    """For each kind of window: its first ``fingerprint``, the words that ``lead`` up to it, and its ``length``."""
    hashed = _with_word_hashes(windows.select(F.split("phrase", " ").alias("words")))
    short, full = (_min_kgram(F.lit(0), gram, span) for span in (spans[0], spans[-1]))
    mark = F.when(F.size("words") == spans[-1], full).otherwise(short)
    anchors = checkpoint_to_scratch(
        hashed.select(
            *_unpack_fingerprint(mark, "lead"), F.size("words").alias("length")
        ).distinct()
    )
    return anchors.hint(
        "broadcast" if anchors.count() <= BROADCAST_FINGERPRINTS else "merge"
    )


def _find_candidate_matches(
    documents: DataFrame, anchors: DataFrame, gram: int, spans: list[int]
) -> DataFrame:
    """The ``phrase`` from ``first`` to ``last`` wherever a document has the fingerprint of a window."""
    words = F.col("words")
    at = F.col("at")
    lead = F.col("lead")
    prints = winnow(
        documents.select(document_key().alias("key"), _extract_words().alias("words")),
        gram,
        spans,
    )
    before = F.least(at, F.lit(max(spans[-1] - gram, 0)))
    context = F.slice(words, at - before + 1, before + spans[-1])
    hits = prints.select("key", "fingerprint", "at", context.alias("context")).join(
        anchors, "fingerprint"
    )

    extension = F.when(
        before >= lead, F.slice("context", before - lead + 1, F.col("length"))
    )
    last = at - lead + F.array_size(extension) - 1
    return hits.select(
        "key",
        (at - lead).alias("first"),
        last.alias("last"),
        _normalise_phrase(extension),
    )


@releases_scratch
def mark_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Add to ``documents`` (doc_id, text) where they repeat an item of ``benchmark`` (item_id, text).

    A window is ``window`` consecutive words of an item, or all words of a shorter item. A word is hit if it
    lies in any occurrence of a window. ``gram`` only sets the speed. The new columns are ``n_words``,
    ``hit_words`` (their positions, from 0), ``item_ids`` (sorted) and ``contaminated``.

    Every row is kept, repeated ones with equal results, whatever its id or length. A null or empty text
    has no words, so it is clean, as is everything if there are no items. An item without an id hits words
    but isn't listed; a repeated one is listed once. No rows give no rows, and columns named like the new
    ones are replaced.
    """
    if window < 1 or gram < 1:
        raise ValueError("window and gram must be at least 1")
    windows = materialise_for_merge_join(_build_benchmark_windows(benchmark, window))
    # Short items need denser fingerprints, in addition to the sparse ones that the others keep.
    spans = sorted(
        {
            windows.agg(F.min(F.size(F.split("phrase", " ")))).first()[0] or window,
            window,
        }
    )
    occurrences = _find_candidate_matches(
        documents, _build_anchors(windows, gram, spans), gram, spans
    ).join(windows, "phrase")
    findings = occurrences.groupBy("key").agg(
        covered_positions(F.collect_set(F.struct("first", "last"))).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return join_findings(
        documents.withColumn(
            "n_words", F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
        ),
        document_key(),
        materialise_for_merge_join(findings),
        lambda found: {
            "hit_words": F.coalesce(found.hit_words, F.array()),
            "item_ids": F.coalesce(found.item_ids, F.array()),
            "contaminated": found.isNotNull(),
        },
    )
