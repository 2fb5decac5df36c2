"""Judging URLs by explicit rules first, and else by a tree of path templates learned per host.

The tree grows one level of path segments at a time. Numbers and ids become placeholders, rare
segments a wildcard, and sibling branches whose labels are statistically alike are merged, so that
a few labelled pages speak for all pages of their kind. Everything runs in built-in functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcensus.llm.frames import (
    materialise_for_lookup,
    text_or_empty,
    with_derived_columns,
    join_findings,
)
from shelfcensus.storage import releases_scratch, checkpoint_to_scratch

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"

# What varies from page to page within a segment, and its placeholder: UUIDs and hex ids, then numbers.
_PLACEHOLDERS_BY_PATTERN = {
    r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\b(?=[0-9]*[A-Fa-f])\p{XDigit}{8,}\b": "{id}",
    r"[0-9]+": "{n}",
}
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """How the tree is grown and judged."""

    # A segment with fewer URLs below it is taken for a variable.
    min_urls: int = 5
    # A branch stays on its own unless both it and its siblings have this many labels to be compared by.
    min_labels: int = 5
    # Standard errors by which a branch's share of bad labels must differ from that of it and its siblings.
    max_deviation: float = 2.0
    # Levels of the tree. The last takes all that is left of a path as one segment.
    depth: int = 8
    # Each template starts with this many labels at the rate of the whole corpus, or at one half if that is less.
    prior_labels: float = 2.0
    # The smoothed share of bad labels from which a template is rejected.
    min_purity: float = 0.8


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(text_or_empty("url"), _URL_PATTERN, group)


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    host = F.translate(_extract_url_part(1), ascii_uppercase, ascii_lowercase)
    return pages.withColumns({"host": host, "path": _extract_url_part(2)})


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest ``rule`` that fits ``url`` with its ``verdict``, or nulls.

    Of two equal rules, the one that blocks wins.
    """

    def fitting(rule: Rule) -> Column:
        on_host = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        return F.when(
            on_host & F.col("path").startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )

    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict == "block"),
        reverse=True,
    )
    best = F.coalesce(*map(fitting, ranked), F.lit(None).cast("array<string>"))
    return with_derived_columns(
        _with_host_and_path(pages),
        best,
        lambda found: {"rule": found[0], "verdict": found[1]},
    )


def _normalise_url_segments(depth: int) -> Column:
    """The host and the path's segments, with placeholders for what is plainly variable."""
    path = F.btrim("path", F.lit("/"))
    for pattern, placeholder in _PLACEHOLDERS_BY_PATTERN.items():
        path = F.regexp_replace(path, pattern, placeholder)
    return F.struct(
        F.col("host").alias("host"),
        F.array_remove(F.split(path, "/+", depth), "").alias("segments"),
    )


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _assign_branch_names(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """What each ``segment`` below a template is called in the tree. Segments with one name are merged."""
    parent = ["host", "template"]
    branches = (
        shapes.groupBy(*parent, "segment")
        .agg(*_sum_counts())
        .where(F.col("urls") >= settings.min_urls)
    )
    siblings = materialise_for_lookup(shapes.groupBy(parent).agg(*_sum_counts("all_")))
    rate = F.try_divide("all_bad", "all_labelled")
    labelled = F.col("labelled")
    deviation = F.try_divide(
        F.col("bad") - rate * labelled, F.sqrt(labelled * rate * (1 - rate))
    )
    name = (
        F.when(
            F.least(labelled, F.col("all_labelled") - labelled) < settings.min_labels,
            F.col("segment"),
        )
        .when(deviation > settings.max_deviation, "{worse}")
        .when(deviation < -settings.max_deviation, "{better}")
        .otherwise("*")
    )
    return branches.join(siblings, parent).select(
        *parent, "segment", name.alias("name")
    )


@releases_scratch
def _extend_templates(
    shapes: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Lengthen the ``template`` of each shape by its segment at ``level``."""
    placed = shapes.withColumns(
        {"host": F.col("key.host"), "segment": F.col("key.segments")[level]}
    )
    named = placed.join(
        materialise_for_lookup(_assign_branch_names(placed, settings)),
        ["host", "template", "segment"],
        "left",
    )
    longer = F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*")))
    return checkpoint_to_scratch(
        named.withColumn("template", longer).select(shapes.columns)
    )


def _assign_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add the ``template`` of the leaf at which each shape ends."""
    length = F.size("key.segments")
    growing = checkpoint_to_scratch(shapes.withColumn("template", F.lit("")))
    finished = growing.where(length == 0).withColumn("template", F.lit("/"))
    for level in range(growing.agg(F.max(length)).first()[0] or 0):
        growing = _extend_templates(growing.where(length > level), level, settings)
        finished = finished.union(growing.where(length == level + 1))
    return finished


@releases_scratch
def judge_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Give every ``url`` of ``pages`` a verdict, learning from ``labels`` (url, bad boolean).

    Adds or replaces ``host``, ``path``, ``rule``, ``template``, ``purity`` (the template's smoothed share of
    bad labels) and ``verdict``: that of the longest rule that fits, else block for a template that is pure
    enough, else allow. The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased,
    and the path from there to ``?`` or ``#``.

    Every row is kept, whatever its length, and no rows give no rows. A URL that is null or lacks ``://`` has
    an empty host and path. Null labels are ignored, and repeated pages and labels count each time.
    A template without labels is allowed.
    """
    ruled = apply_rules(pages, rules)
    shape = _normalise_url_segments(settings.depth)
    known = _with_host_and_path(labels.where(F.col("bad").isNotNull()))
    seen = ruled.select(shape, F.lit(1), F.lit(0), F.lit(0))
    seen = seen.union(
        known.select(shape, F.lit(0), F.lit(1), F.col("bad").cast("int"))
    ).toDF("key", *_COUNT_COLUMNS)
    shapes = _assign_templates(
        seen.groupBy("key").agg(*_sum_counts()), settings
    ).withColumn("host", F.col("key.host"))

    leaves = materialise_for_lookup(
        shapes.groupBy("host", "template").agg(*_sum_counts())
    )
    prior = min(
        leaves.agg(F.try_divide(F.sum("bad"), F.sum("labelled"))).first()[0] or 0.0, 0.5
    )
    purity = F.try_divide(
        F.col("bad") + settings.prior_labels * prior,
        F.col("labelled") + settings.prior_labels,
    )
    findings = shapes.join(
        leaves.select("host", "template", purity.alias("purity")), ["host", "template"]
    )

    def judged(found: Column) -> dict[str, Column]:
        learned = F.when(found.purity >= settings.min_purity, "block").otherwise(
            "allow"
        )
        return {
            "template": found.template,
            "purity": found.purity,
            "verdict": F.coalesce("verdict", learned),
        }

    return join_findings(
        ruled,
        shape,
        materialise_for_lookup(findings.select("key", "template", "purity")),
        judged,
    )
