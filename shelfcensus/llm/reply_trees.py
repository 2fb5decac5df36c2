"""Convert reply trees into chat transcripts for fine-tuning, one per top-ranked branch."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfcensus.llm.frames import (
    materialise_for_merge_join,
    text_or_empty,
    with_derived_columns,
)
from shelfcensus.llm.kernels import chat_template
from shelfcensus.storage import releases_scratch, checkpoint_to_scratch

_LOSS_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_TRANSCRIPT_TYPE = pa.struct(
    {"transcript": pa.string(), "loss_spans": _LOSS_SPANS_TYPE}
)
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_PARSED_TRANSCRIPT_TYPE = pa.struct({"turns": _TURNS_TYPE, "loss_text": pa.string()})


def build_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert linear conversations (conv_id, turn, role, text) into messages that each reply to the previous one.

    Every row becomes a message. Null turn numbers sort first, and ties are broken by role and text.
    """
    messages = turns.select(F.col("conv_id").alias("tree_id"), "turn", "role", "text")
    message_id = F.row_number().over(
        Window.partitionBy("tree_id").orderBy("turn", "role", "text")
    )
    reply_columns = {
        "parent_id": F.nullifzero(F.col("message_id") - 1),
        "score": F.lit(None).cast("double"),
    }
    return (
        messages.withColumn("message_id", message_id)
        .withColumns(reply_columns)
        .drop("turn")
    )


def _node_key(id_col: str) -> Column:
    return F.struct("tree_id", F.col(id_col).alias("message_id"))


def _build_nodes(messages: DataFrame) -> DataFrame:
    """Deduplicate messages to one row per ``node``, with the top-scoring version's score, ``parent``, role and text.

    ``answered`` marks nodes that have a reply. A missing parent gets a placeholder node with a null role,
    so that every path can end at a node without a parent.
    """
    parent = F.when(F.col("parent_id").isNotNull(), _node_key("parent_id")).alias(
        "parent"
    )
    version = F.struct(
        "score",
        parent,
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    message_entry = F.struct("message_id", version.alias("version"))
    parent_entry = F.struct(
        F.col("parent_id").alias("message_id"), F.lit(None).alias("version")
    )
    entries = messages.select("tree_id", F.inline(F.array(message_entry, parent_entry)))
    entries = entries.where("message_id IS NOT NULL OR version IS NOT NULL")
    has_reply = F.bool_or(F.col("version").isNull()).alias("answered")
    merged = entries.groupBy("tree_id", "message_id").agg(
        F.max("version").alias("best"), has_reply
    )
    return merged.select(_node_key("message_id").alias("node"), "best.*", "answered")


def _build_ancestor_paths(nodes: DataFrame) -> DataFrame:
    """Pair each ``leaf`` with itself and every ancestor ``node``, along with that node's ``height`` above the leaf.

    Uses pointer jumping: each self-join doubles both the distance to the ancestor and the known part of each path,
    so a thread of a thousand replies takes ten joins. Only ids are shuffled, and only for unfinished paths.
    If the pointer count stops decreasing, the remaining pointers lead into cycles and the loop ends.
    """
    paths = active_paths = nodes.where(~F.col("answered")).selectExpr(
        "node AS leaf", "node", "0L AS height"
    )
    pointers = nodes.select("node", F.col("parent").alias("above")).dropna()
    stride = 1
    previous_count = None
    while (pointer_count := pointers.count()) not in (0, previous_count):
        # Union the pointers in as paths with a null height, so that one join advances both.
        joined = checkpoint_to_scratch(
            active_paths.union(pointers.withColumn("height", F.lit(None))).join(
                pointers.hint("merge"), "node"
            )
        )
        matched_paths = joined.where("height IS NOT NULL")
        new_ancestors = matched_paths.select("leaf", "above", F.col("height") + stride)
        paths, active_paths = paths.union(new_ancestors), matched_paths.select(
            paths.columns
        ).union(new_ancestors)
        pointers = joined.where("height IS NULL").select(
            F.col("leaf").alias("node"), "above"
        )
        stride, previous_count = 2 * stride, pointer_count
    return paths


@releases_scratch
def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return each tree's top root-to-leaf paths as ``tree_id``, ``leaf_id``, ``rank``, ``score`` and ``turns``.

    ``messages`` has tree_id, message_id, parent_id, role, text and score; other columns are ignored. A branch's
    score is the mean of its non-null message scores, and unscored branches rank last. Ties go to the longer
    branch, then to the smaller leaf id. Trees may be of any depth and width.

    A message whose parent is null or missing is a root. Messages in or below a cycle are excluded. Messages that
    share an id are deduplicated to the highest-scoring one. Null message and tree ids are treated as ordinary ids,
    and a null role or text as an empty string. Empty input returns no rows.
    """
    nodes = materialise_for_merge_join(_build_nodes(messages))
    path_nodes = _build_ancestor_paths(nodes).join(nodes.drop("text"), "node")
    scored = path_nodes.groupBy("leaf").agg(
        # Sum as decimals so that ties don't depend on the order of addition.
        F.avg(F.col("score").try_cast("decimal(28, 9)")).cast("double").alias("score"),
        F.collect_list(
            F.when(F.col("role").isNotNull(), F.struct("node", "height"))
        ).alias("path"),
        F.bool_or(F.col("parent").isNull()).alias("rooted"),
    )
    rank_window = Window.partitionBy("leaf.tree_id").orderBy(
        F.desc("score"), F.size("path").desc(), "leaf"
    )
    top_branches = (
        scored.where("rooted")
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= branches)
    )

    branch_messages = top_branches.select(
        "leaf", "rank", "score", F.inline("path")
    ).join(nodes.select("node", "role", "text"), "node")
    turns = F.sort_array(
        F.collect_list(F.struct("height", F.struct("role", "text").alias("turn"))),
        asc=False,
    ).turn
    conversations = branch_messages.groupBy("leaf", "rank", "score").agg(
        turns.alias("turns")
    )
    return conversations.select(
        "leaf.tree_id",
        F.col("leaf.message_id").alias("leaf_id"),
        "rank",
        "score",
        "turns",
    )


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the ``best_branches``, each with a rendered ``transcript`` and ``loss_spans`` in place of its turns.

    Control strings inside texts are escaped reversibly, so no text can inject a turn. The spans, in code points
    with an exclusive end, cover exactly the assistant's texts. Texts are never truncated.
    """

    @F.arrow_udf(from_arrow_type(_TRANSCRIPT_TYPE))
    def render_udf(conversations: pa.Array) -> pa.Array:
        pairs = (
            ((turn["role"], turn["text"]) for turn in turns.as_py())
            for turns in conversations
        )
        return pa.array(map(chat_template.render, pairs), _TRANSCRIPT_TYPE)

    formatted = best_branches(messages, branches).withColumn(
        "rendered", render_udf("turns")
    )
    return formatted.select("tree_id", "leaf_id", "rank", "score", "rendered.*")


def parse_transcripts(formatted: DataFrame) -> DataFrame:
    """Add the ``turns`` parsed from each ``transcript``, and the unescaped ``loss_text`` covered by its ``loss_spans``."""

    def parse_row(transcript: str, spans: list[dict]) -> tuple[list, str]:
        loss_segments = (
            chat_template.unescape(transcript[span["start"] : span["end"]])
            for span in spans
        )
        return chat_template.parse(transcript), "".join(loss_segments)

    @F.arrow_udf(from_arrow_type(_PARSED_TRANSCRIPT_TYPE))
    def parse_udf(transcripts: pa.Array, loss_spans: pa.Array) -> pa.Array:
        return pa.array(
            (
                parse_row(text.as_py(), spans.as_py())
                for text, spans in zip(transcripts, loss_spans)
            ),
            _PARSED_TRANSCRIPT_TYPE,
        )

    parsed = parse_udf("transcript", "loss_spans")
    return with_derived_columns(
        formatted,
        parsed,
        lambda result: {"turns": result.turns, "loss_text": result.loss_text},
    )
