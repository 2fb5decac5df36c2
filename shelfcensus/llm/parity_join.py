"""Exact Jaccard self-join over word shingles, using the pigeonhole principle on parity sketches.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each sketch is split into enough blocks, per size band, that similar sets must match in several.
   Documents that match in a block form a bucket. Each document is pruned from as many of its largest
   buckets as possible without missing a pair, which stops common phrases from generating candidates.
3. Buckets are never self-joined or collected. Their documents are assigned to cohorts of bounded size, and
   each task takes two cohorts that share a bucket, filters by Hamming distance and verifies on the full sets.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcensus.llm.frames import (
    document_key,
    configure_arrow_batch_size,
    unique_column_name,
    materialise_for_merge_join,
    text_or_empty,
)
from shelfcensus.llm.kernels import words
from shelfcensus.llm.kernels.parity import (
    BAND_MASK,
    SizeBands,
    build_shingle_sets,
    find_similar_pairs,
)
from shelfcensus.llm.kernels.words import Batches, Ragged
from shelfcensus.operators.components import connected_components
from shelfcensus.session import get_shuffle_partitions
from shelfcensus.storage import releases_scratch, checkpoint_to_scratch

# Approximate number of shingles a task covers at a time when searching for matching blocks.
BATCH_SHINGLES = 2**21

# Upper bounds on the average number of documents and shingles per cohort.
COHORT_DOCUMENTS = 512
COHORT_SHINGLES = 2**19


@dataclass(frozen=True)
class _SimilarityJoin:
    """The stages of a similarity join over ``documents`` (doc_id, text). Texts must not be null."""

    documents: DataFrame
    width: int
    bands: SizeBands
    cohort_documents: int

    def sets(self) -> DataFrame:
        """Return each row's ``doc_id``, ``key``, ``n_shingles`` and shingle set ``digest``."""
        width = self.width

        def summarise_sets(batches: Batches) -> Batches:
            for batch in words.split_batches(batches):
                shingle_sets = build_shingle_sets(batch["text"], width)
                summary = batch.drop_columns("text").append_column(
                    "n_shingles", pa.array(shingle_sets.sizes)
                )
                yield summary.append_column(
                    "digest", words.compute_fingerprints(shingle_sets)
                )

        schema = (
            self.documents.drop("text")
            .schema.add("n_shingles", "long")
            .add("digest", "binary")
        )
        return self.documents.mapInArrow(summarise_sets, schema)

    def shared_blocks(self, total_shingles: int) -> DataFrame:
        """Return the (``doc_id``, ``block``) pairs whose block also occurs in another row.

        Most blocks are unique, so they are shuffled as packed arrays per shard (``lot``). Within an input batch,
        the first two rows of a block are sharded by block, which is enough to detect that it is shared. Any
        further rows are flagged as ``known`` to be shared and are sharded by document id.
        """
        width, bands = self.width, self.bands
        num_partitions = get_shuffle_partitions(self.documents.sparkSession)
        num_shards = num_partitions * (
            total_shingles // (num_partitions * BATCH_SHINGLES) + 1
        )

        def shard_blocks(batches: Batches) -> Batches:
            for batch in words.split_batches(batches, 4 * words.BATCH_BYTES):
                row_indices, blocks = bands.block_keys(
                    build_shingle_sets(batch["text"], width)
                )
                order = np.argsort(blocks, kind="stable")
                known_shared = np.zeros(len(blocks), bool)
                known_shared[order[2:]] = blocks[order[2:]] == blocks[order[:-2]]
                doc_ids = batch["doc_id"].to_numpy()[row_indices]
                group_keys = (
                    words.mix64(np.where(known_shared, doc_ids, blocks).view(np.uint64))
                    % num_shards
                ).view(np.int64) * 2 + known_shared
                order = np.argsort(
                    group_keys.astype(np.min_scalar_type(2 * num_shards)), kind="stable"
                )
                group_starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
                group_keys = group_keys[order[group_starts]]
                bounds = np.append(group_starts, len(order))
                yield pa.record_batch(
                    {
                        "lot": (group_keys // 2).astype(np.int32),
                        "known": group_keys % 2 == 1,
                        "doc_ids": Ragged(doc_ids[order], bounds).as_lists(),
                        "blocks": Ragged(blocks[order], bounds).as_lists(),
                    }
                )

        def filter_shared_blocks(shard: pa.Table) -> pa.Table:
            doc_ids = shard["doc_ids"].combine_chunks()
            blocks = shard["blocks"].combine_chunks()
            codes = blocks.flatten().dictionary_encode().indices.to_numpy()
            is_shared = np.repeat(shard["known"].to_numpy(), blocks.value_lengths()) | (
                np.bincount(codes)[codes] > 1
            )
            return pa.table(
                {"doc_id": doc_ids.flatten(), "block": blocks.flatten()}
            ).filter(is_shared)

        documents_with_ids = self.documents.select("doc_id", "text").dropna()
        packed_blocks = documents_with_ids.mapInArrow(
            shard_blocks,
            "lot int, known boolean, doc_ids array<long>, blocks array<long>",
        )
        return (
            packed_blocks.repartitionById(num_partitions, "lot")
            .groupBy("lot")
            .applyInArrow(filter_shared_blocks, "doc_id long, block long")
        )

    @releases_scratch
    def candidates(self, representatives: DataFrame, total_shingles: int) -> DataFrame:
        """Return the ``blocks`` to compare in and the cohort ``load`` for each representative and size band.

        ``leader`` is the smallest document id in any of those blocks.
        """
        members = checkpoint_to_scratch(
            self.shared_blocks(total_shingles).join(representatives, "doc_id", "semi")
        )
        buckets = members.groupBy("block").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("least")
        )
        band = F.col("block").bitwiseAND(BAND_MASK).cast("int").alias("band")
        buckets_by_size = F.sort_array(
            F.collect_set(F.struct("size", "block", "least"))
        ).alias("buckets")
        members_with_sizes = members.join(
            materialise_for_merge_join(buckets.where("size > 1")), "block"
        )
        document_buckets = members_with_sizes.groupBy("doc_id", band).agg(
            buckets_by_size
        )

        prefix_length = F.size("buckets") - F.lit(self.bands.spare)[F.col("band")].cast(
            "int"
        )
        prefix = F.slice("buckets", 1, prefix_length)
        loads = np.clip(
            self.bands.tops / COHORT_SHINGLES, 1 / self.cohort_documents, 1.0
        )
        columns = {
            "leader": F.array_min(prefix.least),
            "load": F.lit(loads)[F.col("band")],
            "blocks": prefix.block,
        }
        return checkpoint_to_scratch(
            document_buckets.where(prefix_length > 0)
            .withColumns(columns)
            .select("doc_id", *columns)
        )

    def texts(self, assignments: DataFrame) -> DataFrame:
        """Return the texts of the documents assigned to a cohort."""
        assigned_ids = materialise_for_merge_join(
            assignments.select("doc_id").distinct()
        )
        return materialise_for_merge_join(
            self.documents.select("doc_id", "text")
            .join(assigned_ids, "doc_id", "semi")
            .distinct()
        )

    @releases_scratch
    def links(
        self, assignments: DataFrame, texts: DataFrame, spanning: bool
    ) -> DataFrame:
        """Find similar pairs by comparing each bucket's pivot documents (``hosting``) with all its other documents."""
        width = self.width
        threshold = self.bands.threshold

        def compare_cohorts(tile: pa.Table) -> pa.Table:
            doc_ids = tile["doc_id"].to_numpy()
            cohorts = tile["cohort"].to_numpy()
            sides = doc_ids if tile["low"][0] == tile["high"][0] else cohorts
            pairs = find_similar_pairs(
                build_shingle_sets(tile["text"].combine_chunks(), width),
                sides,
                threshold,
                spanning,
            )
            pair_ids = np.sort(doc_ids[pairs[:, :2]])
            return pa.table(
                {
                    "doc_id": pair_ids[:, 1],
                    "partner_id": pair_ids[:, 0],
                    "jaccard": pairs[:, 2] / pairs[:, 3],
                }
            )

        partner_is_pivot = F.explode(F.array(F.lit(True), ~F.col("hosting"))).alias(
            "hosting"
        )
        block_cohorts = materialise_for_merge_join(
            assignments.select(
                "block", F.col("cohort").alias("other"), partner_is_pivot
            ).distinct()
        )
        tile_keys = [
            F.least("cohort", "other").alias("low"),
            F.greatest("cohort", "other").alias("high"),
        ]
        tile_members = (
            assignments.join(block_cohorts, ["block", "hosting"])
            .select("doc_id", "cohort", *tile_keys)
            .distinct()
        )
        # Fix the partition count, or Spark would coalesce partitions by data size, a poor proxy for their compute cost.
        tiles = tile_members.join(texts, "doc_id").repartition(
            get_shuffle_partitions(assignments.sparkSession), "low", "high"
        )
        matches = tiles.groupBy("low", "high").applyInArrow(
            compare_cohorts, "doc_id long, partner_id long, jaccard double"
        )
        return checkpoint_to_scratch(matches.where("doc_id != partner_id"))


def _assign_cohorts(candidates: DataFrame, *group_keys: str) -> DataFrame:
    """Hash each ``group_keys`` group into as few cohorts as its load allows. Return one row per candidate and ``block``."""
    cohort_counts = materialise_for_merge_join(
        candidates.groupBy(*group_keys).agg(F.ceil(F.sum("load")).alias("cohorts"))
    )
    cohort = F.xxhash64(*group_keys, F.pmod(F.xxhash64("doc_id"), F.col("cohorts")))
    assigned = candidates.join(cohort_counts, list(group_keys)).withColumn(
        "cohort", cohort
    )
    return assigned.withColumn("block", F.explode("blocks")).drop("blocks", "cohorts")


def _prepare_join(
    documents: DataFrame, width: int, threshold: float, cohort_documents: int
) -> tuple[_SimilarityJoin, DataFrame, DataFrame, DataFrame]:
    """Return the join, shingle set summaries, links from duplicates to representatives, and cohort assignments."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    configure_arrow_batch_size(documents)
    texts = documents.select(
        F.col("doc_id").cast("long"),
        document_key().alias("key"),
        text_or_empty().alias("text"),
    )
    join = _SimilarityJoin(
        texts,
        width,
        SizeBands(Fraction(threshold).limit_denominator(10**6)),
        cohort_documents,
    )

    set_summaries = checkpoint_to_scratch(join.sets())
    linkable = set_summaries.where("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = materialise_for_merge_join(
        linkable.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    duplicate_links = linkable.join(
        representatives.withColumnRenamed("doc_id", "partner_id"), "digest"
    ).where("doc_id != partner_id")
    duplicate_links = duplicate_links.select(
        "doc_id", "partner_id", F.lit(1.0).alias("jaccard")
    )

    assignments = _assign_cohorts(
        join.candidates(
            representatives, linkable.agg(F.sum("n_shingles")).first()[0] or 0
        ),
        "leader",
    )
    first_cohorts = assignments.groupBy("block").agg(
        F.min("cohort").alias("first"), F.count("*").alias("size")
    )
    assignments = assignments.join(
        materialise_for_merge_join(first_cohorts.where("size > 1")), "block"
    )
    return (
        join,
        set_summaries,
        duplicate_links,
        checkpoint_to_scratch(
            assignments.withColumn("hosting", F.expr("cohort = first")).drop(
                "first", "size"
            )
        ),
    )


def _find_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    return connected_components(
        nodes,
        "doc_id",
        checkpoint_to_scratch(links.drop("jaccard").distinct()),
        "component_id",
    )


def _reassign_unresolved_buckets(non_pivots: DataFrame, links: DataFrame) -> DataFrame:
    """Reassign cohorts in buckets that still span several components. Documents outside the largest become pivots."""
    labelled = _find_components(non_pivots.drop("cohort", "hosting"), links)
    # Taking the minimum leader of each bucket again packs a large group into fewer, fuller cohorts.
    leader = F.min("leader").alias("leader")
    component_sizes = labelled.groupBy("block", "component_id").agg(
        F.count("*").alias("size"), leader
    )
    largest = F.max(F.struct("size", "component_id")).component_id.alias("largest")
    unresolved = materialise_for_merge_join(
        component_sizes.groupBy("block")
        .agg(largest, leader, F.count("*").alias("n"))
        .where("n > 1")
    )
    is_pivot = (F.col("component_id") != F.col("largest")).alias("hosting")
    candidates = (
        labelled.drop("leader")
        .join(unresolved, "block")
        .groupBy("doc_id", "load", is_pivot)
    )
    return _assign_cohorts(
        checkpoint_to_scratch(
            candidates.agg(leader, F.collect_list("block").alias("blocks"))
        ),
        "leader",
        "hosting",
    )


def _assign_components(
    documents: DataFrame, width: int, threshold: float, cohort_documents: int
) -> DataFrame:
    """Return each row's shingle set summary and ``component_id``.

    The first pass compares each bucket with just one of its cohorts, which connects a group of near-duplicates at a
    cost linear in its size. The second compares documents still outside a bucket's largest component with all the rest.
    """
    join, set_summaries, duplicate_links, assignments = _prepare_join(
        documents, width, threshold, cohort_documents
    )
    texts = join.texts(assignments)
    links = join.links(assignments, texts, spanning=True)
    non_pivots = assignments.where(~F.col("hosting"))
    if not non_pivots.isEmpty():
        links = links.union(
            join.links(
                _reassign_unresolved_buckets(non_pivots, links), texts, spanning=True
            )
        )
    return _find_components(set_summaries.drop("digest"), links.union(duplicate_links))


@releases_scratch
def similarity_components(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    cohort_documents: int = COHORT_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``documents`` (doc_id, text).

    A text's shingles are its distinct n-grams of ``width`` words, split on ASCII whitespace with A-Z lowercased; a
    shorter text is a single shingle. Documents are linked if their Jaccard similarity is at least ``threshold``,
    and ``component_id`` is the smallest id in the connected component. No link is missed, regardless of text length.

    A null, empty or blank text has no shingles and no links. Rows that share an id form one document, which has the
    links of all its texts. A row with a null id has no links and a null component. Empty input returns no rows,
    and other input columns are ignored.
    """
    return _assign_components(documents, width, threshold, cohort_documents).select(
        "doc_id", "n_shingles", "component_id"
    )


@releases_scratch
def similar_pairs(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    cohort_documents: int = COHORT_DOCUMENTS,
) -> DataFrame:
    """Return the links behind ``similarity_components`` as ``doc_id``, a smaller ``partner_id`` and ``jaccard``.

    Documents with identical shingle sets link to the one with the smallest id, and only that one links to other sets.
    Every link between distinct sets is included, so n near-duplicates produce up to n * n / 2 rows.
    """
    join, _, duplicate_links, assignments = _prepare_join(
        documents, width, threshold, cohort_documents
    )
    links = join.links(
        assignments.withColumn("hosting", F.lit(True)),
        join.texts(assignments),
        spanning=False,
    )
    return (
        links.union(duplicate_links)
        .groupBy("doc_id", "partner_id")
        .agg(F.max("jaccard").alias("jaccard"))
    )


@releases_scratch
def drop_near_copies(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each of the ``similarity_components``.

    All columns are preserved. Rows with the same id and text are deduplicated to one. Rows with a null id or
    no words belong to no group and are kept.
    """
    components = _assign_components(documents, width, threshold, COHORT_DOCUMENTS)
    key_col = unique_column_name(documents, "key")
    row_number_col = unique_column_name(documents, "number")
    duplicate_keys = materialise_for_merge_join(
        components.where("doc_id != component_id")
        .select(F.col("key").alias(key_col))
        .distinct()
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.struct(documents["*"]).cast("string"))
    )
    numbered = documents.withColumn(key_col, document_key()).withColumn(
        row_number_col, F.row_number().over(dedup_window)
    )
    return (
        numbered.where(F.col(row_number_col) == 1)
        .join(duplicate_keys, key_col, "anti")
        .drop(key_col, row_number_col)
    )
