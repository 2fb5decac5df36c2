"""Store a corpus as a single token id stream in ``doc_id`` order, Re-Pair compressed with random access.

A store is a directory containing two Parquet tables.

``shards`` has one row per roughly one million tokens: its ``part``, its ``offset`` within that part, ``n_tokens``,
the ``doc_ids`` and ``doc_tokens`` of its documents, and the five arrays of a ``Grammar``. Each array is serialised
as a one-byte element width followed by the elements as little-endian unsigned integers.

``parts`` holds the ``start`` offset of each part in the stream. It is written last and acts as the commit marker:
once it is written, the store is complete and immutable.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcensus.llm.frames import text_or_empty
from shelfcensus.llm.kernels import words
from shelfcensus.llm.kernels.grammar import GrammarDecoder, Grammar, compress
from shelfcensus.llm.kernels.words import Batches, Ragged
from shelfcensus.llm.tokenizer_files import read_definition, make_encoder_provider
from shelfcensus.session import get_shuffle_partitions
from shelfcensus.storage import is_complete, write_table

# Bytes of text per shard. Larger shards compress better, but need more memory to build and more time to load.
SHARD_BYTES = 3 * 2**20

# Bin size, in tokens, for the range join between requests and shards.
_BLOCK_TOKENS = 2**20


def _to_bytes(values: np.ndarray) -> bytes:
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _load_decoder(shard: dict) -> GrammarDecoder:
    return GrammarDecoder(
        Grammar(
            *(
                np.frombuffer(shard[name][1:], f"<u{shard[name][0]}")
                for name in Grammar._fields
            )
        )
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize ``documents`` (doc_id, text), append ``eos_id`` to each, and write the store to ``path``.

    Duplicate rows are kept as separate documents. Null ids sort first, and ties on id are broken by text hash.
    A null or empty text encodes to just ``eos_id``, and an oversized text gets its own shard.
    Empty input produces an empty store. Other input columns are ignored.
    """
    spark = documents.sparkSession
    if is_complete(spark, f"{path}/parts"):
        raise FileExistsError(f"{path} already holds a complete store")
    get_encoder = make_encoder_provider(spark, read_definition(tokenizer_file))

    def encode_shards(batches: Batches) -> Batches:
        offset = 0
        for batch in words.split_batches(batches, shard_bytes):
            ids = get_encoder().encode(words.to_utf8_bytes(batch["text"]))
            stream = np.insert(ids.values, ids.bounds[1:], eos_id)
            yield pa.record_batch(
                {
                    "part": batch["part"][:1],
                    "offset": [offset],
                    "n_tokens": [len(stream)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, batch.num_rows], batch["doc_id"]
                    ),
                    "doc_tokens": [ids.sizes + 1],
                    **{
                        name: [_to_bytes(values)]
                        for name, values in compress(stream)._asdict().items()
                    },
                }
            )
            offset += len(stream)

    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    # Tied rows are identical, so salting with the input partition id spreads them without changing the stream.
    ordered = texts.withColumn("origin", F.spark_partition_id())
    ordered = ordered.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys, "origin"
    ).sortWithinPartitions(*sort_keys)
    grammar_schema = ", ".join(f"{name} binary" for name in Grammar._fields)
    shards = ordered.select(
        F.spark_partition_id().alias("part"), "doc_id", "text"
    ).mapInArrow(
        encode_shards,
        f"part int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, {grammar_schema}",
    )
    # One row per write task, regardless of corpus size.
    parts = (
        write_table(shards, f"{path}/shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    write_table(parts.select("part", start.alias("start")), f"{path}/parts")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the store's shards, each with its ``start`` offset in the stream."""
    shards = spark.read.parquet(f"{path}/shards").join(
        F.broadcast(spark.read.parquet(f"{path}/parts")), "part"
    )
    return shards.withColumn("start", F.col("start") + F.col("offset")).drop(
        "part", "offset"
    )


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset, ``n_tokens``, and ``ids`` as little-endian uint32."""

    def decode_shards(batches: Batches) -> Batches:
        for shard in _iter_rows(batches):
            ids = Ragged(
                _load_decoder(shard).ids(0, shard["n_tokens"]),
                words.sizes_to_offsets(shard["doc_tokens"]),
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + ids.bounds[:-1],
                    "n_tokens": ids.sizes,
                    "ids": ids.as_binary(),
                }
            )

    return read_shards(spark, path).mapInArrow(
        decode_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_ranges(requests: DataFrame, path: str) -> DataFrame:
    """Read the ``ids``, as little-endian uint32, of each distinct [``start``, ``stop``) range in ``requests``.

    Only grammar rules that overlap a range are expanded. Ranges may span documents and shards, and are clipped
    to the stream. A range is dropped if it is empty after clipping or has a null bound.
    """

    def decode_ranges(batches: Batches) -> Batches:
        for shard in _iter_rows(batches):
            decoder, base, shard_requests = (
                _load_decoder(shard),
                shard["base"],
                shard["wanted"],
            )
            spans = (
                (
                    max(req["start"] - base, 0),
                    min(req["stop"] - base, shard["n_tokens"]),
                )
                for req in shard_requests
            )
            ids = [decoder.ids(start, stop).tobytes() for start, stop in spans]
            yield pa.record_batch(
                {"request": shard_requests, "base": [base] * len(ids), "ids": ids}
            )

    def explode_blocks(start: str, stop: str) -> Column:
        return F.explode(
            F.sequence(
                F.floor(F.col(start) / _BLOCK_TOKENS),
                F.floor((F.col(stop) - 1) / _BLOCK_TOKENS),
            )
        )

    shards = (
        read_shards(requests.sparkSession, path)
        .withColumnRenamed("start", "base")
        .drop("doc_ids", "doc_tokens")
    )
    shard_bounds = shards.select(
        "base", (F.col("base") + F.col("n_tokens")).alias("end")
    )
    total_tokens = shard_bounds.agg(F.max("end")).first()[0] or 0
    ranges = (
        requests.select(F.col("start").cast("long"), F.col("stop").cast("long"))
        .dropna()
        .distinct()
    )
    ranges = ranges.withColumns(
        {
            "low": F.greatest("start", F.lit(0)),
            "high": F.least("stop", F.lit(total_tokens)),
        }
    )
    ranges = ranges.where("low < high").withColumn(
        "block", explode_blocks("low", "high")
    )
    overlaps = ranges.join(
        shard_bounds.withColumn("block", explode_blocks("base", "end")), "block"
    ).where("low < end AND base < high")
    requests_by_shard = overlaps.groupBy("base").agg(
        F.collect_set(F.struct("start", "stop")).alias("wanted")
    )
    schema = "request struct<start: long, stop: long>, base long, ids binary"
    slices = (
        shards.join(requests_by_shard, "base")
        .mapInArrow(decode_ranges, schema)
        .select("request.*", "base", "ids")
    )
    return slices.groupBy("start", "stop").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY base) AS ids")
    )
