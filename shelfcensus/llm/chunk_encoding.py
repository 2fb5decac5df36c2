"""Byte-level BPE encoding and decoding, with chunk deduplication so that shared passages are encoded once.

A rolling hash splits each text into content-defined chunks. Grouping by fingerprint finds the duplicate
chunks in the corpus. One occurrence of each is encoded, and its token ids are joined to all the others.
A document's remaining chunks are encoded in its own task, and the chunk boundaries are re-encoded until
they are consistent with the neighbouring tokens. The texts themselves are shuffled once, compressed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcensus.functions.columns import ColumnOrName
from shelfcensus.llm.frames import (
    document_key,
    configure_arrow_batch_size,
    text_or_empty,
)
from shelfcensus.llm.kernels import chunks, words
from shelfcensus.llm.kernels.encoder import Encoder, token_bytes
from shelfcensus.llm.kernels.words import Batches, Ragged
from shelfcensus.llm.tokenizer_files import read_definition, make_encoder_provider
from shelfcensus.storage import releases_scratch, checkpoint_to_scratch

# Bytes of text that a task encodes at a time.
_ENCODE_BATCH_BYTES = 2 * 2**20


def _build_keyed_schema(texts_df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([texts_df.schema["key"], *StructType.fromDDL(columns_ddl)])


def _get_chunk_occurrences(texts_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return one row per chunk with its document ``key``, chunk ``number`` and ``fingerprint``."""

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in words.split_batches(batches):
            text_chunks, doc_offsets = chunks.split_into_chunks(
                words.to_utf8_bytes(batch["text"]), chunk_bytes
            )
            fingerprints = pa.ListArray.from_arrays(
                doc_offsets, words.compute_fingerprints(text_chunks)
            )
            yield pa.record_batch({"key": batch["key"], "prints": fingerprints})

    fingerprints_df = texts_df.mapInArrow(
        fingerprint_batches, _build_keyed_schema(texts_df, "prints array<binary>")
    )
    return fingerprints_df.select(
        "key", F.posexplode("prints").alias("number", "fingerprint")
    )


def _compress_texts(texts_df: DataFrame) -> DataFrame:
    """Compress the texts. Both downstream joins use the same columns and join key, so they share one shuffle."""

    def compress_batches(batches: Batches) -> Batches:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in words.split_batches(batches):
            frames = [
                compressor.compress(text)
                for text in words.to_utf8_bytes(batch["text"]).as_binary().to_pylist()
            ]
            yield pa.record_batch(
                {"key": batch["key"], "packed": pa.array(frames, pa.binary())}
            )

    return texts_df.mapInArrow(
        compress_batches, _build_keyed_schema(texts_df, "packed binary")
    )


def _decompress_batches(batches: Batches) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        frames = batch["packed"].to_pylist()
        for row_slice in words.slices_by_size(
            np.array([*map(zstandard.frame_content_size, frames)]), _ENCODE_BATCH_BYTES
        ):
            yield batch[row_slice], words.to_utf8_bytes(
                pa.array(map(decompressor.decompress, frames[row_slice]), pa.binary())
            )


def _get_chunk_indices(
    chunk_lists: pa.ListArray, chunk_numbers: pa.Array, doc_offsets: np.ndarray
) -> np.ndarray:
    """Convert per-document chunk numbers to indices into the batch's flat array of chunks."""
    return (
        np.repeat(doc_offsets[:-1], chunk_lists.value_lengths().fill_null(0).to_numpy())
        + chunk_numbers.to_numpy()
    )


class _ChunkEncoder:
    """Runs the two tokenization steps. Token ids pass between them as bytes, in the smallest dtype that fits."""

    def __init__(
        self, encoder: Callable[[], Encoder], token_sizes: np.ndarray, chunk_bytes: int
    ) -> None:
        self.encoder = encoder
        self.token_sizes = token_sizes
        self.chunk_bytes = chunk_bytes
        self.id_type = np.min_scalar_type(len(token_sizes) - 1)

    def encode_shared(self, batches: Batches) -> Batches:
        for batch, texts in _decompress_batches(batches):
            text_chunks, doc_offsets = chunks.split_into_chunks(texts, self.chunk_bytes)
            owned_chunks = text_chunks.take(
                _get_chunk_indices(
                    batch["owned"], batch["owned"].flatten(), doc_offsets
                )
            )
            ids = self.encoder().encode(owned_chunks)
            packed_ids = Ragged(ids.values.astype(self.id_type), ids.bounds).as_binary()
            yield pa.record_batch(
                {
                    "fingerprint": words.compute_fingerprints(owned_chunks),
                    "ids": packed_ids,
                }
            )

    def assemble(self, batches: Batches) -> Batches:
        for batch, texts in _decompress_batches(batches):
            text_chunks, doc_offsets = chunks.split_into_chunks(texts, self.chunk_bytes)
            reused_chunks = batch["reused"].flatten()
            reused_indices = _get_chunk_indices(
                batch["reused"], reused_chunks.field("number"), doc_offsets
            )
            packed_ids = words.to_utf8_bytes(reused_chunks.field("ids"))
            reused_ids = Ragged(
                packed_ids.values.view(self.id_type).astype(np.int32),
                packed_ids.bounds // self.id_type.itemsize,
            )
            remaining_indices = np.setdiff1d(np.arange(doc_offsets[-1]), reused_indices)
            ids = words.concat_rows(
                [reused_ids, self.encoder().encode(text_chunks.take(remaining_indices))]
            ).take(np.append(reused_indices, remaining_indices).argsort())
            doc_tokens = chunks.repair_chunk_boundaries(
                texts,
                text_chunks.bounds,
                ids.values,
                self.token_sizes,
                self.encoder().encode_afresh,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["key"].field("doc_id"),
                    "token_ids": doc_tokens.as_lists(),
                    "n_chunks": pa.array(np.diff(doc_offsets), pa.int32()),
                    "n_reused_chunks": batch["reused"].value_lengths().fill_null(0),
                }
            )


@releases_scratch
def encode_documents(
    documents: DataFrame, tokenizer_file: str, chunk_bytes: int = 1024
) -> DataFrame:
    """Encode ``documents`` (doc_id, text) into ``token_ids`` identical to those from the tokenizers library.

    ``tokenizer_file`` must define a byte-level BPE. No special tokens, truncation or padding are applied.
    ``chunk_bytes`` only affects the amount of reuse, reported in ``n_chunks`` and ``n_reused_chunks``.

    Returns one row per input row, even for null or duplicate ids; empty input gives empty output. Texts of any
    length are encoded in full; null and empty texts have no tokens. Other input columns are ignored.
    """
    if chunk_bytes < chunks.WINDOW_BYTES:
        raise ValueError(f"chunk_bytes must be at least {chunks.WINDOW_BYTES}")
    configure_arrow_batch_size(documents)
    definition = read_definition(tokenizer_file)
    chunk_encoder = _ChunkEncoder(
        make_encoder_provider(documents.sparkSession, definition),
        token_bytes(definition).sizes,
        chunk_bytes,
    )
    texts_df = documents.select(
        document_key().alias("key"), text_or_empty().alias("text")
    )

    occurrences_df = checkpoint_to_scratch(
        _get_chunk_occurrences(texts_df, chunk_bytes)
    )
    first_occurrence = F.min(F.struct("key", "number")).alias("first")
    duplicates_df = (
        occurrences_df.groupBy("fingerprint")
        .agg(first_occurrence, F.count("*").alias("count"))
        .where("count > 1")
    )
    chunk_owners_df = checkpoint_to_scratch(
        duplicates_df.select("first.*")
        .groupBy("key")
        .agg(F.collect_list("number").alias("owned"))
    )

    compressed_df = _compress_texts(texts_df).hint("merge")
    shared_tokens_df = compressed_df.join(chunk_owners_df, "key").mapInArrow(
        chunk_encoder.encode_shared, "fingerprint binary, ids binary"
    )
    reused_by_doc = occurrences_df.join(
        shared_tokens_df.hint("merge"), "fingerprint"
    ).groupBy("key")
    joined_df = compressed_df.join(
        reused_by_doc.agg(F.collect_set(F.struct("number", "ids")).alias("reused")),
        "key",
        "left",
    )
    doc_id_type = documents.schema["doc_id"].dataType.simpleString()
    output_schema = (
        f"doc_id {doc_id_type}, token_ids array<int>, n_chunks int, n_reused_chunks int"
    )
    return joined_df.mapInArrow(chunk_encoder.assemble, output_schema)


def decode_tokens(token_ids: ColumnOrName, tokenizer_file: str) -> Column:
    """Decode an array of token ids to text, matching the tokenizers library with special tokens kept.

    Invalid UTF-8 bytes become U+FFFD. Null and unknown ids are skipped, and a null array returns null.
    """
    vocab_bytes = token_bytes(read_definition(tokenizer_file))

    def decode_slice(id_lists: pa.ListArray) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = Ragged(
            id_lists.flatten().fill_null(-1).to_numpy(), words.sizes_to_offsets(sizes)
        )
        ids = ids.where((ids.values >= 0) & (ids.values < len(vocab_bytes.bounds) - 1))
        raw_texts = (
            vocab_bytes.take(ids.values).grouped(ids.bounds).as_binary().to_pylist()
        )
        null_mask = id_lists.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts],
            pa.string(),
            mask=null_mask,
        )

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        row_slices = words.slices_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), words.BATCH_BYTES // 4
        )
        return pa.concat_arrays(
            [decode_slice(id_lists[row_slice]) for row_slice in row_slices]
        )

    return decode(token_ids)
