"""Materialize a corpus once in size-bounded blocks, so that document text is never shuffled.

Corpus-wide operators need global statistics about the words in each document, such as a shingle's
frequency or whether a passage occurred earlier. Each block reduces its documents to distinct lookup
requests, Spark shuffles the requests to hash buckets, and the responses are shuffled back to the
stored block. Requests are deduplicated within each block, so frequent words, passages and duplicate
documents cannot skew a bucket.

Blocks are stored in the shared directory. Every later step is a pure function of those files, so
Spark can retry any task after losing an executor.

A block's requests are partitioned into roughly as many buckets as there are blocks. The shuffle is
cheapest when a block holds at least sqrt(100 * corpus) bytes: 10 MB for a 1 TB corpus, 100 MB for
100 TB. With smaller blocks, the cost approaches that of an ordinary shuffle with one row per
request.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)

from coverlake.llm import arrays, tasks
from coverlake.llm.tasks import Columns, Schema
from coverlake.sources.scratch import materialize_bucketed

BLOCK, ROW, BUCKET = "block", "row", "bucket"

# Per-row overhead added to the text size. Bounds the row count of a block of empty documents.
ROW_BYTES = 64

# Binary payloads (text or ids) of at least this size are compressed.
COMPRESSION_THRESHOLD_BYTES = 1_024

_LENGTHS = "_lengths"


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents in blocks. ``rows`` has block, row, doc_id, text and any passthrough columns.

    ``row`` numbers the documents in read order, so it is unique even for rows with null or
    duplicate ids. ``inbox`` holds the messages most recently sent to the blocks.
    """

    rows: DataFrame
    count: int
    stored_names: tuple[tuple[str, str], ...]
    inbox: DataFrame | None = None

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int) -> DocumentBlocks:
        """Materialize all columns of ``docs``. Blocks exceed ``block_bytes`` by at most one row."""
        names = [
            (
                name.lower()
                if name.lower() in ("doc_id", "text")
                else f"carried_{position}"
            )
            for position, name in enumerate(docs.columns)
        ]
        renamed_df = docs.toDF(*names)
        schema = (
            StructType([*renamed_df.schema.toNullable()])
            .add(BLOCK, "long")
            .add(ROW, "long")
        )
        numbered_df = tasks.map_partitions(
            renamed_df, partial(_assign_row_and_block_ids, block_bytes), schema
        )
        rows = materialize_bucketed(numbered_df, BLOCK)
        num_blocks = rows.where(col(BLOCK) == col(ROW)).count()
        return cls(rows, num_blocks, tuple(zip(names, docs.columns)))

    @property
    def document_fields(self) -> list[StructField]:
        """The schema fields of the input columns, under their stored names."""
        return [self.rows.schema[stored_name] for stored_name, _ in self.stored_names]

    def with_input_names(self, result_df: DataFrame) -> DataFrame:
        """Restore the input column names. A new column replaces an input of the same name."""
        added_columns = result_df.columns[len(self.stored_names) :]
        input_columns = [
            col(stored_name).alias(input_name)
            for stored_name, input_name in self.stored_names
            if input_name.lower() not in added_columns
        ]
        return result_df.select(*input_columns, *added_columns)

    def apply(self, func: Callable[..., Columns], schema: Schema) -> DataFrame:
        """Call ``func(docs)`` for each block, or ``func(docs, messages)`` if ``inbox`` is set.

        Documents are sorted by ``row``, and responses are sorted by bucket.
        """
        if self.inbox is None:
            return tasks.map_groups(
                self.rows, [BLOCK], lambda docs: func(_sort_by_row(docs)), schema
            )

        def process_block(docs: pa.Table, messages: pa.Table) -> Columns:
            if BUCKET in messages.column_names:
                messages = _unpack_payloads(messages.sort_by(BUCKET))
            return func(_sort_by_row(docs), messages)

        return tasks.map_cogroups(self.rows, self.inbox, [BLOCK], process_block, schema)

    def receiving(self, messages: DataFrame) -> DocumentBlocks:
        """Return a copy with ``messages`` as its inbox, routed by the ``block`` column."""
        return replace(self, inbox=messages)

    def exchange(
        self,
        request_fn: Callable[..., tuple[np.ndarray, Columns]],
        questions: Schema,
        response_fn: Callable[[pa.Table], Columns],
        answers: Schema,
    ) -> DocumentBlocks:
        """Run a request/response shuffle and return the blocks with their responses attached.

        ``questions`` and ``answers`` are the request and response schemas. ``request_fn`` is called
        as in :meth:`apply` and returns each request's bucket, in ascending order, and the requests.
        ``response_fn`` receives all requests in a bucket, with their source ``block``, and must
        preserve that column and the row order. The records for each (block, bucket) pair are
        shuffled as one row of arrays, which avoids most of the per-row overhead.
        """

        def send_requests(docs: pa.Table, *messages: pa.Table) -> Columns:
            buckets, requests = request_fn(docs, *messages)
            return _pack_payloads(
                np.full(len(buckets), docs[BLOCK][0].as_py()), buckets, requests
            )

        def send_responses(payloads: pa.Table) -> Columns:
            responses = dict(response_fn(_unpack_payloads(payloads)))
            block_ids = np.asarray(responses.pop(BLOCK))
            return _pack_payloads(
                block_ids,
                np.full(len(block_ids), payloads[BUCKET][0].as_py()),
                responses,
            )

        requests_df = self.apply(send_requests, _build_payload_schema(questions))
        return self.receiving(
            tasks.map_groups(
                requests_df, [BUCKET], send_responses, _build_payload_schema(answers)
            )
        )

    def counting(self, hash_fn: Callable[[pa.Table], np.ndarray]) -> DocumentBlocks:
        """Attach the corpus-wide counts of each block's hashes; see :func:`lookup_hash_counts`."""
        num_buckets = self.count

        def count_block_hashes(docs: pa.Table) -> tuple[np.ndarray, Columns]:
            hashes, counts = np.unique(hash_fn(docs), return_counts=True)
            return assign_buckets(hashes, num_buckets), {
                "tag": hashes.astype(np.int32),
                "count": counts,
            }

        return self.exchange(
            count_block_hashes, "tag int, count int", _aggregate_counts, "count int"
        )


def lookup_hash_counts(hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each of a block's hashes.

    ``responses`` comes from :meth:`DocumentBlocks.counting`. Within a bucket, hashes are truncated
    to 32 bits, so collisions inflate a few counts in ten thousand. Counts are never too low, and a
    hash has the same count in every block.
    """
    return responses["count"].to_numpy()[np.unique(hashes, return_inverse=True)[1]]


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width buckets, preserving hash order."""
    return ((hashes >> 32) * num_buckets >> 32).astype(np.int64)


def _aggregate_counts(questions: pa.Table) -> Columns:
    tags = arrays.whole(questions["tag"]).dictionary_encode().indices.to_numpy()
    totals = np.bincount(tags, questions["count"].to_numpy())
    totals = np.minimum(totals, np.iinfo(np.int32).max).astype(np.int32)
    return {BLOCK: questions[BLOCK], "count": totals[tags]}


def _assign_row_and_block_ids(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Assign row and block ids within a partition. A block's id is the id of its first row."""
    block_id = row_id = tasks.get_partition_id_offset()
    used_bytes = 0
    for batch in batches:
        block_ids, first_row_id = [], row_id
        for text_bytes in np.diff(
            arrays.get_offsets_and_bytes(batch["text"])[0]
        ).tolist():
            if used_bytes >= block_bytes:
                block_id, used_bytes = row_id, 0
            block_ids.append(block_id)
            used_bytes += text_bytes + ROW_BYTES
            row_id += 1
        yield tasks.to_column_dict(batch) | {
            BLOCK: block_ids,
            ROW: np.arange(first_row_id, row_id),
        }


def _sort_by_row(docs: pa.Table) -> pa.Table:
    is_sorted = (np.diff(docs[ROW].to_numpy()) > 0).all()
    return docs if is_sorted else docs.sort_by(ROW)


def _build_payload_schema(record_schema: Schema) -> StructType:
    schema = StructType().add(BLOCK, "long").add(BUCKET, "long")
    for field in tasks.to_struct_type(record_schema):
        if field.dataType == BinaryType():
            schema.add(field).add(field.name + _LENGTHS, ArrayType(IntegerType()))
        else:
            schema.add(field.name, ArrayType(field.dataType))
    return schema


def _pack_payloads(
    block_ids: np.ndarray, buckets: np.ndarray, records: Columns
) -> Columns:
    """Pack each run of records with the same block and bucket into one payload row."""
    boundaries = arrays.run_offsets(block_ids, buckets)
    payloads = {BLOCK: block_ids[boundaries[:-1]], BUCKET: buckets[boundaries[:-1]]}
    for name, column in records.items():
        if isinstance(column, pa.BinaryArray):
            offsets, data = arrays.get_offsets_and_bytes(column)
            payloads[name] = [
                (
                    chunk
                    if len(chunk) < COMPRESSION_THRESHOLD_BYTES
                    else pa.compress(chunk, "zstd", asbytes=True)
                )
                for chunk in arrays.as_binary(offsets[boundaries], data).to_pylist()
            ]
            payloads[name + _LENGTHS] = arrays.to_list_array(
                boundaries, np.diff(offsets)
            )
        else:
            payloads[name] = arrays.to_list_array(boundaries, column)
    return payloads


def _unpack_payloads(payloads: pa.Table) -> pa.Table:
    """Unpack payloads into one row per record, each with its ``block``."""
    records = {}
    for field in payloads.schema:
        if pa.types.is_list(field.type):
            offsets, values = arrays.get_offsets_and_values(payloads[field.name])
            name = field.name.removesuffix(_LENGTHS)
            if name != field.name:
                sizes = arrays.row_sums(values, offsets).tolist()
                data = b"".join(
                    (
                        chunk
                        if size < COMPRESSION_THRESHOLD_BYTES
                        else pa.decompress(chunk, size, "zstd")
                    )
                    for chunk, size in zip(payloads[name].to_pylist(), sizes)
                )
                values = arrays.as_binary(arrays.lengths_to_offsets(values), data)
            records[name] = values
    return pa.table(
        records | {BLOCK: np.repeat(payloads[BLOCK].to_numpy(), np.diff(offsets))}
    )
