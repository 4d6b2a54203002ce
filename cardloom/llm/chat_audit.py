"""Checksums of formatted conversations, for reconciliation against the source data."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cardloom.llm.chat_format import parse_turns, unescape
from cardloom.llm.tasks import map_batches, slice_texts

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests using only the output of `format_conversations`.

    `turns_sha256` covers each turn's role and text, each followed by a line feed. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss spans. Rows marked `whole` need no shuffle.
    SHA-256 is sequential, so the parts of any other conversation stream through one task in order.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows] for batch in batches for rows in slice_texts(batch["text"])
        )
        parts = (part for chunk in chunks for part in chunk.to_pylist())
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        return (
            pa.RecordBatch.from_pylist(list(records), _DIGEST_SCHEMA)
            for records in batched(digests, 4096)
        )

    schema = from_arrow_schema(_DIGEST_SCHEMA).simpleString()
    multipart = formatted.where("NOT whole")
    sorted_parts = multipart.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    single_part_digests = map_batches(formatted.where("whole"), audit_partition, schema)
    return single_part_digests.union(map_batches(sorted_parts, audit_partition, schema))


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, values))
