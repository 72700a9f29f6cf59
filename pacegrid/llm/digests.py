"""Compact digests for comparing the operators' full outputs."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacegrid.llm.chat import ChatTemplate, parse_turns, extract_loss_texts
from pacegrid.llm.pii_kinds import PII_TYPES
from pacegrid.llm.tasks import (
    lengths_to_offsets,
    strings_to_buffers,
    build_struct_array,
)

_CHAT_DIGEST_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string,
    loss_chars bigint, loss_sha256 string, formatted_chars bigint"""


def _compute_token_digests(round_trips: pa.Array) -> pa.Array:
    def hash_slices(values, offsets) -> pa.Array:
        return pa.array(
            [hashlib.sha256(values[a:b]).hexdigest() for a, b in pairwise(offsets)]
        )

    token_ids = round_trips.field("token_ids")
    counts = pc.list_value_length(token_ids).cast(pa.int64())
    return build_struct_array(
        n_tokens=counts,
        ids_sha256=hash_slices(
            token_ids.flatten().to_numpy().astype("<u4"), lengths_to_offsets(counts)
        ),
        decoded_sha256=hash_slices(*strings_to_buffers(round_trips.field("decoded"))),
    )


def token_digest(round_trip: Column) -> Column:
    """Return the token count and SHA-256 of the ids and decoded text in a codec's ``round_trip``.

    The ids are hashed as little-endian unsigned 32-bit integers.
    """
    schema = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"
    return F.arrow_udf(_compute_token_digests, schema)(round_trip)


def span_digest(spans: Column) -> list[Column]:
    """Summarize PII spans as counts and a hash for the base types, plus a list of all spans."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(type_name: str) -> Column:
        return F.size(F.filter(spans, lambda span: span["kind"] == type_name)).cast(
            "bigint"
        )

    return [
        *(
            count_spans(pii_type.name).alias(f"n_{pii_type.name}")
            for pii_type in PII_TYPES
            if pii_type.base
        ),
        F.sha2(serialize_spans(F.filter(spans, lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        serialize_spans(spans).alias("spans"),
    ]


def _hash_conversation_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Incrementally hash each conversation's turns and loss text from batches of sorted chunks."""
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for conv_id, conv_chunks in groupby(chunks, lambda chunk: chunk["conv_id"]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for chunk in conv_chunks:
            turns_hash.update(chunk["turns"].encode())
            loss_hash.update(chunk["loss"].encode())
            n_turns += chunk["n_turns"]
            loss_chars += len(chunk["loss"])
            formatted_chars += chunk["formatted_chars"]
        yield pa.record_batch(
            {
                "conv_id": pa.array([conv_id], pa.int64()),
                "n_turns": [n_turns],
                "turns_sha256": [turns_hash.hexdigest()],
                "loss_chars": [loss_chars],
                "loss_sha256": [loss_hash.hexdigest()],
                "formatted_chars": [formatted_chars],
            }
        )


def chat_digest(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and return a digest of the parsed content per ``conv_id``.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline.
    ``loss_sha256`` covers the unescaped text of the loss spans.
    """
    text, newline = F.col("text"), F.lit("\n")
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    parsed_df = formatted_df.withColumn("turns", parse_turns(text, template)).select(
        F.col("conv_id").cast("bigint"),
        "part",
        "parts",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("turns"),
        F.array_join(extract_loss_texts(text, F.col("loss_spans")), "").alias("loss"),
        F.length(text).alias("formatted_chars"),
    )
    unchunked_digests_df = parsed_df.filter(F.col("parts") == 1).select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256),
        F.length("loss"),
        F.sha2("loss", 256),
        "formatted_chars",
    )
    chunked_df = parsed_df.filter(F.col("parts") > 1).repartition("conv_id")
    sorted_df = chunked_df.sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(_hash_conversation_chunks, _CHAT_DIGEST_SCHEMA).union(
        unchunked_digests_df
    )
