"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into overlapping chunks that are pre-tokenised apart from each other. Two neighbours
are stitched at the first place in their overlap where a pre-token ends for both, whatever came
before: behind a character that is no white space and in front of one that is. The pieces between
such places are then encoded. Where an overlap has no such place, the pieces around it are joined
first, so the ids always equal those of the undivided text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.tables import bounded_batches, whole_text

# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024

PRETOKEN = regex.compile(PATTERN)
SPACE = regex.compile(r"\s")


def encoding(rank_file: str | None) -> tiktoken.Encoding:
    """The encoding of a rank file; by default the one in the folder TOKENIZER_DIR of this process."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def meeting_point(overlap: str) -> int | None:
    """Where the pre-tokens of both neighbours end together in their overlap, or None.

    The right neighbour may start inside a pre-token, so its boundaries count only once a pre-token
    that starts with white space follows one that ends without.
    """
    end = None
    for match in PRETOKEN.finditer(overlap):
        if end is not None and SPACE.match(match[0]) and not SPACE.match(overlap[end - 1]):
            return end
        end = match.end()
    return None


def own_part(chunk: str, first: bool, last: bool, size: int, overlap: int) -> tuple[int | None, int | None]:
    """Start and end of the piece of a chunk that it encodes itself; None where none can be fixed."""
    start = 0 if first else meeting_point(chunk[:overlap])
    if last:
        return start, len(chunk)
    met = meeting_point(chunk[size:])
    return start, None if met is None else size + met


def encode_documents(docs: DataFrame, rank_file: str | None = None, chunk_chars: int = CHUNK_CHARS,
                     overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """doc_id and ids (array of token ids) of every document, without special tokens.

    A null text counts as empty and has no ids. Repeated rows stay repeated. Texts longer than
    ``chunk_chars`` characters are spread over tasks chunk by chunk.
    """
    bounded_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    length = F.char_length("text")

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(rank_file).encode_ordinary
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = batch.slice(at, 512)
                ids = pa.array([encode(t) for t in rows["text"].to_pylist()], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], ids], ["doc_id", "ids"])

    short = texts.where(length <= chunk_chars).mapInArrow(whole, "doc_id long, ids array<int>")

    cut = (texts.where(length > chunk_chars)
           .withColumn("chunks", F.ceil(length / chunk_chars).cast("int"))
           .withColumn("text_key", F.xxhash64("text"))
           .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
           .select("doc_id", "text_key", "chunk", "chunks",
                   F.substring("text", F.col("chunk") * chunk_chars + 1, F.lit(chunk_chars + overlap_chars)).alias("text"))
           .repartition("doc_id", "text_key", "chunk"))

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(rank_file).encode_ordinary
        for batch in batches:
            for row in batch.to_pylist():
                text, first, last = row["text"], row["chunk"] == 0, row["chunk"] == row["chunks"] - 1
                start, end = own_part(text, first, last, chunk_chars, overlap_chars)
                whole_piece = start is not None and end is not None and start <= end
                # A piece with an open end keeps its text, to be joined with its neighbours' first.
                left = start or 0
                right = end if end is not None else min(len(text), chunk_chars)
                yield pa.RecordBatch.from_pylist([{
                    "doc_id": row["doc_id"], "text_key": row["text_key"], "chunk": row["chunk"],
                    "open_end": end is None,
                    "ids": encode(text[start:end]) if whole_piece else None,
                    "text": None if whole_piece else text[left:right]}], schema=piece_type)

    piece_type = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("chunk", pa.int32()),
                            ("open_end", pa.bool_()), ("ids", pa.list_(pa.int32())),
                            ("text", pa.string())])
    parts = cut.mapInArrow(pieces, "doc_id long, text_key long, chunk int, open_end boolean, "
                                   "ids array<int>, text string")

    def stitch(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["chunk"])
        copies = sum(r["chunk"] == 0 for r in rows)
        ids, waiting = [], []
        for row in rows[::copies]:
            if row["ids"] is None:
                waiting.append(row["text"])
                if row["open_end"]:
                    continue
                ids += encoding(rank_file).encode_ordinary("".join(waiting))
                waiting = []
            else:
                ids += row["ids"]
        return pa.table({"doc_id": pa.array([rows[0]["doc_id"]] * copies, pa.int64()),
                         "ids": pa.array([ids] * copies, pa.list_(pa.int32()))})

    long = parts.groupBy("doc_id", "text_key").applyInArrow(stitch, "doc_id long, ids array<int>")
    return short.unionByName(long)


def decode_documents(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The encoded rows with a binary column ``decoded``: the bytes of their tokens, concatenated."""
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        join = encoding(rank_file).decode_bytes
        for batch in batches:
            texts = pa.array([join(ids) for ids in batch["ids"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{columns}, decoded binary")
