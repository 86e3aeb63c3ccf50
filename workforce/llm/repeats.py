"""Exact removal of long strings that occur more than once in a collection of texts.

Every string of 400 bytes holds an anchor: of its runs of 64 bytes, the one with the least hash.
Equal strings hold equal anchors at equal places, so each text falls into pieces that belong to one
anchor, and only pieces of the same anchor need to be compared. Most are equal as a whole or have
their anchor to themselves. What remains is settled by a suffix order that is built column by column:
the pieces stand in rows, aligned at their anchors, and each round puts one more symbol in front of
every row's suffix. The symbols in the order of the suffixes so far are the column's part of the
Burrows-Wheeler transform; sorting them stably gives the next order, and the common prefixes of
neighbours follow from the old ones. Rows whose common prefix reaches 400 bytes repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.passages import WORDS, find_passages
from workforce.llm.tables import bounded_batches, free_name, whole_text
from workforce.llm.words import mix, sliding_least, slices, stretches
from workforce.sources.tables import materialize

LENGTH = 400
ANCHOR = 64
SEGMENT = 1 << 20          # bytes looked at together; longer texts are taken in overlapping segments
PLACE_BITS = 24
CHUNK_PIECES = 32_768      # pieces ordered together in one task
MULTIPLIER = 0x9E3779B97F4A7C15


def anchor_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` bytes, which is a power of two: hashes of halves are joined."""
    value = mix(data.astype(np.uint64) + np.uint64(1))
    span = 1
    while span < size:
        value = mix(value[:-span] * np.uint64(MULTIPLIER) + value[span:])
        span *= 2
    return value


def find_pieces(text: bytes, length: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor hash, hash of the piece, first start, number of starts, bytes up to the anchor, times).

    A piece covers the strings of ``length`` bytes from consecutive starts that share one anchor.
    Where a text says the same over and over, equal pieces follow each other; they are given once,
    with how many times they do.
    """
    for at in range(0, max(1, len(text) - length + 1), SEGMENT):
        part = text[at:at + SEGMENT + length - 1]
        if len(part) < length:
            return
        hashes = anchor_hashes(np.frombuffer(part, np.uint8), anchor)
        low = np.uint64((1 << PLACE_BITS) - 1)
        least = sliding_least((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), length - anchor + 1)
        place = (least & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        starts = np.diff(np.append(first, len(place)))
        view = memoryview(part)
        pieces = [xxhash.xxh3_64_intdigest(view[a:a + n + length - 1]) for a, n in zip(first.tolist(), starts.tolist())]
        found = hashes[place[first]], np.array(pieces, np.uint64), first + at, starts, place[first] - first
        begin, times = stretches(*found[:2])
        yield *(column[begin] for column in found), times


def repeated_starts(pieces: list[bytes], anchors: np.ndarray, ahead: np.ndarray, length: int, anchor: int) -> np.ndarray:
    """For each piece and column, whether the string that starts there occurs in another piece too.

    ``ahead`` tells how many bytes stand before the anchor; column j lies length - anchor - j bytes
    before it.
    """
    before = length - anchor
    symbols = np.zeros((before + length, len(pieces)), np.uint8)   # 0: the piece has no byte there
    for i, piece in enumerate(pieces):
        begin = before - ahead[i]
        symbols[begin:begin + len(piece), i] = np.frombuffer(piece, np.uint8) + 1
    order = np.argsort(anchors, kind="stable")
    group = np.unique(anchors, return_inverse=True)[1]
    common = np.zeros(len(pieces), np.int32)       # with the suffix before it in the order
    repeated = np.zeros((before + 1, len(pieces)), bool)
    for column in range(len(symbols) - 1, -1, -1):
        transform = symbols[column][order]
        key = group[order].astype(np.int64) << 8 | transform
        moved = np.argsort(key, kind="stable")
        same = np.concatenate([[False], (key[moved][1:] == key[moved][:-1])]) & (transform[moved] > 0)
        # Neighbours with the same symbol share it and what all suffixes between them had in common.
        levels = [common]
        while 2 ** len(levels) <= len(common):
            half = 2 ** (len(levels) - 1)
            levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
        low, high = moved[:-1][same[1:]] + 1, moved[1:][same[1:]]
        level = np.frexp((high - low + 1).astype(float))[1] - 1
        shared = np.zeros(len(low), np.int32)
        for n in np.unique(level):
            own = level == n
            shared[own] = np.minimum(levels[n][low[own]], levels[n][high[own] - 2**n + 1])
        common = np.zeros(len(pieces), np.int32)
        common[same] = shared + 1
        order = order[moved]
        if column <= before:
            long = common >= length
            repeated[column, order] = long | np.append(long[1:], False)
    return repeated.T


def find_repeats(keyed: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, chunk_pieces: int = CHUNK_PIECES) -> DataFrame:
    """(key, start, starts): runs of starts, within each text, of strings that also start elsewhere.

    ``keyed`` has a text's key and its bytes ``data``; rows that repeat a key count as further texts.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "anchor", "piece", "start", "starts", "ahead", "times"]
        for rows in slices(batches, text="data", limit=SEGMENT):
            found = [(key, *piece) for key, data in zip(rows["key"].to_pylist(), rows["data"].to_pylist())
                     for piece in find_pieces(data, length, anchor)]
            if found:
                keys = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                columns = [np.concatenate([f[i] for f in found]).view(np.int64) for i in range(1, 7)]
                yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, columns)], names)

    places = materialize(keyed.where(F.octet_length("data") >= length).mapInArrow(
        scan, "key long, anchor long, piece long, start long, starts long, ahead long, times long"), "anchored-pieces")
    pieces = materialize(places.groupBy("anchor", "piece").agg(
        F.sum("times").alias("copies"), *(F.first(c).alias(c) for c in ("key", "start", "starts", "ahead"))), "pieces")
    whole = materialize(pieces.where("copies > 1").select("anchor", "piece"), "repeated-pieces")
    repeated = places.join(whole, ["anchor", "piece"], "left_semi").select(
        "key", "start", (F.col("starts") * F.col("times")).alias("starts"))

    shared = materialize(pieces.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1"), "shared-anchors")
    # An anchor with very many different pieces is ordered in parts, whose strings are matched below.
    part = F.pmod("piece", F.ceil(F.col("variants") / chunk_pieces))
    open_pieces = materialize(pieces.join(shared, "anchor").withColumn("part", part), "open-pieces")
    chunks = max(1, -(-open_pieces.count() // (chunk_pieces // 8)))
    data = F.substring("data", F.col("start").cast("int") + 1, (F.col("starts") + length - 1).cast("int"))
    cut = keyed.join(open_pieces, "key").select(
        F.pmod(F.xxhash64("anchor", "part"), F.lit(chunks)).alias("chunk"), "anchor", "key", "copies", "start", "starts", "ahead",
        (F.col("variants") > chunk_pieces).alias("split"), data.alias("data"))

    def order(table: pa.Table) -> pa.Table:
        rows = table.select(["key", "start", "starts", "ahead", "copies", "split"]).to_pandas()
        pieces = table["data"].to_pylist()
        found = repeated_starts(pieces, table["anchor"].to_numpy(), rows["ahead"].to_numpy(), length, anchor)
        out = {"key": [], "start": [], "starts": [], "string": []}
        for i, row in enumerate(rows.itertuples()):
            begin = length - anchor - row.ahead
            own = found[i, begin:begin + row.starts]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]])))
            runs = [(a, b - a, None) for a, b in edges.reshape(-1, 2).tolist()]
            if row.split:
                runs += [(j, 1, xxhash.xxh3_64_intdigest(pieces[i][j:j + length]) - (1 << 63)) for j in range(row.starts)]
            for a, n, string in runs:
                for name, value in zip(out, (row.key, row.start + a, n, string)):
                    out[name].append(value)
        return pa.table(out, schema=pa.schema([(name, pa.int64()) for name in out]))

    ordered = materialize(cut.groupBy("chunk").applyInArrow(order, "key long, start long, starts long, string long"), "ordered-pieces")
    strings = ordered.where(F.col("string").isNotNull())
    again = materialize(strings.groupBy("string").count().where("count > 1").select("string"), "repeated-strings")
    return (repeated.union(ordered.where(F.col("string").isNull()).select("key", "start", "starts"))
            .union(strings.join(again, "string", "left_semi").select("key", "start", "starts")))


def join_runs(runs: Iterable[dict], length: int) -> list[dict]:
    """The maximal spans that the strings of the runs cover."""
    spans: list[dict] = []
    for begin, end in sorted((r["start"], r["start"] + r["starts"] + length - 1) for r in runs):
        if spans and begin <= spans[-1]["to"]:
            spans[-1]["to"] = max(end, spans[-1]["to"])
        else:
            spans.append({"from": begin, "to": end})
    return spans


def cut_out(data: bytes, spans: list[dict]) -> bytes:
    """The bytes outside all spans."""
    edges = [0, *(e for s in spans for e in (s["from"], s["to"])), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def with_runs(docs: DataFrame, out: str, length: int, words: int) -> DataFrame:
    """The documents with all columns and ``out``, the runs found in each text.

    Repeated passages of ``words`` words are runs too, marked as ``passage``, however few bytes they
    have: one of n bytes counts as n - length + 1 starts, which can be below 1.
    """
    key = free_name("_repeat_key", docs)
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    strings = find_repeats(keyed.select(F.col(key).alias("key"), whole_text().cast("binary").alias("data")), length)
    passages = find_passages(keyed.select(F.col(key).alias("key"), whole_text().alias("text")), words)
    runs = strings.withColumn("passage", F.lit(False)).union(
        passages.select("key", "start", F.col("size") - length + 1, F.lit(True)))
    found = materialize(runs.groupBy(F.col("key").alias(key)).agg(
        F.collect_set(F.struct("start", "starts", "passage")).alias(out)), "repeat-runs")
    return keyed.join(found, key, "left").drop(key)


def remove_repeats(docs: DataFrame, length: int = LENGTH, words: int = WORDS) -> DataFrame:
    """Every document without the bytes of strings of ``length`` bytes that also start elsewhere.

    Returns doc_id, n_bytes, spans (the maximal removed runs as from and to), kept (the remaining
    bytes) and passages (from and to of passages of at least ``words`` words that also stand
    elsewhere). Passages of short words can have fewer than ``length`` bytes; they are told, but only
    strings are removed. Strings are judged on the texts as given, in the same document or another; they may
    overlap, and never reach from one document into the next. A null text counts as empty; repeated
    rows repeat each other.
    """
    bounded_batches(docs.sparkSession)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
        for rows in slices(batches, text="data"):
            texts = rows["data"].to_pylist()
            found = [runs or () for runs in rows["_repeats"].to_pylist()]
            spans, passages = ([join_runs((r for r in runs if r["passage"] == passage), length) for runs in found]
                               for passage in (False, True))
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(spans, kind),
                 pa.array(map(cut_out, texts, spans), pa.binary()), pa.array(passages, kind)],
                ["doc_id", "n_bytes", "spans", "kept", "passages"])

    texts = with_runs(docs.select("doc_id", "text"), "_repeats", length, words)
    return texts.select(F.col("doc_id").cast("long"), whole_text().cast("binary").alias("data"), "_repeats").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<from: long, to: long>>, kept binary, "
             "passages array<struct<from: long, to: long>>")


def documents_without_repeats(docs: DataFrame, length: int = LENGTH, words: int = WORDS) -> DataFrame:
    """The documents with all their columns, what is repeated cut out of ``text``.

    That is every string of ``length`` bytes, and every passage of ``words`` words, that also stands
    elsewhere. The first finds long strings with few blanks, the second passages of short words.
    Characters of which only some bytes are left go as well. Texts without repeats, null ones
    included, stay as they are.
    """
    bounded_batches(docs.sparkSession)
    found = free_name("_repeats", docs)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            texts = [text if not runs else cut_out(text.encode(), join_runs(runs, length)).decode("utf-8", "ignore")
                     for text, runs in zip(rows["text"].to_pylist(), rows[found].to_pylist())]
            place = rows.schema.get_field_index("text")
            yield rows.set_column(place, "text", pa.array(texts, rows["text"].type)).drop_columns([found])

    return with_runs(docs, found, length, words).select(*docs.columns, found).mapInArrow(cut, docs.schema)
