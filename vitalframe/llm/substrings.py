"""Removal of passages that repeat an earlier passage of the corpus.

Works level by level on word windows.  First all windows of half the length are
considered, thinned to one anchor for each full window: the half window with the
smallest hash inside it.  Equal full windows have equal anchors, so only windows
whose anchor repeats are compared in full; their hashes travel with the anchors,
which saves a second pass over the texts.  Longer
repeats need no further level: they consist of repeated windows of this length,
so the same words go.

Window hashes travel packed in binary blocks, one per task portion and bucket of
anchors.  A window that repeats inside a portion is settled there, so even a
passage found in a third of all documents reaches a bucket once per portion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.common import LAST_ID, WordHashes, mixed, portions, without

PORTION_BYTES = 6_000_000
BUCKET_BYTES = 12_000_000
PIECE_WORDS = 500_000
PRINT_BYTES = 8

PLACE = np.dtype([("order", "<i8"), ("variant", "<u2"), ("start", "<u4")])
RUN = np.dtype([("place", PLACE), ("anchor", "<u8"), ("count", "u1")])
SPAN = np.dtype([("place", PLACE), ("count", "<u4")])

SPAN_SCHEMA = "order long, variant int, start long, stop long"


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` words, each from the hashes of its halves."""
    if size == 1:
        return words
    half = window_hashes(words, size // 2)
    left, right = half[:len(half) - size // 2], half[size // 2:]
    both = mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)
    return both if size % 2 == 0 else mixed(both[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[size - 1:])


def _window_places(pieces: list[tuple], window: int):
    """Anchor, hash and place of every window of some word sequences, in order of place."""
    pieces.sort(key=lambda p: p[:3])
    words = np.concatenate([p[3] for p in pieces])
    if len(words) < window:
        return None
    lengths = [len(p[3]) for p in pieces]
    piece = np.repeat(np.arange(len(pieces)), lengths)
    half = window_hashes(words, window // 2)
    full = window_hashes(words, window)
    inside = np.lib.stride_tricks.sliding_window_view(half, window - window // 2 + 1)
    at = inside.argmin(axis=1) + np.arange(len(full))
    own = np.flatnonzero(piece[:len(full)] == piece[window - 1:])
    place = np.empty(len(own), PLACE)
    heads = np.cumsum([0, *lengths[:-1]])
    for name, values in zip(PLACE.names, zip(*[p[:3] for p in pieces])):
        place[name] = np.array(values)[piece[own]]
    place["start"] += (own - heads[piece[own]]).astype(np.uint32)
    return half[at[own]], at[own], full[own], place


def _packed_blocks(batches: Iterator[pa.RecordBatch], window: int, buckets: int):
    hashes = WordHashes()

    def pieces():
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for order, variant, text in zip(batch.column("order").to_pylist(),
                                            batch.column("variant").to_pylist(), texts):
                words = (text.as_py() or b"").split()
                for at in range(0, len(words) - window + 1, PIECE_WORDS):
                    yield order, variant, at, hashes.of(words[at:at + PIECE_WORDS + window - 1])

    for number, part in enumerate(portions(pieces(), lambda p: 6 * len(p[3]), PORTION_BYTES)):
        found = _window_places(part, window)
        if found is None or not len(found[0]):
            continue
        anchors, at, full, place = found
        _, first, same = np.unique(full, return_index=True, return_inverse=True)
        # Repeated rows have windows at one place; neither is earlier than the other.
        settled = place != place[first[same]]
        new = np.ones(len(place), bool)
        new[1:] = ((settled[1:] != settled[:-1]) | (~settled[1:] & (at[1:] != at[:-1]))
                   | (place["start"][1:] != place["start"][:-1] + 1)
                   | (place["order"][1:] != place["order"][:-1])
                   | (place["variant"][1:] != place["variant"][:-1]))
        heads = np.flatnonzero(new)
        counts = np.diff(np.append(heads, len(place)))
        known = np.empty(int(settled[heads].sum()), SPAN)
        known["place"], known["count"] = place[heads[settled[heads]]], counts[settled[heads]]

        open_ = ~settled[heads]
        runs = np.empty(int(open_.sum()), RUN)
        runs["place"], runs["anchor"] = place[heads[open_]], anchors[heads[open_]]
        runs["count"] = counts[open_]
        bucket = (runs["anchor"] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        runs, bucket, run_heads = runs[order], bucket[order], heads[open_][order]
        stops = np.cumsum(runs["count"].astype(np.int64))
        flat = np.repeat(run_heads - stops + runs["count"], runs["count"]) + np.arange(int(stops[-1]) if len(stops) else 0)
        prints = full[flat].view(np.uint8).reshape(-1, 8)[:, :PRINT_BYTES]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(runs)]]) if len(runs) else [0]
        rows = [(int(bucket[a]), runs[a:b].tobytes(),
                 prints[stops[a] - runs["count"][a]:stops[b - 1]].tobytes(), b"")
                for a, b in zip(cuts[:-1], cuts[1:])]
        rows += [((number + i) % buckets, b"", b"", known[i:i + 4096].tobytes())
                 for i in range(0, len(known), 4096)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
            ["bucket", "runs", "prints", "known"])


def _spans(place: np.ndarray, count: np.ndarray, window: int) -> list[pa.Array]:
    start = place["start"].astype(np.int64)
    return [pa.array(place["order"]), pa.array(place["variant"].astype(np.int32)),
            pa.array(start), pa.array(start + count + window - 1)]


def _repeats_in_bucket(block: pa.Table, window: int) -> pa.Table:
    """Word spans of all windows of a bucket that also start at an earlier place."""
    joined = {c: b"".join(block.column(c).to_pylist()) for c in ("runs", "prints", "known")}
    runs = np.frombuffer(joined["runs"], RUN)
    known = np.frombuffer(joined["known"], SPAN)
    _, anchor, copies = np.unique(runs["anchor"], return_inverse=True, return_counts=True)
    again = np.flatnonzero(copies[anchor] > 1)
    places = runs["place"][again]
    again = again[np.lexsort((places["start"], places["variant"], places["order"]))]
    count = runs["count"].astype(np.int64)
    tail = np.cumsum(count)
    inner = np.arange(int(count[again].sum())) - np.repeat(np.cumsum(count[again]) - count[again], count[again])
    run = np.repeat(again, count[again])
    prints = np.zeros((len(run), 8), np.uint8)
    packed = np.frombuffer(joined["prints"], np.uint8).reshape(-1, PRINT_BYTES)
    prints[:, :PRINT_BYTES] = packed[tail[run] - count[run] + inner]
    place = runs["place"][run]
    place["start"] += inner.astype(np.uint32)
    key = mixed(anchor[run].astype(np.uint64)) ^ prints.view("<u8").ravel()
    _, first, same = np.unique(key, return_index=True, return_inverse=True)
    later = np.flatnonzero(place != place[first[same]])
    new = np.ones(len(later), bool)
    new[1:] = (np.diff(later) != 1) | (run[later[1:]] != run[later[:-1]])
    heads = np.flatnonzero(new)
    found = _spans(place[later[heads]], np.diff(np.append(heads, len(later))), window)
    old = _spans(known["place"], known["count"].astype(np.int64), window)
    return pa.Table.from_arrays([pa.chunked_array([a, b]) for a, b in zip(old, found)],
                                ["order", "variant", "start", "stop"])


def repeated_spans(texts: DataFrame, window: int = 20) -> DataFrame:
    """Word spans ``[start, stop)`` that windows with an earlier equal window cover.

    ``texts`` has ``order`` (long), ``variant`` (int, tells texts of one order
    apart) and ``text``.  A place is earlier by smaller order, then variant, then
    start.  Spans of one text may overlap.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    return (texts.select("order", "variant", "text")
            .mapInArrow(lambda b: _packed_blocks(b, window, buckets),
                        "bucket int, runs binary, prints binary, known binary")
            .groupBy("bucket").applyInArrow(lambda block: _repeats_in_bucket(block, window), SPAN_SCHEMA))


def _cut(text: bytes, spans: list[dict] | None) -> tuple[bytes, int, int]:
    words = text.split()
    if not spans:
        return text, len(words), 0
    gone = np.zeros(len(words) + 1, np.int64)
    np.add.at(gone, [s["start"] for s in spans], 1)
    np.add.at(gone, [s["stop"] for s in spans], -1)
    gone = np.cumsum(gone)[:-1] > 0
    kept, at, keep_from = [], 0, 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    # Find where removed runs begin and end in the text by walking over its words.
    wanted = iter(edges.tolist())
    edge, removing = next(wanted), False
    for number, word in enumerate(words):
        at = text.index(word, at)
        if number == edge:
            if removing:
                keep_from = at
            else:
                kept.append(text[keep_from:at])
            removing, edge = not removing, next(wanted, None)
        at += len(word)
    if not removing:
        kept.append(text[keep_from:])
    return b"".join(kept), len(words), int(gone.sum())


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   window: int = 20) -> DataFrame:
    """Cut every passage of ``window`` or more words that also starts earlier.

    Words are runs of anything but ASCII white space.  A passage is earlier in a
    document with a smaller id, or earlier in the same document; what counts is
    the input, not what is left of it.  Returns all columns of ``docs`` with the
    text cut (white space around kept words stays), and ``n_words`` and
    ``n_removed``, replacing columns of those names.

    Null texts stay null and have no words.  Rows without an id come last.  Rows
    that repeat both id and text are one document: none of them is earlier.
    Texts that share an id are ordered by a hash of the text.
    """
    keyed = (without(docs, "n_words", "n_removed")
             .withColumn("_order", F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)))
             .withColumn("_variant", F.xxhash64(F.col(text)).bitwiseAND(65535).cast("int")))
    spans = (repeated_spans(keyed.select(F.col("_order").alias("order"), F.col("_variant").alias("variant"),
                                         F.col(text).alias("text")), window)
             .groupBy(F.col("order").alias("_at"), F.col("variant").alias("_of"))
             .agg(F.collect_list(F.struct("start", "stop")).alias("_spans")))

    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = [_cut(t.as_py() or b"", s.as_py()) for t, s in zip(texts.cast(pa.binary()), found)]
        left, n_words, n_removed = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(left, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()),
             pa.array(n_removed, pa.int64())], ["text", "n_words", "n_removed"])

    joined = keyed.join(spans, (F.col("_order") == F.col("_at")) & (F.col("_variant") == F.col("_of")), "left")
    done = joined.withColumn("_cut", cut(F.col(text), F.col("_spans")))
    return (done.withColumn(text, F.when(F.col(text).isNotNull(), F.col("_cut.text")))
            .withColumns({"n_words": F.col("_cut.n_words"), "n_removed": F.col("_cut.n_removed")})
            .drop("_order", "_variant", "_at", "_of", "_spans", "_cut"))
