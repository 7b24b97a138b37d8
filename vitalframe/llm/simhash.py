"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint has 64 bits.  Two fingerprints that differ in at most ``d`` bits
differ in at most ``d // 3`` bits of one of three 21-bit blocks.  In each block
the anchors are the words of a covering code: the Hamming code over 15 bits
(every value is at most one bit from a code word) joined to six free bits.  A
fingerprint lives at its nearest anchor and also visits every anchor where a
value within the block's threshold lives; these lie within covering radius plus
threshold.  So each close pair meets at an anchor, and only fingerprints that
share an anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.llm.common import stored
from vitalframe.llm.components import smallest_reachable

BLOCKS = 3
BLOCK_BITS = 21
CODE_BITS = 15
HOMES_PER_TASK = 4096
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """SimHash of the word shingles of a UTF-8 text, with A-Z in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    if len(words) < shingle_words:
        hashes = [digest(line, seed)]
    else:
        hashes = [digest(line[s:e - 1], seed) for s, e in zip(starts, ends[shingle_words - 1:])]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = np.array(hashes[at:at + 65536], np.uint64).astype(">u8").view(np.uint8)
        votes += np.unpackbits(part.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 4,
                     name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint as a long (null texts count as empty: fingerprint 0)."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t or b"", shingle_words)
                         for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return docs.withColumn(name, simhash(F.col(text)))


def _nearest_code_words() -> np.ndarray:
    """Nearest Hamming code word of every 15-bit value.

    The exclusive or of the numbers (from 1) of the set bits is 0 for a code
    word and otherwise names the bit to flip.
    """
    values = np.arange(1 << CODE_BITS)
    syndrome = np.zeros_like(values)
    for bit in range(CODE_BITS):
        syndrome ^= np.where(values >> bit & 1, bit + 1, 0)
    return np.where(syndrome > 0, values ^ (1 << np.maximum(syndrome - 1, 0)), values)


def _postings(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """One row for every anchor that a fingerprint lives at or visits."""
    nearest = _nearest_code_words()
    code = (1 << CODE_BITS) - 1
    flips = np.array([sum(1 << b for b in bits) for n in range(max_bits // BLOCKS + 1)
                      for bits in combinations(range(BLOCK_BITS), n)])
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy(zero_copy_only=False)
        documents = batch.column("document").to_numpy(zero_copy_only=False)
        for at in range(0, len(prints), 20_000):
            part = prints[at:at + 20_000]
            for block in range(BLOCKS):
                value = part >> (block * BLOCK_BITS) & ((1 << BLOCK_BITS) - 1)
                near = value[:, None] ^ flips
                anchors = near & ~code | nearest[near & code]
                home = anchors[:, :1].copy()
                anchors.sort(axis=1)
                new = np.ones(anchors.shape, bool)
                new[:, 1:] = anchors[:, 1:] != anchors[:, :-1]
                row, col = np.nonzero(new)
                found = anchors[row, col]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found | block << BLOCK_BITS, pa.int32()),
                     pa.array(found != home[row, 0]), pa.array(part[row]),
                     pa.array(documents[at + row])],
                    ["anchor", "visits", "fingerprint", "document"])


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes: each node with the smallest one it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for end in (left, right, root[left], root[right]):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, root):
            keep = root != np.arange(len(nodes))
            return nodes[keep], nodes[root[keep]]
        root = new


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each anchor with those that live there.

    Rows arrive sorted by anchor, residents before visitors.  Residents of an
    anchor that continues in the next batch are carried over; there are at most
    a few thousand, as crowded anchors were dealt out in parts.
    """
    names = ["anchor", "part", "visits", "fingerprint", "document"]
    carried = None
    for batch in batches:
        new = [batch.column(n).to_numpy(zero_copy_only=False) for n in names]
        old = 0 if carried is None else len(carried[0])
        anchor, part, visits, prints, documents = (
            new if carried is None else [np.concatenate(x) for x in zip(carried, new)])
        if not len(anchor):
            continue
        change = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(part) != 0)) + 1
        starts = np.concatenate([[0], change])
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(anchor))))
        homes = np.add.reduceat((~visits).astype(np.int64), starts)
        rows = np.arange(old, len(anchor))
        # A resident is compared with those before it, a visitor with all.
        width = np.where(visits, homes[group], np.arange(len(anchor)) - starts[group])[rows]
        total = np.cumsum(width)
        at = 0
        while at < len(rows):
            base = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, base + PAIRS_AT_ONCE)))
            one = np.repeat(rows[at:to], width[at:to])
            first = np.repeat(total[at:to] - width[at:to] - base, width[at:to])
            other = starts[group[one]] + np.arange(len(one)) - first
            close = np.bitwise_count((prints[one] ^ prints[other]).view(np.uint64)) <= max_bits
            if close.any():
                a, b = _forest(documents[one[close]], documents[other[close]])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            at = to
        last = np.flatnonzero(~visits[starts[-1]:]) + starts[-1]
        carried = [x[last] for x in (anchor, part, visits, prints, documents)]


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """``(a, b)`` links that join all documents whose fingerprints are close.

    ``prints`` has distinct longs ``fingerprint`` and their ``document``.  The
    links are not all close pairs but join the same documents, so a large group
    of near copies yields about one link per member and task, not all pairs.
    An anchor where more than ``HOMES_PER_TASK`` fingerprints live is dealt to
    several tasks: residents are divided, visitors go to each part.
    """
    postings = prints.select("fingerprint", "document").mapInArrow(
        lambda batches: _postings(batches, max_bits),
        "anchor int, visits boolean, fingerprint long, document long")
    crowded = stored(postings.groupBy("anchor").agg(F.count("*").alias("n"))
                     .where(F.col("n") > HOMES_PER_TASK)
                     .select("anchor", F.ceil(F.col("n") / HOMES_PER_TASK).cast("int").alias("parts")),
                     "crowded-anchors")
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    # Residents of one part must also meet those of the others: they visit them.
    dealt = (postings.join(crowded, "anchor", "left")
             .select("anchor", "visits", "fingerprint", "document", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
             .select("anchor", "part", (F.col("visits") | (F.col("part") != F.col("own"))).alias("visits"),
                     "fingerprint", "document"))
    return (dealt.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "visits")
            .mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the document's own
    included.  Texts without words (null, empty, blank) have fingerprint 0 and
    are linked like any other.  A row without an id joins nothing; it gets the
    component of documents with its very fingerprint, else null.  Repeated rows
    give repeated results.
    """
    marked = stored(with_fingerprint(docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                                                 F.col(text).alias("text")), "text", shingle_words)
                    .select("doc_id", "fingerprint"), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("document"))
                    .where("document IS NOT NULL"), "distinct-fingerprints")
    roots = smallest_reachable(fingerprint_links(prints, max_bits))
    components = stored(prints.join(roots, F.col("document") == F.col("node"), "left")
                        .select("fingerprint", F.coalesce("root", "document").alias("component_id")),
                        "components")
    return (marked.join(components, "fingerprint", "left")
            .select("doc_id", "fingerprint", "component_id"))


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, with all columns.

    Rows that share an id but not the text are documents of their own; of rows
    that share both one stays.  Rows without an id stay, once per text.
    """
    variant = F.xxhash64(F.col(text))
    marked = with_fingerprint(docs.where(F.col(doc_id).isNotNull())
                              .select(F.col(doc_id).cast("long").alias("doc_id"), variant.alias("variant"),
                                      F.col(text).alias("text")), "text", shingle_words)
    # Groups join fingerprints, as an id may stand for several texts.
    prints = stored(marked.groupBy("fingerprint").agg(F.min(F.struct("doc_id", "variant")).alias("first"))
                    .withColumn("document", F.col("fingerprint")), "distinct-fingerprints")
    roots = smallest_reachable(fingerprint_links(prints, max_bits))
    kept = (prints.join(roots, F.col("document") == F.col("node"), "left")
            .groupBy(F.coalesce("root", "document").alias("group")).agg(F.min("first").alias("first"))
            .select(F.col("first.doc_id").alias("_kept"), F.col("first.variant").alias("_variant")))
    one = Window.partitionBy("_kept", "_variant").orderBy(F.lit(0))
    named = (docs.join(kept, (F.col(doc_id) == F.col("_kept")) & (variant == F.col("_variant")))
             .withColumn("_row", F.row_number().over(one)).where("_row = 1").select(*docs.columns))
    return named.unionByName(docs.where(F.col(doc_id).isNull()).dropDuplicates([text]))
