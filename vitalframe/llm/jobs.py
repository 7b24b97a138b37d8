"""Jobs over the corpus tables, each a function of (spark, data_dir).

Texts reach the reports as digests: hashes of the words, ids or spans that the
operators return.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.llm import (credentials, licences, nearest, packing, pieces, quality, simhash, sketches, structure,
                            substrings, webpages)
from vitalframe.sources.tables import read_table

PACKING_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SHINGLE_WORDS = 4
SIMHASH_BITS = 4
REPEAT_WORDS = 20
GOOD_FROM = 0.3
COMMON_NOTICES = ("cc by", "general public license", "all rights reserved")
BLANKS = "[\\x20\\x09-\\x0D]+"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def kept_for_learning(doc_id: str = "doc_id") -> Column:
    """False for the fifth of the documents that is held out to judge the model."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 != 0


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document without passages of 20 words that occur earlier."""
    found = substrings.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                      window=REPEAT_WORDS)
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " "), F.lit(" "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's token ids in training sequences of 2048."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file(PACKING_VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it is in."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"),
                                    shingle_words=SHINGLE_WORDS, max_bits=SIMHASH_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    return quality.learn(docs, labels, kept_for_learning())


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each document to be good text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.with_score(docs, model).select(
        "doc_id", F.coalesce(~kept_for_learning(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def find_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential spans of each document, judged by how many sources share them."""
    found = credentials.judged_spans(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < credentials.KINDS.index("random"))

    def count(kind: str) -> Column:
        rank = credentials.KINDS.index(kind)
        return F.size(F.filter("spans", lambda s: s["kind"] == rank)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(credentials.span_text(base).cast("binary"), 256).alias("base_sha256"),
        credentials.span_text(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are.

    The edited copy ends in the beginning of the next document, for a third of
    its length.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = sketches.with_next_row(sketches.with_fingerprint(docs), "doc_id", ["text", "fingerprint"])
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    rows = sketches.with_fingerprint(rows.withColumn("edited", edited), "edited", "edited_fingerprint")
    return rows.select("doc_id", n.cast("long").alias("n_chars"),
                       F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       "fingerprint", "edited_fingerprint",
                       sketches.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                       sketches.likeness("fingerprint", "next_fingerprint").alias("near_next"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return (webpages.extract_text(read_table(spark, data_dir, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors most like every fiftieth one, by inner product of whole numbers."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = (read_table(spark, data_dir, "embeddings").where(finite)
               .select("vec_id", whole.alias("embedding")))
    return (nearest.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)
            .withColumn("score", F.col("score").cast("long")))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its very text."""
    model = tokenizer_file(PIECE_MODEL)
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = pieces.decode(pieces.encode(docs, model), model)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids",
                       (F.col("decoded") == F.col("text")).alias("restored"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, with the places of three common notices."""
    found = (licences.with_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"))
             .select("doc_id", "licensing.*"))
    common = F.filter("notices", lambda n: n["phrase"].isin(*COMMON_NOTICES))
    return found.select(
        "doc_id", "n_words", F.size(common).cast("long").alias("n_base"),
        F.array_min(common["word"]).alias("first_word"), F.array_max(common["word"]).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(common["licence"])), ",").alias("base_labels"),
        F.array_join("licences", ",").alias("labels"), F.col("freedom").alias("score"), "expressions")


def repaired_conversations(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """Report on the repair of each conversation, also of those that have no turns.

    ``conversations`` lists them by ``conversation``.
    """
    report, repaired = structure.repair(turns)
    lines = structure.digests(repaired, F.concat_ws(":", "role", "text"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (conversations.join(report, "conversation", "left").join(lines, "conversation", "left")
            .select(F.col("conversation").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                    F.coalesce("edits", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
