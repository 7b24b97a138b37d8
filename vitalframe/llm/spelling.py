"""Spelling variants: rare words one edit away from a far more frequent one.

Words one edit apart are found with an index of variable-length grams.  A gram
that many words share says little, so it is extended until it is rare or as long as
allowed.  One edit touches only the grams around its place.  For every place, the lists
of all other grams are merged, and the words that are in all of them are compared.
"""

from __future__ import annotations

from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vitalframe.llm.common import LAST_ID, stored

SHORTEST_GRAM, LONGEST_GRAM = 2, 5
#: Marks around a word, so that its first and last letters are in as many grams as others.
BEFORE, AFTER = "^" * (LONGEST_GRAM - 1), "$" * (SHORTEST_GRAM - 1)
#: Words that share a gram before it is extended, and how many such grams a task may hold.
CROWDED = 100
CROWDED_GRAMS = 200_000


def word_counts(docs: DataFrame, text: str = "text", letters: str = "A-Za-zÀ-ÿ",
                min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)``: runs of letters of all texts with at least that length and count.

    A-Z count as a-z.  Null texts have no words.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{letters}]{{{min_length},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
            .groupBy(F.translate("run", ascii_uppercase, ascii_lowercase).alias("word"))
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def crowded_grams(words: DataFrame) -> frozenset[str]:
    """Grams shorter than the longest that occur in more than ``CROWDED`` places.

    There are at most ``CROWDED_GRAMS``, as the threshold rises with all places.
    """
    marked = words.select(F.concat(F.lit(BEFORE), "word", F.lit(AFTER)).alias("word"))
    sizes = range(SHORTEST_GRAM, LONGEST_GRAM)
    total = marked.agg(F.sum(F.length("word") * len(sizes))).first()[0] or 0
    grams = F.flatten(F.array(*[
        F.transform(F.sequence(F.lit(1), F.length("word") - size + 1),
                    lambda at, size=size: F.substring("word", at, F.lit(size))) for size in sizes]))
    counts = marked.select(F.explode(grams).alias("gram")).groupBy("gram").count()
    return frozenset(r.gram for r in counts.where(F.col("count") > max(CROWDED, total // CROWDED_GRAMS)).collect())


def decompose(word: str, crowded: frozenset[str]) -> list[tuple[int, int]]:
    """Start and end of the gram at each place, extended while it is crowded."""
    grams = []
    for start in range(len(word) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < len(word) and end - start < LONGEST_GRAM and word[start:end] in crowded:
            end += 1
        grams.append((start, end))
    return grams


def merged_lists(word: str, crowded: frozenset[str]) -> tuple[set[int], set[int]]:
    """Which lists are left to merge when one letter changes, and when one is inserted.

    What a gram is depends on its own letters alone, so an edit leaves all grams
    that do not cover its place: those before it at their distance from the start, those
    behind it at theirs from the end.  A sum of hashes stands for each such set.  Words
    share it only if they share all its grams, hence either a rare gram, or all
    letters but one.
    """
    word = BEFORE + word + AFTER
    size = len(word)
    before, behind = [0] * (size + 1), [0] * (size + 2)
    for start, end in decompose(word, crowded):
        gram = word[start:end].encode()
        before[end] += xxh3_64_intdigest(gram, start)
        behind[start] += xxh3_64_intdigest(gram, LAST_ID + size - start)
    before = list(accumulate(before))
    behind = list(accumulate(behind[::-1]))[::-1]
    places = range(len(BEFORE), size - len(AFTER))
    return ({(before[at] + behind[at + 1]) & LAST_ID for at in places},
            {(before[at] + behind[at]) & LAST_ID for at in (*places, places.stop)})


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near)``: both directions of all pairs of words exactly one edit apart.

    An edit inserts, deletes or replaces one code point.  ``words`` has a column
    ``word`` of distinct words.
    """
    crowded = words.sparkSession.sparkContext.broadcast(crowded_grams(words))

    @F.arrow_udf("array<struct<lists:bigint,inserted:boolean>>")
    def merged(column: pa.Array) -> pa.Array:
        rows = []
        for word in column.to_pylist():
            changed, inserted = merged_lists(word, crowded.value)
            rows.append([{"lists": h, "inserted": False} for h in changed] + [{"lists": h, "inserted": True} for h in inserted])
        return pa.array(rows, pa.list_(pa.struct([("lists", pa.int64()), ("inserted", pa.bool_())])))

    entries = stored(words.select("word", F.inline(merged("word"))), "grams")
    one, other = entries.alias("one"), entries.alias("other")
    # A letter inserted into the one is a letter of the other.
    fits = ~F.col("other.inserted") & (F.col("one.inserted") | (F.col("one.word") < F.col("other.word")))
    pairs = (one.join(other, F.col("one.lists") == F.col("other.lists"))
             .where(fits & (F.levenshtein("one.word", "other.word", 1) == 1))
             .select(F.col("one.word").alias("word"), F.col("other.word").alias("near")).distinct())
    pairs = stored(pairs, "near-words")
    return pairs.unionAll(pairs.select("near", "word"))


def variant_forms(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for each of the distinct ``words`` ``(word, n)``.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of them
    (the first in code-point order of equally frequent ones) if it occurs at least
    ``ratio`` (2 or more) times as often as the word, else null.  ``root`` is the end of the chain
    of forms, the word itself if it has none.
    """
    words = stored(words.select("word", "n"), "words")
    best = (near_words(words).join(words.withColumnsRenamed({"word": "near", "n": "near_n"}), "near")
            .groupBy("word").agg(F.count("*").alias("n_near"),
                                 F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("top")))
    usual = -F.col("top.order") >= ratio * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("top.form")).alias("form"), F.when(usual, -F.col("top.order")).alias("form_n")), "forms")
    # Counts grow along a chain, so it ends, and each round doubles the steps taken.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(roots.join(onward, "root", "left")
                        .select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        roots = longer.drop("further")
        if longer.where("further IS NOT NULL").isEmpty():
            break
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
