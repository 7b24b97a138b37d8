"""Credentials in texts, judged by how many owners share them.

Patterns find candidates.  The corpus then tells what they are: a value found
with many owners is a copied example from documentation, one that stays with its
owner and is no placeholder is a live credential.  Everything runs as DataFrame
expressions.

Kinds of spans, in their order at equal starts:

* ``assign``: a password, secret, token or API key with the value given to it
* ``access``: an access key id (AKIA...)
* ``hex``: 24 or more hexadecimal digits; live only with letters and digits, as
  nothing but its form tells it from a long number
* ``random``: 20 or more letters and digits of mixed case outside the other
  spans, reported only when the corpus shows it to be specific to its owner
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.common import stored

KINDS = ("assign", "access", "hex", "random")

# One group each: the value.  A run of + that turns out too short is dropped
# afterwards, as it still keeps a later match from starting inside it.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
    "random": r"([A-Za-z0-9_-]{20,})",
}
SHORTEST_ASSIGNED = 6
#: Values made up of nothing but such words, and the endings of documented sample keys.
PLACEHOLDER = (r"(?i)^(?:(?:example|sample|change|placeholder|your|my|the|api|access|secret|password|token|key|here|value|me"
               r"|x++|0++|123[0-9]*+)[+/_.=-]*+){1,16}+[0-9]{0,2}$|^[+/_.=-]+$|(?-i:EXAMPLE(?:KEY)?$)")
SPAN = "struct<start:int,kind:int,stop:int,value:int,digest:bigint,plausible:boolean>"


def _matches(text: Column, kind: str) -> Column:
    """Matches of one kind with their places, counted in code points.

    ``split`` gives the stretches between the matches, so adding up lengths
    gives the places.
    """
    pattern = F.lit(PATTERNS[kind])
    parts = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, pattern, F.lit(1)).alias("value"))
    rank = KINDS.index(kind)

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        stop = start + F.length(part["whole"])
        value = part["value"]
        mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
        if kind == "random":
            keep = mixed & value.rlike("[a-z]") & value.rlike("[A-Z]")
        else:
            keep = F.length(value) >= (SHORTEST_ASSIGNED if kind == "assign" else 1)
        plausible = ~value.rlike(PLACEHOLDER)
        if kind == "hex":
            plausible &= mixed
        span = F.struct(start.alias("start"), F.lit(rank).alias("kind"), stop.alias("stop"),
                        (stop - F.length(value)).alias("value"), F.xxhash64(value).alias("digest"),
                        plausible.alias("plausible"))
        return F.struct(F.coalesce(stop, start).alias("at"),
                        F.when(part["whole"].isNotNull() & keep, F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda d: d["spans"])
    return F.when(text.rlike(PATTERNS[kind]), found).otherwise(none)


def candidate_spans(text: Column) -> dict[str, Column]:
    """One column of spans per kind (null texts count as empty)."""
    text = F.coalesce(text, F.lit(""))
    return {f"_{kind}": _matches(text, kind) for kind in KINDS}


def judged_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 owner: str = "source", repository: str = "doc_id", many_owners: int = 5) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``variant`` and ``spans`` with the corpus's verdict.

    A span has ``start``, ``kind`` (place in ``KINDS``), ``stop``, ``value`` (where its
    value starts; it ends the span), ``owners`` and ``repositories`` (how many distinct
    ones hold its value) and ``live``: fewer than ``many_owners`` owners hold it and it is
    no placeholder as a whole.  Values count over
    all rows; a missing owner or repository counts as one of its own.  ``variant``
    is a hash of the text that tells rows with the same id apart.
    """
    found = (docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("variant"),
                         F.col(owner).cast("string").alias("owner"),
                         F.col(repository).cast("string").alias("repository"),
                         *[c.alias(n) for n, c in candidate_spans(F.col(text)).items()]))
    known = F.concat("_assign", "_access", "_hex")
    rest = F.filter("_random", lambda r: ~F.exists(known, lambda k: (k["start"] < r["stop"]) & (r["start"] < k["stop"])))
    found = stored(found.select("doc_id", "variant", "owner", "repository", F.concat(known, rest).alias("spans")),
                   "credential-candidates")
    each = found.where(F.size("spans") > 0).select("doc_id", "variant", "owner", "repository", F.inline("spans"))
    holders = (each.select("digest", "owner", "repository").distinct()
               .groupBy("digest", "owner").agg(F.count("*").alias("repositories"))
               .groupBy("digest").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    holders = stored(holders, "credential-holders")
    live = F.col("plausible") & (F.col("owners") < many_owners)
    judged = (each.drop("owner", "repository").distinct().join(holders, "digest")
              .select("doc_id", "variant", F.struct("start", "kind", "stop", "value", "owners", "repositories",
                                                    live.alias("live")).alias("span"))
              .where((F.col("span.kind") < KINDS.index("random")) | F.col("span.live"))
              .groupBy("doc_id", "variant").agg(F.array_sort(F.collect_list("span")).alias("spans")))
    judged = judged.select(F.col("doc_id").alias("_id"), F.col("variant").alias("_variant"), "spans")
    return (found.select("doc_id", "variant")
            .join(judged, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("variant").eqNullSafe(F.col("_variant")), "left")
            .select("doc_id", "variant", F.coalesce("spans", F.array()).alias("spans")))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def mask_live_credentials(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          owner: str = "source", repository: str = "doc_id", many_owners: int = 5,
                          mask: str = "[credential]") -> DataFrame:
    """Replace the value of each live credential by ``mask``; all rows and columns stay.

    Overlapping values become one mask.  Texts without live credentials, and
    widely copied examples, are left as they are.
    """
    live = (judged_spans(docs, doc_id, text, owner, repository, many_owners)
            .select("doc_id", "variant", F.filter("spans", lambda s: s["live"]).alias("_live"))
            .where(F.size("_live") > 0).dropDuplicates(["doc_id", "variant"])
            .withColumnsRenamed({"doc_id": "_id", "variant": "_variant"}))
    body = F.col(text)

    def cut(done: Column, span: Column) -> Column:
        fresh = span["value"] >= done["at"]
        piece = F.substring(body, done["at"] + 1, span["value"] - done["at"])
        return F.struct(F.greatest(done["at"], span["stop"]).alias("at"),
                        F.when(fresh, F.concat(done["kept"], F.array(piece, F.lit(mask))))
                        .otherwise(done["kept"]).alias("kept"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))
    masked = F.aggregate("_live", start, cut, lambda d: F.concat(
        F.array_join(d["kept"], ""), F.substring(body, d["at"] + 1, F.length(body))))
    return (docs.join(live, F.col(doc_id).eqNullSafe(F.col("_id")) & (F.xxhash64(body) == F.col("_variant")), "left")
            .withColumn(text, F.when(F.col("_live").isNull(), body).otherwise(masked))
            .select(*[f"`{c}`" for c in docs.columns]))
