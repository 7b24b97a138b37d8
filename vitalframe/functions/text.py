"""Text clean-up for questions and model replies, and row serialisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: separators (spaces, no-break spaces, line and paragraph
# separators) plus tab, line feed, vertical tab, form feed, carriage return and
# next line.  Spark's own trim() only removes ASCII spaces.
WHITE_SPACE_CLASS = r"[\p{Z}\t\n\x{0B}\f\r\x{85}]"
_EDGE_SPACE = rf"\A{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z"

CODE_FENCE = "```"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(text) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def clean_question(text) -> Column:
    """A question with edge white space removed; inner text is unchanged."""
    return trim_unicode(text)


def question_accepted(cleaned) -> Column:
    """True for a non-empty cleaned question; NULL or blank is rejected."""
    return F.coalesce(F.length(_col(cleaned)) > 0, F.lit(False))


def strip_code_fence(reply) -> Column:
    """SQL text from a model reply.

    The reply is trimmed.  If it contains a triple backtick, only the text
    between the first two fences (or to the end) is kept and a leading
    ``sql`` tag in any case is dropped, then the rest is trimmed again.  A reply
    without fences is only trimmed, so a bare leading ``sql`` word stays.
    """
    r = trim_unicode(reply)
    piece = F.split_part(r, F.lit(CODE_FENCE), F.lit(2))
    untagged = F.when(F.lower(F.substring(piece, 1, 3)) == "sql", F.substring(piece, 4, 1 << 30)
                      ).otherwise(piece)
    return F.when(F.instr(r, CODE_FENCE) > 0, trim_unicode(untagged)).otherwise(r)


def row_json(*cols) -> Column:
    """Serialise columns as one JSON object, keeping NULL fields."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
