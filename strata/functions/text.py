"""Column expressions for the shared tokenizer.

A line is split on runs of space, tab, CR, LF and form feed; each piece is
lower-cased and stripped of leading and trailing characters other than a-z; empty
results are dropped.  Inner characters survive (``cat's``, ``elías``), accented
letters at an edge do not (``café`` gives ``caf``).  All of it stays inside the JVM
as higher-order array functions, so it runs in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, LF, CR, form feed.
WHITESPACE_RUN = r"[ \t\n\r\f]+"
# Non-letters at either end of a lower-cased token.
EDGE_NON_LETTERS = r"^[^a-z]+|[^a-z]+$"
# A token made only of the letters a-z.
LETTERS_ONLY = r"^[a-z]+$"


def text_or_empty(line: Column) -> Column:
    """A null line reads as an empty line."""
    return F.coalesce(line, F.lit(""))


def raw_pieces(line: Column) -> Column:
    """The pieces of a line split on runs of white space, empty pieces included."""
    return F.split(text_or_empty(line), WHITESPACE_RUN)


def trim_term(piece: Column) -> Column:
    """Lower-case a piece and strip non a-z characters at both ends."""
    return F.regexp_replace(F.lower(piece), EDGE_NON_LETTERS, "")


def term_array(line: Column) -> Column:
    """The kept tokens of a line, in line order (the 'trim' rule)."""
    trimmed = F.transform(raw_pieces(line), trim_term)
    return F.filter(trimmed, lambda t: t != F.lit(""))


def term_counts(terms: str) -> Column:
    """The distinct terms of the sorted array column ``terms`` with their counts: ``array<struct<term, tf>>``.

    Null for an empty array.  A term's count is the distance to the start of the next one.
    """
    places = F.when(F.size(terms) > 0, F.sequence(F.lit(0), F.size(terms) - 1))
    starts = F.filter(places, lambda i: (i == 0) | (F.get(terms, i) != F.get(terms, i - 1)))
    ends = F.concat(F.slice(starts, 2, F.size(terms)), F.array(F.size(terms)))
    return F.zip_with(starts, ends, lambda a, b: F.struct(F.get(terms, a).alias("term"), (b - a).cast("long").alias("tf")))


def is_letters_only(term: Column) -> Column:
    """True for tokens made only of a-z (the 'alpha' rule)."""
    return term.rlike(LETTERS_ONLY)


def capped_pieces(line: Column) -> Column:
    """Trimmed non-empty raw pieces in order; empty trims stay as '' to keep numbering."""
    pieces = F.filter(raw_pieces(line), lambda p: p != F.lit(""))
    return F.transform(pieces, trim_term)


def capped_head(trimmed: Column, cap: int = 100) -> Column:
    """Distinct terms at raw numbers 1 .. cap-1, in order of first appearance."""
    return F.array_distinct(F.filter(F.slice(trimmed, 1, cap - 1), lambda t: t != F.lit("")))


def capped_terms(trimmed: Column, head: Column, cap: int = 100) -> Column:
    """The kept terms of a line under the early-term cap.

    Non-empty raw pieces are numbered from 1.  Terms new to the line are accepted
    in order; after accepting a term at raw number ``cap`` or later the walk stops.
    So the kept terms are the distinct terms at raw numbers 1 .. cap-1 (``head``)
    plus the first term at ``cap`` or later that is not among them.  ``array_except``
    keeps first-appearance order, so its first element is that term.
    """
    rest = F.slice(trimmed, cap, F.greatest(F.size(trimmed) - cap + 1, F.lit(0)))
    first_new = F.slice(F.array_except(rest, F.concat(head, F.array(F.lit("")))), 1, 1)
    return F.concat(head, first_new)
