"""Column builders that parse the text cells of published result tables.

Every function takes and returns ``Column`` objects, so parsing stays inside
Spark's generated code: no Python runs per row.  Parsers that can fail return
a struct with an ``ok`` flag instead of raising, because ANSI mode turns a bad
cast into a job failure and one malformed cell must not stop a whole run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters that Unicode counts as white space.
_SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"
# An optional sign followed by ASCII digits, white space around it ignored: what int() accepts.
_INTEGER = rf"^[{_SPACES}]*([+-]?[0-9]+)[{_SPACES}]*\z"

# Country codes that are spelled two ways in the results; the left spelling
# becomes the right one.
COUNTRY_RENAMES = {"SK": "SVK", "PL": "POL", "D": "GER", "A": "AUT", "H": "HUN"}
# Countries too rare to model on their own; after renaming they become 'Other'.
RARE_COUNTRIES = ["UKR", "LTU", "SLO", "XXX", "RUS", "FRA", "I", "ROM", "CRO", "RO", "CR", "CK"]
# The class ladder, lowest first: E, D, C, B, A.
CLASS_LADDER = ["E", "D", "C", "B", "A"]


def strip(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.btrim(c, F.lit(_SPACES))


def to_integer(c: Column) -> Column:
    """Parse an optionally signed decimal integer; null when it is not one.

    White space around it, Unicode spaces included, does not matter.  Values
    outside the bigint range are null as well, because ``try_cast`` refuses
    them, as it does the empty text of a failed match.
    """
    return F.regexp_extract(c, _INTEGER, 1).try_cast("bigint")


def _extract(c: Column, pattern: str) -> Column:
    """The first group of ``pattern``; null without a match, which only an empty group leaves to find out."""
    found = F.regexp_extract(c, pattern, 1)
    return F.when((found != "") | c.rlike(pattern), found)


def parse_club_country(club_raw: Column) -> Column:
    """Split ``'Name (CTRY)'`` into ``struct(club, country)``.

    country is the text between the first '(' and the last ')' after it, club
    the text before the last ' ('.  Both patterns are greedy on purpose:
    ``'TK (Brno) Sever (CZE)'`` gives ``'TK (Brno) Sever'`` and
    ``'Brno) Sever (CZE'``.  Missing parts are null; nothing is trimmed.
    """
    country_p = r"(?s)^[^(]*\((.*)\)"
    club_p = r"(?s)^(.*) \("
    return F.struct(
        _extract(club_raw, club_p).alias("club"),
        _extract(club_raw, country_p).alias("country"),
    )


def parse_gained(gained_raw: Column) -> Column:
    """Read ``'24(F)'`` as 24 points with a credited final, ``'24'`` as 24 without.

    Returns ``struct(obtained_points bigint, obtained_final int, ok boolean)``;
    when the rest after removing every literal '(F)' is not an integer, ``ok``
    is false and both figures are null.
    """
    points = to_integer(F.replace(gained_raw, F.lit("(F)"), F.lit("")))
    ok = points.isNotNull()
    return F.struct(
        points.alias("obtained_points"),
        F.when(ok, gained_raw.contains("F").cast("int")).alias("obtained_final"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def parse_totals(total_raw: Column) -> Column:
    """Read running totals ``'120(F3)'`` as 120 points and 3 finals.

    Returns ``struct(points_after bigint, finals_after bigint, ok boolean)``.
    A cell without a ``(F<digits>)`` group, or whose remainder is not an
    integer, is not ok.
    """
    group = r"\(F([0-9]+)\)"
    finals = F.regexp_extract(total_raw, group, 1).try_cast("bigint")
    points = to_integer(F.regexp_replace(total_raw, group, ""))
    ok = finals.isNotNull() & points.isNotNull()
    return F.struct(
        F.when(ok, points).alias("points_after"),
        F.when(ok, finals).alias("finals_after"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def is_rank_cell(rank_raw: Column) -> Column:
    """True for a place (only Unicode numerals) or a shared place (contains '-').

    Round separators such as 'Finále', blanks and nulls are false, never null.
    """
    return F.coalesce(rank_raw.contains("-") | rank_raw.rlike(r"^\p{N}+\z"), F.lit(False))


def parse_rank(rank_raw: Column) -> Column:
    """Read a place ``'7'`` as 7 and a shared place ``'5 - 6'`` as 5.

    Returns ``struct(rank bigint, ok boolean)``.  Only ' - ' with spaces splits
    a shared place, so ``'5-6'`` is not ok.
    """
    rank = to_integer(F.substring_index(rank_raw, " - ", 1))
    return F.struct(rank.alias("rank"), F.coalesce(rank.isNotNull(), F.lit(False)).alias("ok"))


def split_category(category: Column) -> Column:
    """Split ``'Dospělí-D-LAT'`` into ``struct(age_group, skill_class, discipline)``.

    Only a category with exactly three '-'-separated parts is split; any
    other gives three nulls.
    """
    parts = F.split(category, "-", -1)
    three = F.size(parts) == 3
    return F.struct(
        F.when(three, parts.getItem(0)).alias("age_group"),
        F.when(three, parts.getItem(1)).alias("skill_class"),
        F.when(three, parts.getItem(2)).alias("discipline"),
    )


def split_event(event: Column) -> Column:
    """Split ``'<date> - <title>'`` at the first ' - ' into ``struct(date_text, title)``.

    Later separators stay in the title; without a separator the title is null.
    """
    parts = F.split(event, " - ", 2)
    return F.struct(
        parts.getItem(0).alias("date_text"),
        F.when(F.size(parts) == 2, parts.getItem(1)).alias("title"),
    )


def parse_event_date(date_text: Column) -> Column:
    """Parse day.month.year text with one or two digit day and month.

    Impossible dates and anything else (``'??.5.2010'``) give null.
    """
    shape = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"
    return F.when(date_text.rlike(shape), F.try_to_date(date_text, "d.M.yyyy"))


def previous_level(skill_class: Column) -> Column:
    """The class directly below on the E to A ladder; null for E and unknown text."""
    pairs = []
    for lower, upper in zip(CLASS_LADDER, CLASS_LADDER[1:]):
        pairs += [F.lit(upper), F.lit(lower)]
    return F.try_element_at(F.create_map(*pairs), skill_class)


def recode_country(country: Column) -> Column:
    """Unify two-way spellings, then fold rare countries into 'Other'."""
    renamed = country
    for old, new in COUNTRY_RENAMES.items():
        renamed = F.when(country == old, F.lit(new)).otherwise(renamed)
    return F.when(renamed.isin(RARE_COUNTRIES), F.lit("Other")).otherwise(renamed)
