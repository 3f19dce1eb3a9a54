"""Column expressions for scores, outcomes, rounds and dates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchmart import vocab
from matchmart.functions.text import trim_space


def int_from_text(c: Column) -> Column:
    """Goals written as text: ``2``, also ``2.0``; empty or unreadable text gives NULL."""
    digits = F.regexp_extract(c, r"^\s*([+-]?[0-9]+)(?:\.0*)?\s*$", 1)
    return digits.try_cast("int")


def score_parts(c: Column, profile: str = "etl") -> tuple[Column, Column]:
    """Home and away goals of a score text such as ``4-1 (3-0)``.

    ``etl`` reads a score only at the start of the text; ``mart`` takes the first
    digits-dash-digits anywhere. Without one, or when a number is too
    large for an integer, both are NULL.
    """
    anchor = "^" if profile == "etl" else ""
    pattern = anchor + r"([0-9]+)-([0-9]+)"
    home = F.regexp_extract(c, pattern, 1).try_cast("int")
    away = F.regexp_extract(c, pattern, 2).try_cast("int")
    both = home.isNotNull() & away.isNotNull()
    return F.when(both, home), F.when(both, away)


def winner(home_goals: Column, away_goals: Column, home: Column, away: Column, draw: str = "draw") -> Column:
    """Name of the side that scored more, otherwise ``draw`` (also when a score is NULL)."""
    return F.when(home_goals > away_goals, home).when(home_goals < away_goals, away).otherwise(F.lit(draw))


def outcome(home_goals: Column, away_goals: Column) -> Column:
    """``home``, ``away`` or ``draw``; a NULL score gives ``draw``."""
    return winner(home_goals, away_goals, F.lit("home"), F.lit("away"))


def normalize_round(c: Column, codes: Mapping[str, str] = vocab.ROUND_CODES) -> Column:
    """Snake_case round of the etl profile: trimmed; ``Group X`` and listed codes mapped;
    other values pass trimmed."""
    trimmed = trim_space(c)
    lookup = F.create_map(*[F.lit(x) for pair in codes.items() for x in pair])
    return (
        F.when(trimmed.isNull(), trimmed)
        .when(trimmed.startswith("Group "), F.lit("group_stage"))
        .otherwise(F.coalesce(F.try_element_at(lookup, trimmed), trimmed))
    )


def label_round(c: Column, labels: Mapping[str, str] = vocab.ROUND_LABELS) -> Column:
    """Display label of a historical round code (mart profile); others pass unchanged."""
    lookup = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair])
    return F.when(c.isNull(), c).otherwise(F.coalesce(F.try_element_at(lookup, c), c))


def timestamp_from_text(c: Column) -> Column:
    """A date or date-time text as a timestamp without zone; midnight for a date; NULL if the
    text is unreadable. A space or ``T`` may separate the time."""
    return c.try_cast("timestamp_ntz")


def january_first(year: Column) -> Column:
    """1 January of a year, midnight, without zone."""
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-01-01")).try_cast("timestamp_ntz")


def date_with_fallback(date_text: Column, edition: Column) -> Column:
    """Parse each date on its own; if NULL or unreadable, use 1 January of the year formed by
    the first four characters of the edition; NULL if that fails too."""
    fallback = F.concat(F.substring(edition, 1, 4), F.lit("-01-01")).try_cast("timestamp_ntz")
    return F.coalesce(timestamp_from_text(date_text), fallback)


def kickoff(c: Column, profile: str = "etl") -> Column:
    """Read kick-off text such as ``12 Jun 2014 - 17:00``.

    ``etl`` first turns no-break spaces into spaces and trims, and returns a timestamp without
    zone. ``mart`` trims space separators and returns the date only. Unreadable text is NULL.
    """
    if profile == "etl":
        text = trim_space(F.replace(c, F.lit("\u00a0"), F.lit(" ")), "etl")
    else:
        text = trim_space(c, "mart")
    pattern = r"^([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4}) - ([0-9]{1,2}):([0-9]{2})$"
    months = F.create_map(*[x for i, m in enumerate(vocab.MONTH_ABBREVIATIONS) for x in (F.lit(m.lower()), F.lit(i + 1))])
    month = F.try_element_at(months, F.lower(F.regexp_extract(text, pattern, 2)))
    iso = F.concat(
        F.regexp_extract(text, pattern, 3),
        F.lit("-"),
        F.lpad(month.cast("string"), 2, "0"),
        F.lit("-"),
        F.lpad(F.regexp_extract(text, pattern, 1), 2, "0"),
        F.lit(" "),
        F.lpad(F.regexp_extract(text, pattern, 4), 2, "0"),
        F.lit(":"),
        F.regexp_extract(text, pattern, 5),
    )
    parsed = F.when(text.rlike(pattern), iso).try_cast("timestamp_ntz")
    return parsed if profile == "etl" else parsed.cast("date")


def utc_from_offset_text(c: Column) -> Column:
    """Local time with a UTC offset (``2018-06-14T18:00:00+03:00``) as UTC wall-clock time
    without zone. Text without an offset is taken as UTC; unreadable text gives NULL."""
    pattern = r"^(.*?)(Z|[+-][0-9]{2}:?[0-9]{2})?$"
    text = F.trim(c)
    local = F.regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")
    offset = F.replace(F.regexp_extract(text, pattern, 2), F.lit(":"), F.lit(""))
    sign = F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    hours = F.when(F.length(offset) == 5, F.substring(offset, 2, 2).cast("int")).otherwise(F.lit(0))
    minutes = F.when(F.length(offset) == 5, F.substring(offset, 4, 2).cast("int")).otherwise(F.lit(0))
    shift = F.make_dt_interval(F.lit(0), sign * hours, sign * minutes, F.lit(0))
    return local - shift


def local_date_from_offset_text(c: Column) -> Column:
    """The calendar date written in a date text, before any time or offset."""
    return F.substring(F.trim(c), 1, 10).try_cast("date")


def combine_date_time(date_text: Column, time_text: Column) -> Column:
    """Date and ``HH:mm`` texts joined into a timestamp without zone change; NULL if either is
    missing or unreadable."""
    return F.concat(date_text, F.lit(" "), time_text).try_cast("timestamp_ntz")


def ratio_half_up(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` for integers and a positive denominator, rounded to ``scale`` places with
    halves away from zero, computed exactly in integer arithmetic; NULL when the denominator is
    0 or NULL. Returned as a double."""
    factor = 10**scale
    num = F.abs(numerator.cast("bigint")) * F.lit(2 * factor) + denominator.cast("bigint")
    den = denominator.cast("bigint") * 2
    steps = F.round((num - F.pmod(num, den)) / den)
    return F.when(den > 0, F.when(numerator < 0, -steps).otherwise(steps) / F.lit(float(factor)))


def round_scaled_half_even(x: Column, scale: int) -> Column:
    """Round a double the way array libraries do: scale by ``10**scale``, round halves to even,
    scale back."""
    factor = float(10**scale)
    return F.rint(x * F.lit(factor)) / F.lit(factor)
