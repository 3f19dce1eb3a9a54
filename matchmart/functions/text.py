"""Column expressions that repair and normalise names.

Every function maps a Column to a Column and keeps NULL as NULL, so the work stays inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchmart import vocab

# The Unicode space separators (category Zs): space, no-break space, the U+2000 block and others.
_SPACE_SEPARATORS = " \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u202f\u205f\u3000"
# White space as Python's str.strip sees it: the separators plus control and line characters.
_ETL_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\u2028\u2029" + _SPACE_SEPARATORS


def trim_space(c: Column, profile: str = "etl") -> Column:
    """Strip leading and trailing white space; ``etl`` strips all Unicode white space,
    ``mart`` strips space separators only (so tabs stay). A character-set trim, no regex."""
    return F.btrim(c, F.lit(_ETL_SPACE if profile == "etl" else _SPACE_SEPARATORS))


def repair_encoding(c: Column) -> Column:
    """Undo UTF-8 text that was decoded as Latin-1.

    The characters are turned back into Latin-1 bytes and those bytes decoded as UTF-8. A value
    with a character outside Latin-1, or whose bytes are not valid UTF-8, is kept as it is.
    """
    latin1_bytes = F.encode(c, "ISO-8859-1")
    redecoded = F.try_validate_utf8(latin1_bytes.cast("string"))
    return F.when(c.rlike(r"[^\x{00}-\x{FF}]"), c).otherwise(F.coalesce(redecoded, c))


def remove_fragments(c: Column, fragments: Iterable[str] = vocab.MARKUP_FRAGMENTS) -> Column:
    """Delete each markup fragment wherever it occurs, in the given order."""
    for fragment in fragments:
        c = F.replace(c, F.lit(fragment), F.lit(""))
    return c


def remove_parentheticals(c: Column, profile: str = "etl") -> Column:
    """``etl`` deletes every parenthesised part; ``mart`` deletes the first one together with
    the white space before it. Neither trims."""
    if profile == "etl":
        return F.regexp_replace(c, r"(?s)\(.*?\)", "")
    return F.regexp_replace(c, r"(?s)\s*\(.*?\)(.*)", "$1")


def remove_all_dots(c: Column) -> Column:
    return F.replace(c, F.lit("."), F.lit(""))


def remove_trailing_dots(c: Column) -> Column:
    return F.regexp_replace(c, r"\.+$", "")


def fold_to_ascii(c: Column) -> Column:
    """Spell Latin letters in plain ASCII: accents dropped, ``ß`` to ``ss``, ``ø`` to ``o``,
    ``ł`` to ``l``. Other scripts and symbols are left unchanged."""
    for source, target in vocab.FOLD_MULTI:
        c = F.replace(c, F.lit(source), F.lit(target))
    c = F.translate(c, vocab.FOLD_FROM, vocab.FOLD_TO)
    return F.regexp_replace(c, r"[\x{0300}-\x{036F}]", "")


def clean_team_name(c: Column, drop_parentheticals: bool = False) -> Column:
    """Team name cleaning before aliasing: markup removed, (optionally every parenthesised
    part removed), folded to ASCII and trimmed."""
    c = remove_fragments(c)
    if drop_parentheticals:
        c = remove_parentheticals(c, "etl")
    return trim_space(fold_to_ascii(trim_space(c)))


def clean_city_name(c: Column) -> Column:
    """City name cleaning before aliasing: trimmed, folded to ASCII and trimmed again."""
    return trim_space(fold_to_ascii(trim_space(c)))


def edition_host(c: Column) -> Column:
    """Host part of an edition such as ``1930-URUGUAY``: the text after the first dash, with
    underscores as spaces; case kept. Empty when there is no dash."""
    return F.replace(F.regexp_extract(c, r"-((?s:.+))$", 1), F.lit("_"), F.lit(" "))


def edition_year(c: Column) -> Column:
    """Year of an edition: its first four characters as an integer, NULL if they are not one."""
    return F.substring(c, 1, 4).try_cast("int")


def ground_stadium(c: Column, profile: str = "etl") -> Column:
    """Stadium part of a ``Stadium, City`` ground: the first comma field, trimmed."""
    return trim_space(F.get(F.split(c, ","), 0), profile)


def ground_city(c: Column, profile: str = "etl") -> Column:
    """City part of a ground. ``etl``: the second comma field, trimmed, NULL without a comma.
    ``mart``: the text after the last comma, trimmed, empty without a comma."""
    if profile == "etl":
        return trim_space(F.get(F.split(c, ","), 1), profile)
    return trim_space(F.regexp_extract(c, r",([^,]*)$", 1), profile)
