"""Column-level functions: text repair, scores, rounds and dates."""

from matchmart.functions.text import (
    clean_city_name,
    clean_team_name,
    edition_host,
    edition_year,
    fold_to_ascii,
    ground_city,
    ground_stadium,
    remove_all_dots,
    remove_fragments,
    remove_parentheticals,
    remove_trailing_dots,
    repair_encoding,
    trim_space,
)
from matchmart.functions.values import (
    combine_date_time,
    date_with_fallback,
    int_from_text,
    january_first,
    kickoff,
    label_round,
    local_date_from_offset_text,
    normalize_round,
    outcome,
    score_parts,
    timestamp_from_text,
    utc_from_offset_text,
    winner,
)

__all__ = [
    "clean_city_name",
    "clean_team_name",
    "combine_date_time",
    "date_with_fallback",
    "edition_host",
    "edition_year",
    "fold_to_ascii",
    "ground_city",
    "ground_stadium",
    "int_from_text",
    "january_first",
    "kickoff",
    "label_round",
    "local_date_from_offset_text",
    "normalize_round",
    "outcome",
    "remove_all_dots",
    "remove_fragments",
    "remove_parentheticals",
    "remove_trailing_dots",
    "repair_encoding",
    "score_parts",
    "timestamp_from_text",
    "trim_space",
    "utc_from_offset_text",
    "winner",
]
