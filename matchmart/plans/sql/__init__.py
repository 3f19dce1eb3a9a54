"""Reference SQL of the queries, for DuckDB over the raw tables registered as views.

Each ``.sql`` file holds one SELECT named for what it computes; shared steps (the etl rows,
the star tables, the views) are files too, and ``query_sql`` prefixes a query with the steps
it depends on as common table expressions. The test suite runs these texts with DuckDB and
compares their results with the Spark jobs of the same name.

Queries of the mart star start from staged rows: the tables ``mart_staged_matches`` and
``mart_dims_input``, which the tests provide.
"""

from __future__ import annotations

from importlib import resources

# Steps each file reads besides the raw tables, in dependency order.
DEPENDS: dict[str, tuple[str, ...]] = {
    "etl_rows": (),
    "read_merged_matches": (),
    "etl_team_dim": ("etl_rows",),
    "etl_city_dim": ("etl_rows",),
    "etl_edition_dim": ("etl_rows",),
    "etl_stadium_dim": ("etl_rows", "etl_city_dim"),
    "etl_match_fact": ("etl_rows", "etl_team_dim", "etl_city_dim", "etl_stadium_dim", "etl_edition_dim"),
    "etl_match_final": ("etl_match_fact",),
    "matches_per_edition": ("etl_match_final",),
    "goals_per_edition": ("etl_match_final",),
    "avg_goals_per_edition": ("etl_match_final",),
    "result_distribution": ("etl_match_final",),
    "result_distribution_bucketed": ("etl_match_final",),
    "top_winners": ("etl_match_final",),
    "matches_per_city": ("etl_match_final",),
    "matches_per_stadium": ("etl_match_fact",),
    "frequent_scores": ("etl_match_final",),
    "highest_scoring_matches": ("etl_match_final",),
    "matches_per_round": ("etl_match_final",),
    "city_by_edition": ("etl_match_final",),
    "overall_avg_goals": ("etl_match_final",),
    "check_outcomes": ("etl_match_final",),
    "check_self_matches": ("etl_match_fact",),
    "check_range": ("etl_match_fact",),
    "check_unique": ("etl_team_dim",),
    "stadium_city_assignment": ("etl_stadium_dim",),
    "mart_dim_team": ("mart_dims_input",),
    "mart_dim_city": ("mart_dims_input",),
    "mart_stadium_pairs": ("mart_dim_city",),
    "mart_dim_stadium": ("mart_stadium_pairs",),
    "mart_dim_edition": (),
    "mart_keyed": ("mart_staged_matches", "mart_dim_team", "mart_stadium_pairs", "mart_dim_edition"),
    "mart_fct_match": ("mart_keyed",),
    "mart_match_wide": ("mart_fct_match", "mart_dim_stadium"),
    "home_wins": ("mart_match_wide",),
    "goals_per_match_trend": ("mart_match_wide",),
    "mean_of_edition_averages": ("mart_match_wide",),
    "team_match_records": ("mart_match_wide",),
    "top_scoring_teams": ("team_match_records",),
    "team_records": ("team_match_records",),
    "prolific_editions": ("mart_match_wide",),
    "goals_per_group": ("mart_match_wide",),
    "goal_difference": ("mart_match_wide",),
    "mart_view_summary": ("mart_match_wide",),
    "check_not_null": ("mart_fct_match",),
    "check_accepted_values": ("mart_fct_match",),
    "check_references": ("mart_fct_match", "mart_dim_stadium"),
    "unused_members": ("mart_fct_match", "mart_dim_stadium"),
    "check_group_size": ("mart_fct_match",),
    "check_expected_members": ("mart_dim_edition",),
    "profile_divergence": ("etl_match_final", "mart_fct_match"),
    "team_name_domain": (),
    "duplicate_row_count": (),
    "profile_columns": (),
    "encoding_issues": (),
    "flatten_bracket_to_seed": (),
    "flatten_fixture_to_seed": (),
    "group_standings": ("mart_match_wide",),
    "clean_fixture_docs": (),
    "clean_bracket_docs": (),
    "edition_finals": ("mart_match_wide",),
    "clean_detailed_feed": (),
    "harmonize_merged_matches": ("read_merged_matches",),
}

# Steps that are building blocks rather than queries of their own.
_STEPS_ONLY = {"etl_rows", "mart_stadium_pairs", "mart_keyed"}
# Tables of staged rows that queries of the mart star read besides the raw ones.
STAGED = {"mart_staged_matches", "mart_dims_input"}


def load(name: str) -> str:
    """The text of one SQL file, without its trailing newline."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()


def _closure(name: str) -> list[str]:
    ordered: list[str] = []

    def visit(n: str) -> None:
        for dep in DEPENDS.get(n, ()):
            visit(dep)
        if n not in ordered:
            ordered.append(n)

    visit(name)
    return ordered[:-1]


def reads_staged(name: str) -> bool:
    """Whether a query reads staged rows of the mart."""
    return any(step in STAGED for step in _closure(name))


def query_sql(name: str) -> str:
    """A standalone query: ``name`` with every step it depends on as a CTE."""
    steps = [step for step in _closure(name) if step not in STAGED]
    body = load(name)
    if not steps:
        return body
    ctes = ",\n".join(f"{step} AS (\n{load(step)}\n)" for step in steps)
    return f"WITH {ctes}\n{body}"


def reference_queries() -> dict[str, str]:
    """Reference SQL of every query that has one."""
    return {name: query_sql(name) for name in DEPENDS if name not in _STEPS_ONLY}


def oracle_queries() -> dict[str, str]:
    """The reference SQL that reads the raw tables alone."""
    return {name: sql for name, sql in reference_queries().items() if not reads_staged(name)}
