"""Built-in column expressions for match data: names, percentages, dates, results."""

from setpoint.functions.columns import (
    away_won,
    blank_name,
    home_won,
    is_finished_score,
    match_date,
    percent_fraction,
    scaled_fraction,
    season_of,
    team_key,
    total_sets,
    utc_date,
)

__all__ = [
    "away_won",
    "blank_name",
    "home_won",
    "is_finished_score",
    "match_date",
    "percent_fraction",
    "scaled_fraction",
    "season_of",
    "team_key",
    "total_sets",
    "utc_date",
]
