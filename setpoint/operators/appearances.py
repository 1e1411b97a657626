"""One row per team per match: the shape every team statistic is grouped from.

A match row names two teams.  ``appearances`` turns it into two rows, one per
side, each carrying that side's own and conceded figures.  Both rows come from
one scan through a ``Generate`` (``inline`` of a two-element array), so a team
table is a single ``groupBy`` over one pass of the input instead of one
aggregate and one join per side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setpoint.functions import away_won, home_won, team_key

HOME, AWAY = "home", "away"


def appearances(
    matches: DataFrame,
    home_team: str = "Team_1",
    away_team: str = "Team_2",
    home_flag: int = 1,
    measures: bool = True,
    extra: Mapping[str, tuple[Column, Column]] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Turn each match into a home and an away appearance.

    Output columns: the ``keep`` columns copied from the match, ``Team`` (the
    upper-cased name), ``Side`` ('home' or 'away'), then with ``measures``:
    ``Sets_Won``, ``Sets_Lost``, ``Points_Won``, ``Points_Lost`` (NULL where the
    source is) and ``Won`` (NULL when the Winner flag is NULL), then the
    ``extra`` columns given as (home expression, away expression) pairs.
    A match naming one team on both sides gives that team two appearances.
    """
    def side(name: str, team: str, own: str, opp: str, won: Column) -> Column:
        fields = [team_key(team).alias("Team"), F.lit(name).alias("Side")]
        if measures:
            fields += [
                F.col(f"{own}_Score").alias("Sets_Won"),
                F.col(f"{opp}_Score").alias("Sets_Lost"),
                F.col(f"{own}_Sum").alias("Points_Won"),
                F.col(f"{opp}_Sum").alias("Points_Lost"),
                won.alias("Won"),
            ]
        for i, (alias, pair) in enumerate((extra or {}).items()):
            fields.append(pair[0 if name == HOME else 1].alias(alias))
        return F.struct(*fields)

    both = F.array(
        side(HOME, home_team, "T1", "T2", home_won("Winner", home_flag)),
        side(AWAY, away_team, "T2", "T1", away_won("Winner", home_flag)),
    )
    return matches.select(*keep, F.inline(both))


def side_values(stat: str, cast: str | None = None) -> tuple[Column, Column]:
    """The (home, away) pair of a per-side statistic, such as 'Srv_Ace'."""
    home, away = F.col(f"T1_{stat}"), F.col(f"T2_{stat}")
    if cast:
        home, away = home.cast(cast), away.cast(cast)
    return home, away
