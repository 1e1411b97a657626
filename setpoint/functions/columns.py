"""Column expressions shared by the match jobs.

Every function here returns a built-in Spark ``Column`` so that whole-stage
code generation covers it; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from setpoint.schema import FINISHED_SCORES

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def team_key(name: ColumnLike) -> Column:
    """A team's identity: the name upper-cased by full Unicode case mapping.

    Spellings that differ only in case become one team; white space is kept,
    so ' Alpha' and 'Alpha' stay apart.  NULL stays NULL and groups as one team.
    """
    return F.upper(_col(name))


def blank_name(name: ColumnLike) -> Column:
    """True when a team name is NULL or holds only white space."""
    c = _col(name)
    return c.isNull() | c.rlike(r"^\s*$")


# A percentage after trimming and dropping one trailing '%': optional minus,
# digits, optional decimal part.
_PERCENT_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


# White space trimmed around percent and date text.
_WHITE_SPACE = " \t\n\r\f\u000b"


def _trim_white_space(text: Column) -> Column:
    return F.trim(text, F.lit(_WHITE_SPACE))


def percent_fraction(value: ColumnLike) -> Column:
    """Parse percent text such as '45%', ' 45 % ', '-8%' or '52.5' into a fraction.

    White space around the value and one trailing '%' (with the white space
    before it) are dropped; the rest must be a plain decimal number, which is
    divided by 100.  Anything else ('n/a', '', '52,5%', '#DIV/0!') gives NULL.
    Trimming uses character sets, not regular expressions; one pattern match
    checks the number.
    """
    text = _trim_white_space(_col(value).cast("string"))
    bare = F.when(
        text.endswith("%"), F.rtrim(F.substring(text, F.lit(1), F.length(text) - 1), F.lit(_WHITE_SPACE))
    ).otherwise(text)
    return F.when(bare.rlike(_PERCENT_NUMBER), bare.cast("double") / F.lit(100.0))


def scaled_fraction(value: ColumnLike, kind: str) -> Column:
    """Fraction of a scaled column: percent text is parsed, numbers divided by 100."""
    if kind == "string":
        return percent_fraction(value)
    return _col(value).cast("double") / F.lit(100.0)


# Accepted match date forms: DD.MM.YYYY, optionally followed by a comma and a
# time, and YYYY-MM-DD.
_DMY = r"^(\d{2})\.(\d{2})\.(\d{4})(,\s*\d{1,2}:\d{2}(:\d{2})?)?$"
_YMD = r"^(\d{4})-(\d{2})-(\d{2})$"


def match_date(date_text: ColumnLike) -> Column:
    """The calendar day of a match from its typed date text, or NULL.

    Accepts 'DD.MM.YYYY', 'DD.MM.YYYY, HH:MM' and 'YYYY-MM-DD' after trimming;
    impossible days such as 30.02.2023 and other forms ('TBD', 'DD/MM/YYYY')
    give NULL.
    """
    text = _trim_white_space(_col(date_text))
    iso = (
        F.when(text.rlike(_DMY),
               F.concat_ws("-", F.regexp_extract(text, _DMY, 3),
                           F.regexp_extract(text, _DMY, 2), F.regexp_extract(text, _DMY, 1)))
        .when(text.rlike(_YMD), text)
    )
    return F.try_to_date(iso, "yyyy-MM-dd")


def season_of(day: ColumnLike) -> Column:
    """The season a day belongs to: seasons start in July and carry the starting year."""
    d = _col(day)
    return F.when(F.month(d) >= 7, F.year(d)).otherwise(F.year(d) - 1).cast("int")


def total_sets(home_sets: ColumnLike = "T1_Score", away_sets: ColumnLike = "T2_Score") -> Column:
    """Sets played in a match; NULL when either set score is NULL."""
    return (_col(home_sets) + _col(away_sets)).cast("int")


def is_finished_score(home_sets: ColumnLike = "T1_Score", away_sets: ColumnLike = "T2_Score") -> Column:
    """True for the six results of a finished best-of-five match, False otherwise (NULLs too)."""
    h, a = _col(home_sets), _col(away_sets)
    test = F.lit(False)
    for x, y in FINISHED_SCORES:
        test = test | ((h == x) & (a == y))
    return F.coalesce(test, F.lit(False))


def home_won(winner: ColumnLike = "Winner", home_flag: int = 1) -> Column:
    """True when the home side won; NULL when the Winner flag is NULL."""
    return _col(winner) == F.lit(home_flag)


def away_won(winner: ColumnLike = "Winner", home_flag: int = 1) -> Column:
    """True when the away side won: any non-NULL flag other than the home flag."""
    return _col(winner) != F.lit(home_flag)


def utc_date(ts: ColumnLike, session_time_zone: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), session_time_zone))
