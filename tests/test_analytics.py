"""Sketches, graphs, ratings, streaks and the model against brute-force versions.

The brute-force versions read the same small table with DuckDB and compute
the exact answer in plain Python or NumPy.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from setpoint.operators.ratings import elo_ratings
from setpoint.plans import analytics
from setpoint.plans.match_reports_sql import match_date_sql
from setpoint.sources.tables import match_results
from tests.conftest import duck_for, sf_dir

SF = "sf0.001"


@pytest.fixture(scope="module")
def folder():
    return sf_dir(SF)


@pytest.fixture(scope="module")
def rows(folder):
    con = duck_for(folder)
    return con.execute(
        f"SELECT upper(Team_1), upper(Team_2), T1_Score, T2_Score, T1_Sum, T2_Sum, Winner, {match_date_sql()} "
        "FROM match_results"
    ).fetchall()


def _appearances(rows):
    for h, a, s1, s2, p1, p2, w, d in rows:
        yield h, p1
        yield a, p2


def test_approx_distinct_teams(spark, folder, rows):
    exact = len({t for t, _ in _appearances(rows) if t is not None})
    got = analytics.approx_distinct_teams(spark, folder).first()[0]
    assert abs(got - exact) <= 0.05 * exact


def test_approx_points_quantiles(spark, folder, rows):
    values = defaultdict(list)
    for t, p in _appearances(rows):
        if p is not None:
            values[t].append(p)
    got = {r.Team: r for r in analytics.approx_points_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for team, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[team].Values == n
        slack = max(1, math.floor(0.01 * n))
        for q, est in ((0.5, got[team].P50), (0.9, got[team].P90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_approx_team_appearances_and_top_teams(spark, folder, rows):
    exact = defaultdict(int)
    for t, _ in _appearances(rows):
        exact[t] += 1
    n = sum(exact.values())
    got = {r.Team: r.Approx_Appearances for r in analytics.approx_team_appearances(spark, folder).collect()}
    assert set(got) == set(exact)
    for team, count in exact.items():
        assert count <= got[team] <= count + 0.001 * n

    named = {t: c for t, c in exact.items() if t is not None}
    total = sum(named.values())
    top = {r.Team: r.Approx_Share for r in analytics.approx_top_teams(spark, folder).collect()}
    for team, count in named.items():
        share = count / total
        if share >= 0.05:
            assert team in top
        if share < 0.04:
            assert team not in top
        if team in top:
            assert abs(top[team] - share) <= 0.005


def _used(rows):
    return [r for r in rows if r[0] is not None and r[1] is not None and r[0] != r[1]]


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: (min(members), len(members)) for members in groups.values() for x in members}


def test_connected_team_groups(spark, folder, rows):
    pairs = [(h, a) for h, a, *_ in rows if h is not None and a is not None]
    want = _components(pairs)
    got = {r.Team: (r.Group_Team, r.Group_Size) for r in analytics.connected_team_groups(spark, folder).collect()}
    assert got == want


def test_massey_ratings(spark, folder, rows):
    games = [(h, a, p1 - p2) for h, a, s1, s2, p1, p2, w, d in _used(rows) if p1 is not None and p2 is not None]
    teams = sorted({t for h, a, _ in games for t in (h, a)})
    index = {t: i for i, t in enumerate(teams)}
    design = np.zeros((len(games), len(teams)))
    margins = np.array([m for _, _, m in games], dtype=float)
    for k, (h, a, _) in enumerate(games):
        design[k, index[h]] = 1.0
        design[k, index[a]] = -1.0
    solution = np.linalg.lstsq(design, margins, rcond=None)[0]
    groups = _components([(h, a) for h, a, _ in games])
    means = defaultdict(list)
    for t in teams:
        means[groups[t][0]].append(solution[index[t]])
    want = {t: solution[index[t]] - np.mean(means[groups[t][0]]) for t in teams}
    got = {r.Team: r.Rating for r in analytics.massey_ratings(spark, folder).collect()}
    assert set(got) == set(want)
    for t, rating in want.items():
        assert math.isclose(got[t], rating, rel_tol=1e-4, abs_tol=1e-3)


def test_elo_ratings(spark, folder, rows):
    games = sorted(
        ((d, h, a, 1.0 if w == 1 else 0.0) for h, a, s1, s2, p1, p2, w, d in _used(rows) if w is not None and d is not None),
        key=lambda g: g[0],
    )
    rating = defaultdict(lambda: 1500.0)
    matches = defaultdict(int)
    day_start = 0
    while day_start < len(games):
        day_end = day_start
        while day_end < len(games) and games[day_end][0] == games[day_start][0]:
            day_end += 1
        change = defaultdict(float)
        for _, h, a, s in games[day_start:day_end]:
            expected = 1.0 / (1.0 + 10.0 ** ((rating[a] - rating[h]) / 400.0))
            change[h] += 20.0 * (s - expected)
            change[a] -= 20.0 * (s - expected)
            matches[h] += 1
            matches[a] += 1
        for t, c in change.items():
            rating[t] += c
        day_start = day_end
    got = {r.Team: (r.Rating, r.Matches) for r in analytics.elo_ratings(spark, folder).collect()}
    assert set(got) == set(matches)
    for t in matches:
        assert math.isclose(got[t][0], rating[t], rel_tol=1e-9)
        assert got[t][1] == matches[t]


def test_elo_ratings_do_not_depend_on_the_games_taken_at_once(spark, folder):
    matches = match_results(spark, folder)
    whole, parts = ({r.Team: r.Rating for r in elo_ratings(matches, games_at_once=n).collect()} for n in (10**6, 60))
    assert whole and parts == pytest.approx(whole, rel=1e-9)


def test_team_pagerank(spark, folder, rows):
    edges = defaultdict(float)
    for h, a, s1, s2, p1, p2, w, d in _used(rows):
        if w is None:
            continue
        loser, winner = (a, h) if w == 1 else (h, a)
        edges[(loser, winner)] += 1.0
    teams = sorted({t for pair in edges for t in pair})
    index = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    out = np.zeros(n)
    for (src, _), w in edges.items():
        out[index[src]] += w
    score = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.zeros(n)
        for (src, dst), w in edges.items():
            nxt[index[dst]] += score[index[src]] * w / out[index[src]]
        dangling = score[out == 0].sum()
        nxt = (1 - 0.85) / n + 0.85 * (nxt + dangling / n)
        if np.abs(nxt - score).sum() < 1e-14:
            score = nxt
            break
        score = nxt
    got = {r.Team: r.Score for r in analytics.team_pagerank(spark, folder).collect()}
    assert set(got) == set(teams)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for t in teams:
        assert math.isclose(got[t], score[index[t]], rel_tol=1e-6)


def test_longest_win_streak(spark, folder, rows):
    timeline = defaultdict(list)
    for h, a, s1, s2, p1, p2, w, d in rows:
        if d is None:
            continue
        timeline[h].append((d, (0, a is not None, a or ""), w == 1 if w is not None else None))
        timeline[a].append((d, (1, h is not None, h or ""), (w != 1) if w is not None else None))
    want = {}
    for team, games in timeline.items():
        best = run = 0
        for _, _, won in sorted(games, key=lambda g: (g[0], g[1])):
            run = run + 1 if won else 0
            best = max(best, run)
        want[team] = (len(games), best)
    got = {r.Team: (r.Matches, r.Longest_Win_Streak) for r in analytics.longest_win_streak(spark, folder).collect()}
    assert got == want


def test_winner_prediction_model(spark):
    got = analytics.winner_prediction_model(spark, sf_dir("sf0.01")).first()
    assert got.Train_Rows > 0 and got.Test_Rows > 0
    assert got.Test_Accuracy >= 0.80
    assert got.Test_AUC >= 0.85
