"""Analytical jobs over the match table: sketches, graphs, ratings, streaks and a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.functions import match_date, percent_fraction, season_of, team_key
from setpoint.operators import graph, ratings, sketches, streaks
from setpoint.operators.appearances import AWAY, appearances
from setpoint.operators.reports import with_season
from setpoint.schema import FINISHED_SCORES, PERCENT_COLUMNS, SIDE_STATS
from setpoint.session import stored
from setpoint.sources.tables import match_results


def _team_names(matches: DataFrame) -> DataFrame:
    return appearances(matches, measures=False).select("Team")


def approx_distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct teams (HyperLogLog++, about 1% standard error)."""
    return _team_names(match_results(spark, data_dir)).agg(
        F.approx_count_distinct("Team", rsd=0.01).cast("bigint").alias("Distinct_Teams")
    )


def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of points won per match, per team."""
    apps = appearances(match_results(spark, data_dir)).where(F.col("Points_Won").isNotNull())
    q = sketches.approx_quantiles(F.col("Points_Won"), [0.5, 0.9])
    return apps.groupBy("Team").agg(F.count(F.lit(1)).cast("bigint").alias("Values"), q.alias("_q")).select(
        "Team", "Values", F.col("_q")[0].cast("int").alias("P50"), F.col("_q")[1].cast("int").alias("P90")
    )


def approx_team_appearances(spark: SparkSession, data_dir: str, epsilon: float = 0.001) -> DataFrame:
    """Estimated appearances per team from a count-min sketch (overcount at most epsilon × N)."""
    names = _team_names(match_results(spark, data_dir))
    return sketches.count_min_estimates(names, "Team", epsilon=epsilon).withColumnRenamed(
        "estimate", "Approx_Appearances"
    )


def approx_top_teams(spark: SparkSession, data_dir: str, share: float = 0.045) -> DataFrame:
    """Teams whose estimated share of all non-NULL appearances is at least ``share``.

    The count-min estimate overcounts by at most 0.1% of appearances, so with
    the default cut every team holding 5% or more is reported and none below 4%.
    """
    names = _team_names(match_results(spark, data_dir)).where(F.col("Team").isNotNull())
    estimates = sketches.count_min_estimates(names, "Team", epsilon=0.001)
    total = names.agg(F.count(F.lit(1))).scalar()
    return (
        estimates.select("Team", (F.col("estimate") / total).alias("Approx_Share"))
        .where(F.col("Approx_Share") >= share)
    )


def _linked_pairs(matches: DataFrame) -> DataFrame:
    return ratings.rated_games(matches).select(F.col("home").alias("a"), F.col("away").alias("b"))


def connected_team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams grouped by being linked through matches, with each group's smallest name and size.

    Rows naming one team on both sides keep that team, alone unless linked otherwise.
    """
    matches = match_results(spark, data_dir)
    home, away = team_key("Team_1"), team_key("Team_2")
    named = matches.where(home.isNotNull() & away.isNotNull()).select(home.alias("a"), away.alias("b"))
    return graph.connected_groups(named)


def team_pagerank(spark: SparkSession, data_dir: str, home_flag: int = 1) -> DataFrame:
    """PageRank over edges from loser to winner, weighted by the number of such results."""
    games = ratings.rated_games(match_results(spark, data_dir)).where(F.col("Winner").isNotNull())
    home_won = F.col("Winner") == home_flag
    edges = games.select(
        F.when(home_won, F.col("away")).otherwise(F.col("home")).alias("src"),
        F.when(home_won, F.col("home")).otherwise(F.col("away")).alias("dst"),
        F.lit(1).alias("weight"),
    )
    return graph.pagerank(edges)


def massey_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares ratings explaining point margins."""
    return ratings.massey_ratings(match_results(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo ratings after all dated matches, day by day."""
    return ratings.elo_ratings(match_results(spark, data_dir))


def longest_win_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive wins per team over its dated matches, in date order.

    Matches of the same day are ordered home before away, then by opponent.
    """
    dated = with_season(match_results(spark, data_dir)).where(F.col("Match_Date").isNotNull())
    opponent = {"Opponent": (team_key("Team_2"), team_key("Team_1"))}
    apps = appearances(dated, extra=opponent, keep=["Match_Date", "Season"])
    keyed = apps.select(
        "Team", "Match_Date", F.col("Season").alias("Chunk"),
        F.struct(F.col("Side") == AWAY, "Opponent").alias("Order_Key"), "Won",
    )
    return streaks.longest_win_streaks(keyed)


# -- winner prediction -------------------------------------------------------

_MODEL_STATS = [name for name, _ in SIDE_STATS if name != "Sum"]


def model_rows(matches: DataFrame) -> DataFrame:
    """Finished, dated matches with their season, label and box-score features."""
    finished = F.lit(False)
    for h, a in FINISHED_SCORES:
        finished = finished | ((F.col("T1_Score") == h) & (F.col("T2_Score") == a))
    dated = matches.withColumn("_day", match_date("Date")).where(F.coalesce(finished, F.lit(False)) & F.col("_day").isNotNull())
    features = {}
    for side in ("T1", "T2"):
        for stat in _MODEL_STATS:
            c = f"{side}_{stat}"
            value = percent_fraction(c) if c in PERCENT_COLUMNS else F.col(c).cast("double")
            features[c] = value
    return dated.select(
        season_of("_day").alias("Season"),
        (F.col("T1_Score") == 3).cast("double").alias("label"),
        *[v.alias(k) for k, v in features.items()],
    )


def winner_prediction_model(spark: SparkSession, data_dir: str, first_test_season: int = 2021) -> DataFrame:
    """Logistic regression of the home win on box-score statistics.

    Trained on seasons before ``first_test_season`` and scored on the rest;
    missing values are filled with the training medians.  Returns one row:
    Train_Rows, Test_Rows, Test_Accuracy and Test_AUC.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

    # Every step of the fit reads the rows again, so their texts are parsed once.
    rows = stored(model_rows(match_results(spark, data_dir)), "model-rows")
    feature_cols = [c for c in rows.columns if c not in ("Season", "label")]
    filled = [f"{c}_filled" for c in feature_cols]
    train = rows.where(F.col("Season") < first_test_season)
    test = rows.where(F.col("Season") >= first_test_season)
    pipeline = Pipeline(stages=[
        Imputer(inputCols=feature_cols, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    summary = scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("Test_Rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("Test_Accuracy"),
    )
    return summary.select(
        F.lit(train.count()).cast("bigint").alias("Train_Rows"), "Test_Rows", "Test_Accuracy",
        F.lit(float(auc)).alias("Test_AUC"),
    )
