"""Estimates of revenue for films where no source gives one."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import movies
from marquee.session import materialize

#: One film in so many is held out to test the estimates.
HELD_OUT = 5


def _features(table: DataFrame) -> tuple[DataFrame, list[str]]:
    """What a film tells about its revenue; each missing fact is marked and counts as zero."""
    facts = {
        "log_budget": F.when(F.col("budget") > 0, F.log10("budget")),
        "log_votes": F.when(F.col("vote_count") >= 0, F.log10(F.col("vote_count") + 1)),
        "log_popularity": F.when(F.col("popularity") >= 0, F.log10(F.col("popularity") + 1)),
        "vote": F.when(F.col("vote_average") > 0, F.col("vote_average")),
        "hours": F.when(F.col("runtime") > 0, F.least("runtime", F.lit(600.0)) / 60),
        "decades": (F.year("release_date") - 2000) / 10,
        "collected": F.col("belongs_to_collection").isNotNull().cast("double"),
    }
    known = {f"has_{name}": c.isNotNull().cast("double") for name, c in facts.items()}
    filled = {name: F.coalesce(c, F.lit(0.0)) for name, c in facts.items()}
    return table.withColumns(filled | known), [*filled, *known]


def estimate_revenue(movies_table: DataFrame) -> DataFrame:
    """Predicted revenue of the films without one, and of every fifth film with one, as a test.

    A linear model of the revenue's logarithm, learned in one pass over the
    other films.  Nothing about the revenue of a held-out film is learned: other
    catalog rows of the same page, whose revenue may come from it, are left out
    too.  Predictions stay within the range of what was learned.
    """
    known = F.col("revenue") > 0
    table, names = _features(movies_table)
    table = materialize(
        VectorAssembler(inputCols=names, outputCol="features")
        .transform(table)
        .select("imdb_id", "kaggle_id", "revenue", "features", (F.col("kaggle_id") % HELD_OUT == 0).alias("held_out")),
        "revenue-features",
    )
    learned = table.where(known & ~F.col("held_out")).withColumn("log_revenue", F.log10("revenue"))
    learned = learned.join(table.where("held_out").select("imdb_id").distinct(), "imdb_id", "left_anti")
    low, high = learned.agg(F.min("log_revenue"), F.max("log_revenue")).first()
    wanted = table.where(F.col("held_out") | ~F.coalesce(known, F.lit(False)))
    if low is None:
        predicted = wanted.withColumn("predicted", F.lit(None).cast("double"))
    else:
        model = LinearRegression(labelCol="log_revenue", predictionCol="log_predicted", regParam=0.01, solver="normal").fit(learned)
        inside = F.greatest(F.least("log_predicted", F.lit(high)), F.lit(low))
        predicted = model.transform(wanted).withColumn("predicted", F.pow(F.lit(10.0), inside))
    return predicted.select(
        F.when(known, "test").otherwise("estimate").alias("kind"), "imdb_id", "kaggle_id", F.when(known, F.col("revenue")).alias("revenue"), "predicted"
    )


def estimate_missing_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated revenue of the movies that lack one, with a test on held-out films."""
    return estimate_revenue(movies.build_movies(spark, tables_dir))
