"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; a component is named by its smallest id.

    Each round gives an id the smallest name among itself and its neighbours,
    tells that name to the id it was named by before, and follows names one
    step further.  Chains of any order therefore shorten by a factor each
    round.  Names only ever get smaller, and the search ends when none does.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "component-links")
    names = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "components")
    while True:
        near = (
            both.join(names.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        lower = names.join(near, "id").select("id", F.col("component").alias("was"), F.least("component", "near").alias("next"))
        told = F.struct(F.col("was").alias("id"), F.lit(None).cast("long").alias("was"), "next")
        heard = (
            lower.select(F.inline(F.array(F.struct("id", "was", "next"), told)))
            .groupBy("id")
            .agg(F.max("was").alias("was"), F.min("next").alias("next"))
        )
        further = names.select(F.col("id").alias("next"), F.col("component").alias("beyond"))
        found = materialize(
            heard.join(further, "next", "left").select("id", "was", F.least("next", "beyond").alias("component")), "components"
        )
        discard(names)
        names = found
        if found.where(F.col("component") < F.col("was")).isEmpty():
            discard(both)
            return names.select("id", "component")
