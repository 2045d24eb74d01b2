"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (a, b): the smallest id that it can reach.

    Each pass lets a component join its smallest neighbour, contracts the trees
    that this forms, and leaves at most half of the linked components.
    Links and labels stay distributed.  Nulls and links from an id to itself
    are allowed; the latter keep a lone id.
    """
    links = _written(links.where("a is not null and b is not null").distinct())
    labels = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("component", F.col("id"))
    links = links.where("a <> b")
    while not links.isEmpty():
        nearest = links.union(links.select("b", "a")).groupBy("a").agg(F.min("b").alias("b"))
        parent = _written(nearest.select(F.col("a").alias("child"), F.least("a", "b").alias("parent")))
        moving = True
        while moving:  # follow parents to the root; the distance halves each time
            up = parent.select(F.col("child").alias("parent"), F.col("parent").alias("root"))
            moved = _written(parent.join(up, "parent").select("child", "parent", "root"))
            moving = not moved.where("parent <> root").isEmpty()
            parent = moved.select("child", F.col("root").alias("parent"))
        labels = _written(labels.join(parent, F.col("component") == F.col("child"), "left")
                          .select("id", F.coalesce("parent", "component").alias("component")))
        left = parent.select(F.col("child").alias("a"), F.col("parent").alias("left"))
        right = parent.select(F.col("child").alias("b"), F.col("parent").alias("right"))
        links = _written(links.join(left, "a").join(right, "b").where("left <> right")
                         .select(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")).distinct())
    return labels


def _written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read from there.

    A lost executor's part can be read again.  Unlike a checkpoint, a table
    also leaves behind what the optimiser inferred about the columns, which
    would pile up with every pass and take longer to plan than to run.
    """
    path = run_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
