"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ackrelay.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every end of the links ``(a, b)``; the smallest id names a component.

    Every node takes the smallest label among itself and its neighbours, then the label of
    its label, until nothing changes. The second step halves the way each time, so long
    chains take few turns. Only the number of changes reaches the driver.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .where("a <> b").distinct(), "component-links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("label")),
                    "component-labels")
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("near"))
                .withColumnRenamed("a", "id"))
        moved = labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        up = moved.select(F.col("id").alias("label"), F.col("label").alias("up"))
        labels_next = stored(moved.join(up, "label").select("id", "old", F.least("label", "up").alias("label")), "component-labels")
        labels = labels_next.select("id", "label")
        if labels_next.where("old <> label").isEmpty():
            return labels.withColumnRenamed("label", "component_id")
