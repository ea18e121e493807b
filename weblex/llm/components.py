"""Connected components of large graphs, by repeated contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblex.session import new_run_dir, store_table


def component_labels(edges: DataFrame) -> DataFrame:
    """``node`` and ``label`` for every node of the edges (``a``, ``b``, both bigint).

    Nodes have the same label if and only if edges connect them. In each round every node
    moves to its smallest neighbour and edges inside one place vanish, so the graph shrinks
    quickly. Rounds are stored in the shared folder, which keeps lineage short.
    """
    folder = new_run_dir(edges.sparkSession, "components")
    both = edges.where("a != b").select("a", "b").union(edges.where("a != b").select("b", "a"))
    both = store_table(both.toDF("a", "b").distinct(), f"{folder}/edges-0")
    labels, step = None, 0
    while not both.isEmpty():
        step += 1
        moves = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        moves = store_table(moves.toDF("from", "to"), f"{folder}/moves-{step}")
        if labels is None:
            labels = moves.toDF("node", "label")
        else:
            joined = labels.join(moves, labels["label"] == moves["from"], "left")
            labels = joined.select("node", F.coalesce("to", "label").alias("label"))
        labels = store_table(labels, f"{folder}/labels-{step}")
        both = (
            both.join(moves.toDF("a", "to_a"), "a")
            .join(moves.toDF("b", "to_b"), "b")
            .where("to_a != to_b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
            .distinct()
        )
        both = store_table(both, f"{folder}/edges-{step}")
    return both.toDF("node", "label") if labels is None else labels
