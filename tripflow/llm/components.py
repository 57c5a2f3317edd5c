"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import ensure_checkpoint_dir


def _stars(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node around it.

    With ``smaller_only`` a node passes on its smaller neighbours, otherwise its
    larger ones.  Doing both in turn makes every component a star.  The joins are
    sort-merge joins, since a broadcast would bring a side through the driver.
    """
    sides = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if not smaller_only:
        sides = sides.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    centre = sides.groupBy("node").agg(F.min("near").alias("least"))
    if smaller_only:
        moved = sides.join(centre.hint("merge"), "node").select(F.col("near").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(centre.select(F.col("node").alias("a"), F.col("least").alias("b")))
    else:
        moved = sides.filter("near > node").join(centre.hint("merge"), "node").select(
            F.col("near").alias("a"), F.least("node", "least").alias("b"))
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has two columns of one orderable type, a link per row, in either
    direction and repeated or not.  Returns ``node`` and ``root`` for each node
    that is not itself a root; nodes without links do not appear.

    Alternates the two star steps of the MapReduce algorithm of Kiveris et al.
    (2014) until the links stop changing, after a number of rounds that grows
    with the logarithm of the component size.  Each step aggregates before it
    joins and is checkpointed to the shared folder, so no node's neighbours are
    ever gathered in one place and a lost executor costs no earlier round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct()
    state = None
    while True:
        links = _stars(_stars(links, smaller_only=False), smaller_only=True).checkpoint()
        before, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
