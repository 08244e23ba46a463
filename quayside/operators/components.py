"""Connected components of a bipartite graph, by iterated minimum-label propagation.

Nodes on the left (for example parties) are linked through shared right nodes (for example
contracts).  Every left node starts with its own key as label; each round, a right node takes the
smallest label among its left nodes and each left node the smallest label among its right nodes.
Labels only decrease, so the loop stops when a round changes nothing; the label is then the smallest
left key of the component.

Two shortcuts keep the number of rounds low.  A node that sees a smaller label also passes it to the node its
old label names, so that whole groups merge at once, and each label is then replaced by its own label
(pointer jumping).  Right nodes with a single left node link nothing and are dropped at the start.  Both label
tables are written every round: that keeps plans short, makes a lost executor cost one round, and leaves each
join with plain inputs, which adaptive execution can split when a node is shared by a large part of all others.

Label tables compress so well that Spark takes them for small and would broadcast them, through the driver,
several times a round.  The joins therefore ask for a shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import cut_lineage

log = logging.getLogger(__name__)


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(left, component) for every left node of ``edges``; component = smallest left key linked to it.

    ``edges`` holds one row per link (duplicates are fine); null keys must be removed beforehand.
    """
    every = cut_lineage(edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct(), "cc_edges")
    ends = every.groupBy("r").agg(F.min("l").alias("first"), F.max("l").alias("last"))
    # The first labels come with the ends: a right node's smallest left node.
    right_label = cut_lineage(ends.where("first <> last").select("r", F.col("first").alias("label")), "cc_right")
    links = cut_lineage(every.join(right_label.select("r").hint("merge"), "r"), "cc_links")
    labels = links.select("l").distinct().select("l", F.col("l").alias("label"))
    round_no = 0
    while True:
        seen = links.join(right_label.hint("merge"), "r").groupBy("l").agg(F.min("label").alias("seen"))
        # Each node takes the label it sees, and so does the node that its old label names.
        itself = F.struct("l", "seen", F.col("label").alias("old"))
        named = F.struct(F.col("label").alias("l"), "seen", F.when(F.lit(False), F.col("label")).alias("old"))
        told = seen.join(labels.hint("merge"), "l").select(F.inline(F.array(itself, named)))
        hop = cut_lineage(told.groupBy("l").agg(F.min("seen").alias("label"), F.max("old").alias("old")), "cc_hop")
        # Pointer jumping: a label is itself a left node, so take its label too.  The round is written once,
        # with a flag telling whether the label went down.
        parent = hop.select(F.col("l").alias("label"), F.col("label").alias("parent_label"))
        jumped = hop.join(parent.hint("merge"), "label").select("l", F.col("parent_label").alias("label"), "old")
        written = cut_lineage(jumped.select("l", "label", (F.col("label") < F.col("old")).alias("changed")), "cc_labels")
        labels = written.select("l", "label")
        round_no += 1
        log.info("components round %d", round_no)
        if written.where("changed").isEmpty():
            break
        smallest = links.join(labels.hint("merge"), "l").groupBy("r").agg(F.min("label").alias("label"))
        right_label = cut_lineage(smallest, "cc_right")
    alone = every.select("l").distinct().join(labels.hint("merge"), "l", "left")
    return alone.select(F.col("l").alias(left), F.coalesce("label", "l").alias("component"))
