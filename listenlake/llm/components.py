"""Connected components of a large link table, by contraction in rounds of joins.

No vertex's links are gathered in one place: each round takes minima, which
combine before the shuffle, and equi-joins, which adaptive execution splits when
one vertex has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.llm.storage import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest vertex reachable from each linked vertex.

    ``links`` has columns a and b (any order, repeats allowed, no nulls).  Returns
    (node, component) for every vertex with a link; an empty table gives none.
    """
    links = materialize(links.select("a", "b").where("a <> b"), "links")
    labels = None
    while not links.isEmpty():
        parents = _parents(links)
        labels = parents if labels is None else materialize(_follow(labels, parents), "labels")
        links = materialize(_relabel(links, parents), "links")
    if labels is None:
        return links.selectExpr("a AS node", "b AS component")
    return labels


def _parents(links: DataFrame) -> DataFrame:
    """Each vertex's root when every vertex points to its smallest neighbour or itself."""
    pointing = (
        links.unionByName(links.selectExpr("b AS a", "a AS b"))
        .groupBy("a")
        .agg(F.min("b").alias("b"))
        .selectExpr("a AS node", "least(a, b) AS component")
    )
    pointing = materialize(pointing, "parents")
    while True:
        jumped = materialize(_follow(_follow(pointing, pointing), pointing), "parents")
        step = jumped.alias("new").join(pointing.alias("old"), "node").where("new.component <> old.component")
        if step.isEmpty():
            return jumped
        pointing = jumped


def _follow(labels: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each label by that label's own parent, where it has one."""
    onward = parents.selectExpr("node AS component", "component AS root")
    return labels.join(onward, "component", "left").selectExpr("node", "coalesce(root, component) AS component")


def _relabel(links: DataFrame, parents: DataFrame) -> DataFrame:
    """Links between the roots; those inside one component are gone."""
    ends_a = parents.selectExpr("node AS a", "component AS root_a")
    ends_b = parents.selectExpr("node AS b", "component AS root_b")
    joined = links.join(ends_a, "a").join(ends_b, "b").where("root_a <> root_b")
    return joined.selectExpr("least(root_a, root_b) AS a", "greatest(root_a, root_b) AS b").distinct()
