"""How far a node's partners are partners of each other, by counting triangles.

Every pair of partners is kept at the end with fewer partners.  No end then
keeps more than the square root of twice the number of pairs, however many
partners a hub has.  An end sends its list of partners to each of them, which
compares it with its own: a triangle is a partner in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.links import distinct_links, number_nodes
from linkrank.session import stored


def partner_cohesion(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, partners, linked_pairs, cohesion`` for every node with a partner.

    Partners are linked by an edge in either direction; NULL ends and
    self-loops don't count.  ``cohesion`` is the share of a node's pairs of
    partners that are partners themselves, NULL for a single partner.
    """
    links = distinct_links(edges, src, dst).where("src <> dst")
    pairs = links.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    nodes, pairs = number_nodes(pairs)
    partners = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("partners")), "partners")
    sized = (pairs.join(partners.withColumnsRenamed({"id": "a", "partners": "n_a"}), "a")
             .join(partners.withColumnsRenamed({"id": "b", "partners": "n_b"}), "b"))
    ends = F.array_sort(F.array(F.struct(F.col("n_a").alias("n"), F.col("a").alias("id")), F.struct(F.col("n_b").alias("n"), F.col("b").alias("id"))))
    kept = stored(sized.select(ends.alias("ends")).select(F.col("ends")[0]["id"].alias("at"), F.col("ends")[1].alias("to")), "kept-pairs")
    lists = stored(kept.groupBy("at").agg(F.sort_array(F.collect_list("to"))["id"].alias("own")), "kept-lists")
    # In this order a pair is kept at the one that comes first, so a partner only needs those after it.
    after = F.slice("own", F.col("place") + 2, F.size("own"))
    sent = lists.select("at", "own", F.posexplode("own").alias("place", "to")).where(F.col("place") + 1 < F.size("own")).select("at", "to", after.alias("rest"))
    # The lists grow with the links and unpack to many times their files' size: never send all to every task.
    met = sent.join(lists.select(F.col("at").alias("to"), "own").hint("merge"), "to")
    triangles = met.select("at", "to", F.explode(F.array_intersect("rest", "own")).alias("other"))
    linked = triangles.select(F.explode(F.array("at", "to", "other")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("linked_pairs"))
    found = nodes.join(partners, "id").join(linked, "id", "left").na.fill(0, ["linked_pairs"])
    possible = F.col("partners") * (F.col("partners") - 1) / 2
    return found.select("node", "partners", "linked_pairs", F.when(F.col("partners") > 1, F.col("linked_pairs") / possible).alias("cohesion"))
