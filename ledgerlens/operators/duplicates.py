"""Customers that a ledger probably names in more than one way.

Names are linked when they are equal but for case or one edit apart: a character replaced, added or left out.  No two
names are compared for it.  A name without its third character, say, is a key that it shares with all names which differ
there only; and a name that equals another one less a character is found by looking it up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import shared_dir


def one_edit_links(names: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct names ``n`` that are one edit apart, each key's to its first name."""
    cut = F.transform(F.sequence(F.lit(1), F.length("n")), lambda k: F.concat(
        F.substring("n", F.lit(1), k - 1), F.substring("n", k + 1, F.length("n"))))
    shorter = names.select("n", F.posexplode(cut).alias("at", "rest"))
    added = shorter.join(names.select(F.col("n").alias("rest")), "rest").select(F.col("rest").alias("a"), F.col("n").alias("b"))
    first = shorter.groupBy("at", "rest").agg(F.min("n").alias("a"), F.count(F.lit(1)).alias("k")).where("k > 1")
    replaced = shorter.join(first, ["at", "rest"]).where("n <> a").select("a", F.col("n").alias("b"))
    return added.unionByName(replaced).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """``n, first`` for every name of the links ``a, b``: the first name that it is connected to.

    Each round takes the first name known to a neighbour and then the first name known to that one, so that even long
    chains take few rounds.
    """
    shared_dir(links.sparkSession)
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    known = both.groupBy(F.col("a").alias("n")).agg(F.least(F.col("n"), F.min("b")).alias("first")).checkpoint()
    while True:
        heard = both.join(known, F.col("b") == F.col("n")).groupBy("a").agg(F.min("first").alias("heard"))
        nearer = known.join(heard, F.col("n") == F.col("a")).select("n", F.col("first").alias("was"), F.least("first", "heard").alias("via"))
        jumped = nearer.select(F.col("n").alias("via"), F.col("via").alias("further"))
        after = nearer.join(jumped, "via").select("n", "was", F.least("via", "further").alias("first")).checkpoint()
        if after.where("first <> was").isEmpty():
            return after.select("n", "first")
        known = after.select("n", "first")


def duplicate_customers(clean: DataFrame) -> DataFrame:
    """Every customer name of a cleaned ledger that belongs to a group of two or more, with its rows and the group's commonest name."""
    names = clean.groupBy(F.col("customer_name").alias("name")).agg(F.count(F.lit(1)).alias("rows")).withColumn("n", F.lower("name"))
    groups = linked_groups(one_edit_links(names.select("n").distinct()))
    named = names.join(groups, "n", "left").withColumn("group", F.coalesce("first", "n"))
    commonest = named.groupBy("group").agg(F.min(F.struct(-F.col("rows"), "name"))["name"].alias("group_name"),
                                           F.count(F.lit(1)).alias("_names")).where("_names > 1")
    return named.join(commonest, "group").select("name", "group_name", "rows")
