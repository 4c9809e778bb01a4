"""User ids that belong together because they share user names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.components import components
from pagetide.session import stored


def user_identities(pages: DataFrame) -> DataFrame:
    """One row per group of user ids that share names, directly or through others: ids, names and pages.

    An empty name connects nobody.  Each name links its users to the smallest of
    them, so a name that very many users share gives one link a user, not pairs.
    """
    names = stored(pages.groupBy("user_id", "user_name").agg(F.count("*").alias("pages")), "user_identities")
    named = names.where(F.col("user_name") != "")
    smallest = named.groupBy("user_name").agg(F.min("user_id").alias("b"))
    roots = components(named.join(smallest, "user_name").select(F.col("user_id").alias("a"), "b"))
    grouped = names.join(roots, names["user_id"] == roots["node"], "left")
    return grouped.groupBy(F.coalesce("root", "user_id").alias("identity")).agg(
        F.sort_array(F.collect_set("user_id")).alias("user_ids"),
        F.sort_array(F.collect_set("user_name")).alias("user_names"), F.sum("pages").alias("pages"))
