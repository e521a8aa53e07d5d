"""Link renumbered and relocated units by their serial numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnotnull

from gridtriage.functions.nameplate import clean_serial_number
from gridtriage.operators.graphs import connected_components
from gridtriage.operators.joins import lookup_join, salted_left_join
from gridtriage.operators.reshape import union_by_name
from gridtriage.sources.workspace import checkpoint, materialize_as_parquet


def build_identity_groups(*dfs: DataFrame) -> DataFrame:
    """Assign each equip in the inputs to a connected component linked by shared serial numbers.

    `group_id` is the smallest equip in the group. Each equip is linked to the smallest equip with
    the same serial rather than pairwise, so the edge count stays linear in the row count.
    """
    equip_serials_df = materialize_as_parquet(
        union_by_name(df.select("equip", "serial_num") for df in dfs)
        .filter(isnotnull("equip"))
        .distinct()
        .select("equip", clean_serial_number().alias("serial")),
        "serials",
    )
    hubs_df, edges_df = build_hub_edges(equip_serials_df)
    components_df = connected_components(edges_df).withColumnRenamed("node", "equip")

    # Count each serial only once, at its hub.
    members_df = checkpoint(
        union_by_name(
            [
                equip_serials_df.select("equip"),
                hubs_df.withColumnRenamed("hub", "equip"),
            ]
        )
        .groupBy("equip")
        .agg(count("serial").alias("serials"))
        .join(components_df, "equip", "left")
        .withColumn("component", coalesce("component", "equip"))
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("equip").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("serials").alias("serial_count"),
    )
    return lookup_join(members_df, groups_df, "component").drop("component", "serials")


def build_hub_edges(equip_serials_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each serial's `hub` (its smallest equip) and the edges (a, b) from equip to hub."""
    with_serial_df = equip_serials_df.filter(isnotnull("serial"))
    hubs_df = materialize_as_parquet(
        with_serial_df.groupBy("serial").agg(F.min("equip").alias("hub")), "hubs"
    )
    edges_df = (
        salted_left_join([with_serial_df, hubs_df], "serial")
        .select("equip", "hub")
        .toDF("a", "b")
    )
    return hubs_df, edges_df
