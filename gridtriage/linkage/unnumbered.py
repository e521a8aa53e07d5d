"""Propose equipment numbers for customer and survey rows that lack one.

Rows are never compared pairwise. Each row gets one signature per match rule (see `clues`). A
signature votes for a candidate if it identifies exactly one among the equipment that ever had that
signature and was registered at the time. A row therefore has at most one candidate per rule, and a
signature shared by thousands of rows only costs an aggregation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from gridtriage.functions.months import MONTH, month_key
from gridtriage.functions.scores import SUPPLY_SCORES
from gridtriage.linkage.clues import (
    DESCRIPTIVE_COLUMNS,
    NAMEPLATE_COLUMNS,
    build_match_signatures,
)
from gridtriage.operators.joins import lookup_join
from gridtriage.operators.reshape import union_by_name, union_with_label
from gridtriage.operators.snapshots import get_snapshots_as_of, list_months
from gridtriage.plans import levels
from gridtriage.sources.schemas import CUSTOMER_TABLE, SURVEY_TABLE, TEXT_COLUMNS
from gridtriage.sources.workspace import checkpoint

# In trials with masked equipment numbers, candidates below this threshold were mostly wrong.
MIN_CONFIDENCE = 0.5


def propose_equipment(
    customers_df: DataFrame, survey_df: DataFrame, register_df: DataFrame
) -> DataFrame:
    """Return every unnumbered row, across all months, with its scores and proposed equipment.

    `confidence` is the fraction of the row's total rule weight that voted for `proposed_equip`, and
    `matched_on` lists those rules. All three are null if the vote is tied or below
    `MIN_CONFIDENCE`. `row_key` is the join key back to the source row; see `apply_proposals`.
    """
    feeds_df = _union_feeds(customers_df, survey_df)
    numbered_df = feeds_df.filter(isnotnull("equip"))
    unnumbered_df = checkpoint(
        feeds_df.filter(isnull("equip")).withColumn(
            "row_id", monotonically_increasing_id()
        )
    )
    query_signatures_df = build_match_signatures(unnumbered_df, "row_id", "delivery")
    reference_signatures_df = build_match_signatures(
        numbered_df.select(
            "equip", *DESCRIPTIVE_COLUMNS, *NAMEPLATE_COLUMNS
        ).distinct(),
        "equip",
    )

    *feed_months, register_months = list_months(customers_df, survey_df, register_df)
    registered_df = get_snapshots_as_of(
        register_df, register_months, sorted(set().union(*feed_months))
    )
    matches_df = _find_unique_matches(
        query_signatures_df,
        reference_signatures_df,
        _summarize_equipment_presence(numbered_df, registered_df),
    )
    votes_df = lookup_join(query_signatures_df, matches_df, ["signature", "delivery"])
    return unnumbered_df.join(
        _select_best_candidates(votes_df), "row_id", "left"
    ).select(
        "source_table",
        "row_key",
        *MONTH,
        *DESCRIPTIVE_COLUMNS,
        *NAMEPLATE_COLUMNS,
        *SUPPLY_SCORES,
        "proposed_equip",
        "confidence",
        "matched_on",
    )


def apply_proposals(
    df: DataFrame, table_name: str, proposals_df: DataFrame
) -> DataFrame:
    """Fill null equip values in the given feed with the proposed ones, where available."""
    accepted_df = proposals_df.filter(isnotnull("proposed_equip")).select(
        "row_key", "proposed_equip"
    )
    unnumbered_df = df.filter(isnull("equip")).withColumn(
        "row_key", row_key(table_name)
    )
    joined_df = lookup_join(unnumbered_df, accepted_df.distinct(), "row_key")
    filled_df = joined_df.withColumn("equip", col("proposed_equip")).select(df.columns)
    return df.filter(isnotnull("equip")).union(filled_df)


def row_key(table_name: str) -> Column:
    """Hash the contents of a row in the given feed. Rows with equal keys get the same proposal."""
    return sha2(
        concat(lit(table_name), to_json(struct(*TEXT_COLUMNS[table_name], *MONTH))), 256
    )


def _union_feeds(customers_df: DataFrame, survey_df: DataFrame) -> DataFrame:
    """Score both feeds and union them in a common schema. `delivery` identifies a feed's month."""
    customers_df = customers_df.withColumn("row_key", row_key(CUSTOMER_TABLE))
    scored_customers_df = levels.with_customer_impact(
        levels.with_typed_count(customers_df)
    ).withColumnsRenamed(
        {"substation": "site", "asset_dx": "description", "primary_voltage": "voltage"}
    )
    survey_df = survey_df.withColumn("row_key", row_key(SURVEY_TABLE))
    scored_survey_df = levels.with_survey_scores(
        levels.with_typed_flags(survey_df)
    ).withColumnsRenamed(
        {"subst": "site", "bank_dx": "description", "high_side_voltage": "voltage"}
    )
    feeds_df = union_with_label(
        {CUSTOMER_TABLE: scored_customers_df, SURVEY_TABLE: scored_survey_df},
        "source_table",
    )
    is_survey = col("source_table") == SURVEY_TABLE
    delivery = struct(month_key().alias("month"), is_survey.alias("is_survey")).alias(
        "delivery"
    )
    return feeds_df.select(
        "source_table",
        "row_key",
        "equip",
        *MONTH,
        *DESCRIPTIVE_COLUMNS,
        *NAMEPLATE_COLUMNS,
        *SUPPLY_SCORES,
        delivery,
    )


def _summarize_equipment_presence(
    numbered_df: DataFrame, registered_df: DataFrame
) -> DataFrame:
    """Collect the months each equip was registered in and the deliveries it appears in.

    Like all collected sets in this module, both are bounded in size by the number of months.
    """
    registered_months_df = registered_df.select("equip", month_key().alias("month"))
    return (
        union_by_name([numbered_df.select("equip", "delivery"), registered_months_df])
        .groupBy("equip")
        .agg(
            collect_set("month").alias("months"),
            collect_set("delivery").alias("reported"),
        )
    )


def _find_unique_matches(
    query_df: DataFrame, reference_df: DataFrame, presence_df: DataFrame
) -> DataFrame:
    """Return the unique matching equip, if any, for each queried signature and delivery.

    If several match and exactly one of them is missing from that delivery, that one is chosen.
    """
    deliveries_by_signature_df = query_df.groupBy("signature").agg(
        collect_set("delivery").alias("deliveries")
    )
    candidates_df = lookup_join(
        reference_df, deliveries_by_signature_df, "signature", "inner"
    )
    equip = col("equip")
    unreported_equip = when(~array_contains("reported", col("delivery")), equip)

    def unique_or_null(column: Column) -> Column:
        return when(F.min(column) == F.max(column), F.min(column))

    return (
        lookup_join(candidates_df, presence_df, "equip", "inner")
        .withColumn("delivery", explode("deliveries"))
        .filter(array_contains("months", col("delivery.month")))
        .groupBy("signature", "delivery")
        .agg(
            coalesce(unique_or_null(equip), unique_or_null(unreported_equip)).alias(
                "candidate"
            )
        )
    )


def _select_best_candidates(votes_df: DataFrame) -> DataFrame:
    """Return the candidate for each row_id where exactly one reaches `MIN_CONFIDENCE`."""
    row_window = Window.partitionBy("row_id")
    return (
        votes_df.groupBy("row_id", "candidate")
        .agg(
            F.sum("weight").alias("weight"),
            array_join(sort_array(collect_list("clue")), ",").alias("matched_on"),
        )
        .withColumn("confidence", col("weight") / F.sum("weight").over(row_window))
        .filter(isnotnull("candidate") & (col("confidence") >= MIN_CONFIDENCE))
        .withColumn("is_alone", count("*").over(row_window) == 1)
        .filter("is_alone")
        .select(
            "row_id",
            col("candidate").alias("proposed_equip"),
            "confidence",
            "matched_on",
        )
    )
