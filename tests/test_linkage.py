"""Tests for record linkage of equipment numbers, substation names and unnumbered rows."""

import pytest
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    mode,
    pmod,
    substring_index,
    translate,
    when,
    xxhash64,
)

from gridtriage.linkage import queries, sql
from gridtriage.linkage.serials import build_hub_edges
from gridtriage.linkage.substations import build_name_pairs
from gridtriage.linkage.unnumbered import apply_proposals, propose_equipment
from gridtriage.sources.exports import read_sources
from gridtriage.sources.schemas import CUSTOMER_TABLE, REGISTER_TABLE, SURVEY_TABLE
from tests.support import (
    assert_matches_sql,
    row_multiset,
    largest_task_share,
    with_file_month,
    get_sample_dir,
    make_query_sql_params,
    write_exports,
)

DIGITS, LETTERS = "0123456789", "abcdefghij"


@pytest.mark.parametrize("query, expected", make_query_sql_params(queries, sql))
def test_job_matches_reference_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), expected, data_dir)


def test_names_are_linked_only_within_same_month_over_long_history(spark, tmp_path):
    survey_row = {"equip": 1, "subst": "ash rd"}
    exports = {
        SURVEY_TABLE: with_file_month(2010, 1, survey_row)
        + with_file_month(2022, 1, survey_row),
        CUSTOMER_TABLE: [
            *with_file_month(2010, 1, {"equip": 1, "substation": "ASH ROAD"}),
            *with_file_month(2010, 2, {"equip": 1, "substation": "A MONTH LATER"}),
            *with_file_month(2011, 1, {"equip": 1, "substation": "A YEAR LATER"}),
            *with_file_month(2022, 1, {"equip": 1, "substation": "ASH ROAD"}),
        ],
    }
    crosswalk_df = queries.substation_crosswalk(
        spark, write_exports(tmp_path, **exports)
    )
    assert row_multiset(crosswalk_df) == row_multiset([("ASH RD", "ASH ROAD", 1, 1)])


def test_unnumbered_rows_are_matched_across_feeds_and_spellings(spark, tmp_path):
    def make_customer_row(equip, substation, description):
        return {
            "equip": equip,
            "substation": substation,
            "asset_dx": description,
            "primary_voltage": "69",
        }

    def make_survey_row(equip, substation, description):
        return {
            "equip": equip,
            "subst": substation,
            "bank_dx": description,
            "high_side_voltage": "69KV",
        }

    numbered_rows = [
        make_survey_row(1, "Elan Jct.", "BK 1"),
        make_survey_row(2, "Elan Jct.", "BK 2"),
        make_survey_row(3, "RETIRED TAP", "BK 5"),
    ]
    unnumbered_rows = [
        *[make_customer_row(None, " ÉLAN JUNCTION", "POWER TRANSFORMER #2 3PH")] * 2,
        make_customer_row(None, "ELAN JUNCTION", "either"),
        make_customer_row(None, "RETIRED TAP", "XFMR #5"),
        make_customer_row(None, None, None),
    ]
    exports = {
        SURVEY_TABLE: with_file_month(2022, 8, *numbered_rows),
        CUSTOMER_TABLE: with_file_month(2022, 10, *unnumbered_rows),
        REGISTER_TABLE: with_file_month(2022, 8, {"equip": 3})
        + with_file_month(2022, 9, *numbered_rows[:2]),
    }
    proposals_df = queries.proposed_equipment(spark, write_exports(tmp_path, **exports))
    assert row_multiset(proposals_df.select("description", "proposed_equip")) == {
        ("POWER TRANSFORMER #2 3PH", 2): 2,
        ("either", None): 1,
        ("XFMR #5", None): 1,
        (None, None): 1,
    }
    customers_df = read_sources(spark, str(tmp_path)).customers
    filled_df = apply_proposals(customers_df, CUSTOMER_TABLE, proposals_df)
    assert row_multiset(filled_df.drop("equip")) == row_multiset(
        customers_df.drop("equip")
    )
    assert row_multiset(filled_df["asset_dx", "equip"]) == row_multiset(
        proposals_df["description", "proposed_equip"]
    )


def test_skewed_equipment_and_serial_keys_are_spread_across_tasks(
    spark, as_if_large, configure
):
    # Use more shuffle partitions than salt buckets so that few buckets hash to the same task.
    configure({"spark.sql.shuffle.partitions": "48"})
    large_df = spark.range(0, 600_000, numPartitions=2)
    key_exprs = ["1L AS equip", "2022 AS file_year", "1 AS file_month"]
    survey_df = spark.range(1).selectExpr(*key_exprs, "'ASH RD' AS subst")
    pairs_df = build_name_pairs(
        survey_df, large_df.selectExpr(*key_exprs, "string(id) AS substation")
    )
    _, edges_df = build_hub_edges(
        large_df.selectExpr("id AS equip", "'SHARED' AS serial")
    )
    assert largest_task_share(pairs_df) < 0.3 and largest_task_share(edges_df) < 0.3


@pytest.mark.parametrize("draw, with_collective", [(0, False), (7, True)])
def test_masked_equipment_numbers_are_recovered_with_high_precision_and_recall(
    spark, draw, with_collective
):
    customers_df, survey_df, register_df, _ = read_sources(
        spark, get_sample_dir("sf0.01")
    )
    skewed_key = customers_df.agg(mode("equip")).first()[0]

    def mask_equipment_numbers(df, voltage_col: str):
        # Append the true number to the voltage, encoded as letters so that matching cannot use it.
        sample_hash = xxhash64(lit(voltage_col), "equip", "file_year", "file_month")
        # Sample the skewed key per row; sampling per month would mask all of its rows or none.
        row_hash = xxhash64(*df.columns) if with_collective else lit(draw + 1)
        sample_hash = when(col("equip") == skewed_key, row_hash).otherwise(sample_hash)
        is_masked = (
            (pmod(sample_hash, lit(30)) == draw)
            & isnotnull("equip")
            & isnotnull(voltage_col)
        )
        encoded_equip = translate(col("equip").cast("string"), DIGITS, LETTERS)
        tagged_voltage = when(
            is_masked, concat_ws("|", voltage_col, encoded_equip)
        ).otherwise(col(voltage_col))
        return df.withColumns(
            {voltage_col: tagged_voltage, "equip": when(~is_masked, col("equip"))}
        )

    proposals_df = propose_equipment(
        mask_equipment_numbers(customers_df, "primary_voltage"),
        mask_equipment_numbers(survey_df, "high_side_voltage"),
        register_df,
    ).filter(col("voltage").contains("|"))
    true_equip = translate(substring_index("voltage", "|", -1), LETTERS, DIGITS).cast(
        "bigint"
    )
    num_masked, num_proposed, num_correct = proposals_df.agg(
        count("*"),
        count("proposed_equip"),
        count_if(col("proposed_equip") == true_equip),
    ).first()
    print(f"{num_masked} hidden, {num_proposed} answered, {num_correct} right")
    assert (
        num_masked > 500
        and num_correct >= 0.9 * num_masked
        and num_correct >= 0.99 * num_proposed
    )
