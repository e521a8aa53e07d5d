"""Match rules: combinations of attributes that can identify a row's equipment.

Attributes are normalized to tolerate abbreviations, misspellings and wording differences between
the two raw feeds. Rows that agree on a rule's attributes get the same signature, so they can be
matched with an equi-join.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnotnull,
    lit,
    regexp_replace,
    regexp_substr,
    soundex,
    translate,
    trim,
    upper,
    when,
    xxhash64,
)

from gridtriage.functions import nameplate
from gridtriage.functions.conditions import all_of
from gridtriage.functions.text import (
    clean_name,
    empty_to_null,
    first_decimal,
    whole_number,
)
from gridtriage.operators.reshape import explode_variants


class MatchRule(NamedTuple):
    weight: int
    attributes: tuple[str, ...]


MATCH_RULES = {
    "serial": MatchRule(8, ("serial",)),
    "site_unit_voltage": MatchRule(4, ("site_key", "kind", "unit", "kv")),
    "site_unit": MatchRule(2, ("site_key", "unit")),
    "site_size": MatchRule(2, ("site_key", "kv", "size")),
    "wording_size": MatchRule(2, ("wording", "kv", "size")),
    "similar_site_unit": MatchRule(1, ("site_sound", "kind", "unit", "kv")),
    "site_voltage": MatchRule(1, ("site_key", "kv")),
}

# Source columns for the match attributes. Columns missing from a feed are null.
DESCRIPTIVE_COLUMNS = ("site", "description", "voltage", "serial_num")
NAMEPLATE_COLUMNS = ("secondary_voltage", "base_nameplate_kva", "const_yr")

# Leading words that identify a standard transformer in either feed's descriptions.
TRANSFORMER_WORDS = ("POWER", "TRANSFORMER", "XFMR", "BANK", "BK")
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ"
PLAIN = "AAAAAACEEEEIIIINOOOOOUUUUY"


def build_match_signatures(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per input row and match rule whose attributes are all non-null.

    The output has `passthrough_cols`, `clue` (the rule name), `weight` and `signature`.
    """

    def build_signature(name: str, rule: MatchRule) -> Column:
        has_all_attributes = all_of(map(isnotnull, rule.attributes))
        return when(has_all_attributes, xxhash64(lit(name), *rule.attributes))

    exploded_rules = explode_variants(
        {"clue": name, "weight": rule.weight, "signature": build_signature(name, rule)}
        for name, rule in MATCH_RULES.items()
    )
    return (
        df.withColumns(_normalized_attributes())
        .select(*passthrough_cols, exploded_rules)
        .filter(isnotnull("signature"))
    )


def _normalized_attributes() -> dict[str, Column]:
    site = translate(clean_name("site"), ACCENTED, PLAIN)
    site_words = trim(regexp_replace(site, r"[^\p{L}\p{N}]+", " "))
    first_word = upper(regexp_substr("description", lit(r"\p{L}+")))
    kva_and_year = concat(
        nameplate.parse_rated_kva(), lit(" of "), whole_number("const_yr")
    )
    return {
        "serial": nameplate.clean_serial_number(),
        # Reduce words after the first to their initials, so 'ASH JUNCTION' matches 'Ash Jct.'.
        "site_key": empty_to_null(regexp_replace(site_words, r"( \p{L})\p{L}+", "$1")),
        "site_sound": soundex(site),
        # Match other equipment types by prefix: 'REGULATOR' and 'REG', 'MOBILE UNIT' and 'MOB'.
        "kind": when(first_word.isin(*TRANSFORMER_WORDS), "").otherwise(
            first_word.substr(1, 3)
        ),
        "unit": first_decimal("description"),
        "wording": clean_name("description"),
        "kv": first_decimal("voltage"),
        "size": coalesce(
            first_decimal("secondary_voltage").cast("string"), kva_and_year
        ),
    }
