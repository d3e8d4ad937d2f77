"""Build the country-to-GDP-tier lookup table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daycast.functions.numeric import finite_or_null
from daycast.operators.joins import upsert_lookup
from daycast.operators.quantiles import QUARTILES, assign_tier

GDP_YEAR = 2020

# Seed rows for the overrides table, as (country, manual tier, alias). They cover countries that are
# missing from the public GDP dataset or that app stores name differently.
DEFAULT_OVERRIDES = (
    ("Bosnia & Herzegovina", 2, None),
    ("Congo - Brazzaville", 0, None),
    ("Eritrea", 0, None),
    ("Hong Kong (China)", None, "Hong Kong"),
    ("Macedonia", 2, None),
    ("Myanmar (Burma)", None, "Myanmar"),
    ("Taiwan", 3, None),
    ("Venezuela", 0, None),
    ("Yemen", 0, None),
)


def compute_gdp_tiers(gdp_df: DataFrame, year: int = GDP_YEAR) -> DataFrame:
    """Assign each entity its GDP per capita quartile, 0 to 3. The window holds only one row per country."""
    gdp_per_capita = finite_or_null("gdp_pc")
    edges = F.percentile(gdp_per_capita, list(QUARTILES.values())).over(
        Window.partitionBy("gdp_year")
    )
    with_edges_df = gdp_df.filter(F.col("gdp_year") == year).withColumn("edges", edges)
    return with_edges_df.select(
        F.col("entity").alias("country"),
        assign_tier(gdp_per_capita, F.col("edges")).alias("gdp_value"),
    )


def _resolve_overrides(tiers_df: DataFrame, overrides_df: DataFrame) -> DataFrame:
    alias_targets_df = tiers_df.select(
        F.col("country").alias("alias_of"), F.col("gdp_value").alias("alias_tier")
    )
    return overrides_df.join(alias_targets_df, "alias_of", "left").select(
        "country",
        "alias_of",
        F.coalesce("manual_tier", "alias_tier").alias("gdp_value"),
        F.when(F.col("manual_tier").isNull(), "alias")
        .otherwise("manual")
        .alias("origin"),
    )


def apply_overrides(tiers_df: DataFrame, overrides_df: DataFrame) -> DataFrame:
    """Upsert manually maintained tiers and aliases, and record each row's ``origin``.

    An alias copies the computed tier of its target, never an overridden one. Overrides that resolve to
    a null tier are ignored.
    """
    updates_df = (
        _resolve_overrides(tiers_df, overrides_df)
        .filter(F.col("gdp_value").isNotNull())
        .drop("alias_of")
    )
    return upsert_lookup(
        tiers_df.withColumn("origin", F.lit("computed")), updates_df, ["country"]
    )


def unresolved_aliases(tiers_df: DataFrame, overrides_df: DataFrame) -> DataFrame:
    """Return the aliases that have no effect because their target has no tier."""
    is_unresolved = F.col("gdp_value").isNull() & F.col("alias_of").isNotNull()
    return (
        _resolve_overrides(tiers_df, overrides_df)
        .filter(is_unresolved)
        .select("country", "alias_of")
    )
