"""Fuzzy-match country dimension members to find likely spelling variants of the same name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ladderflow.operators.components import connected_components
from ladderflow.operators.frames import aliased_columns
from ladderflow.operators.lookup import join_lookup
from ladderflow.session import materialize, materialize_with_count


def normalize_name(name_sql: str) -> str:
    """Return SQL that converts a name to lowercase NFC, replaces ``&`` with ``and``, and trims and collapses spaces.

    Spark has no function for Unicode NFC, but ships the ICU library for its collations.
    """
    nfc_sql = f"reflect('com.ibm.icu.text.Normalizer', 'compose', {name_sql}, false)"
    return f"trim(regexp_replace(replace(lower({nfc_sql}), '&', 'and'), ' +', ' '))"


def group_similar_country_names(countries: DataFrame, facts: DataFrame) -> DataFrame:
    """Assign each country to a group of similar names, with the group's size and total prediction count.

    Two countries are linked if the edit distance between their normalized names is at most one.
    Each group is a connected component of the resulting graph.
    """
    normalized_df, country_count = materialize_with_count(
        countries.selectExpr(
            "country_id",
            "country_name",
            f"{normalize_name('country_name')} AS spelling",
        )
    )

    def join_on_key(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        return join_lookup(
            df, lookup_df, [key], lookup_rows=country_count, spread_by="country_id"
        )

    spellings_df = normalized_df.groupBy("spelling").agg(
        F.min("country_id").alias("node")
    )
    components_df = spellings_df.join(
        connected_components(_build_edit_distance_edges(spellings_df)), "node", "left"
    )
    prediction_counts_df = facts.groupBy("country_id").agg(
        count("*").alias("predictions")
    )
    grouped_df = join_on_key(
        normalized_df,
        components_df.selectExpr("spelling", "coalesce(component, node) AS group_id"),
        "spelling",
    )
    grouped_df = materialize(
        grouped_df.join(prediction_counts_df, "country_id", "left")
    )
    agg_exprs = {
        "group_size": "count(*)",
        "group_predictions": "coalesce(sum(predictions), 0)",
    }
    group_totals_df = grouped_df.groupBy("group_id").agg(*aliased_columns(agg_exprs))
    return join_on_key(grouped_df, group_totals_df, "group_id").select(
        "country_id", "country_name", "group_id", *agg_exprs
    )


def _build_edit_distance_edges(spellings: DataFrame) -> DataFrame:
    """Build edges that connect all spellings within edit distance one, without pairwise comparison.

    Each spelling generates two blocking keys per character position: one with that character
    deleted and one with nothing deleted. Two spellings share a key, including its position, exactly
    when they differ by one substitution or insertion, so it is enough to link each to the key's
    lowest node. A key is shared by at most one spelling per code point, and is hashed so that its
    shuffle size doesn't depend on the length of the name.
    """
    variant_sql = "left(spelling, place) || substring(spelling, place + dropped + 1)"
    blocking_keys_df = (
        spellings.selectExpr("*", "explode(sequence(0, length(spelling))) AS place")
        .selectExpr("*", "explode(array(0, 1)) AS dropped")
        .selectExpr("node", "place", f"unhex(sha1({variant_sql})) AS rest")
    )
    return blocking_keys_df.select(
        "node", F.min("node").over(Window.partitionBy("rest", "place")).alias("lowest")
    )
