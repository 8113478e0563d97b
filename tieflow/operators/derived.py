"""Edge tables derived from transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieflow.operators.edges import valid_edges
from tieflow.plans.checkpoints import checkpoint
from tieflow.plans.ordering import top_n_per_group
from tieflow.plans.pairs import generate_pairs_within_groups


def co_occurrences(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return one ``(src, dst)`` edge per item pair per basket. Very large baskets are split across tasks."""
    basket_items = checkpoint(df.select(basket_col, item_col).dropna().distinct()).df
    return generate_pairs_within_groups(basket_items, [basket_col], item_col).select(
        "src", "dst"
    )


def top_partners_by_volume(transactions: DataFrame, count: int) -> DataFrame:
    """Link each ``src`` to its top ``count`` other ``dst`` by total ``volume``, breaking ties by smaller id."""
    volumes = (
        valid_edges(transactions)
        .where("src <> dst")
        .groupBy("src", "dst")
        .agg(F.expr("sum(volume) AS volume"))
    )
    return top_n_per_group(volumes, ["src"], [F.desc("volume"), "dst"], count).select(
        "src", "dst"
    )
