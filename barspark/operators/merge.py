"""Keyed merges: deduplication by latest version, and column-wise upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barspark.functions.clock import month_number
from barspark.functions.columns import named_columns
from barspark.operators.lookup import with_join_hint


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Rows with equal key and version must be duplicates.

    Uses an aggregation instead of a window, so partial aggregation shrinks skewed keys before the shuffle.
    """
    agg_exprs = {
        name: f"max_by({name}, {version_col})"
        for name in df.columns
        if name not in keys
    }
    return df.groupBy(*keys).agg(*named_columns(**agg_exprs))


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``source_df``, which must have unique keys, into ``target_df`` column by column.

    Source values overwrite target values, even when null. Columns missing from the source keep their
    target value, and are null for inserted rows.
    """
    update_cols = [name for name in source_df.columns if name not in keys]
    unknown_cols = [name for name in update_cols if name not in target_df.columns]
    if unknown_cols:
        raise ValueError(f"the table has no columns named: {', '.join(unknown_cols)}")
    updates_df = source_df.selectExpr(
        *keys, f"struct({', '.join(update_cols)}) AS _new"
    )
    merge_exprs = [
        (
            f"IF(_new IS NULL, {name}, _new.{name}) AS {name}"
            if name in update_cols
            else name
        )
        for name in target_df.columns
    ]
    return target_df.join(updates_df, list(keys), "full").selectExpr(*merge_exprs)


def with_upsert_outcome(
    merged_df: DataFrame,
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Label each row of an upsert result as ``inserted``, ``updated`` or ``kept``. ``keys`` must include ``ts``.

    Rows whose series and month are absent from the pre-upsert ``target_df`` must be inserts, so they skip the shuffle.
    """
    month_keys = [*(name for name in keys if name != "ts"), "_month"]
    month_expr = f"{month_number()} AS _month"
    target_months_df = (
        target_df.selectExpr("*", month_expr)
        .select(*month_keys)
        .distinct()
        .selectExpr("*", "true AS _known")
    )
    flagged_df = merged_df.selectExpr("*", month_expr).join(
        with_join_hint(target_months_df), month_keys, "left"
    )
    is_new_month = " AND ".join(
        ["_known IS NULL", *(f"{name} IS NOT NULL" for name in keys)]
    )

    target_keys_df = target_df.selectExpr(*keys, "true AS _stored")
    source_keys_df = source_df.selectExpr(*keys, "true AS _sent")
    outcome_expr = "CASE WHEN _sent IS NULL THEN 'kept' WHEN _stored THEN 'updated' ELSE 'inserted' END"
    upserted_keys_df = source_keys_df.join(target_keys_df, list(keys), "left")
    joined_df = flagged_df.where(f"NOT ({is_new_month})").join(
        upserted_keys_df, list(keys), "left"
    )
    inserted_df = flagged_df.where(is_new_month).selectExpr(
        *merged_df.columns, "'inserted' AS outcome"
    )
    return joined_df.selectExpr(*merged_df.columns, f"{outcome_expr} AS outcome").union(
        inserted_df
    )
