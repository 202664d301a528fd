"""Custom JSON fields on individual bars. Updates are shallow-merged: each top-level field takes its latest value."""

from pyspark.sql import DataFrame

from barspark.functions.columns import named_columns
from barspark.functions.json_text import (
    member_json,
    member_name,
    split_members,
    unquote_json,
)
from barspark.schemas import INDICATOR_KEY
from barspark.sources.warehouse import Warehouse


def _explode_update_fields(updates: DataFrame) -> DataFrame:
    """Explode each update into one row per JSON member. An empty payload yields one row with a null member."""
    member_expr = f"explode_outer({split_members('payload')}) AS member"
    return updates.selectExpr(*INDICATOR_KEY, "updated_at", "update_id", member_expr)


def _explode_stored_fields(extensions: DataFrame) -> DataFrame:
    inline_expr = f"inline_outer(arrays_zip(update_ids, {split_members('payload')})) AS (update_id, member)"
    return extensions.selectExpr(*INDICATOR_KEY, "updated_at", inline_expr)


def _get_latest_fields(members: DataFrame) -> DataFrame:
    """Collect the latest version of each field into one ``fields`` array per bar, sorted by name."""
    return (
        members.groupBy(*INDICATOR_KEY, *named_columns(field=member_name("member")))
        .agg(
            *named_columns(
                latest="max(struct(update_id, member))", updated_at="max(updated_at)"
            )
        )
        .groupBy(*INDICATOR_KEY)
        .agg(
            *named_columns(
                fields="""sort_array(collect_list(struct(field, latest.update_id, latest.member))
                                     FILTER (WHERE field IS NOT NULL))""",
                updated_at="max(updated_at)",
            )
        )
    )


def merge_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Merge updates into the extension table.

    The table stores each field's update ID, so the merge is idempotent and handles late or out-of-order batches.
    """

    def apply_updates(existing: DataFrame) -> DataFrame:
        return _get_latest_fields(
            _explode_stored_fields(existing).unionByName(
                _explode_update_fields(updates)
            )
        ).selectExpr(
            *INDICATOR_KEY,
            "concat('{', array_join(fields.member, ','), '}') AS payload",
            "fields.update_id AS update_ids",
            "updated_at",
        )

    table = warehouse.extensions
    table.rewrite(table.partitions_of(updates), apply_updates)


def explode_extension_fields(extensions: DataFrame) -> DataFrame:
    """Return one row per bar and field. An empty payload yields one row with null field columns."""
    return _explode_stored_fields(extensions).selectExpr(
        *INDICATOR_KEY,
        f"{member_name('member')} AS field",
        f"{unquote_json(member_json('member'))} AS field_value",
        "update_id",
    )


def collect_extension_data(df: DataFrame) -> DataFrame:
    """Return one sorted ``extension_data`` array per bar, from either the extension table or raw updates."""
    members = (
        _explode_update_fields(df)
        if "update_id" in df.columns
        else _explode_stored_fields(df)
    )
    entry_expr = f"struct(entry.field, {unquote_json(member_json('entry.member'))} AS field_value)"
    return _get_latest_fields(members).selectExpr(
        *INDICATOR_KEY, f"transform(fields, entry -> {entry_expr}) AS extension_data"
    )
