"""Flattens the nested source list into the catalog and rule-template tables, and reports on them.

A slug may appear more than once, with later entries acting as revisions. The latest entry supplies its
metadata, but rules from earlier entries are retained unless a later rule has the same purpose and name.
"""

from pyspark.sql import DataFrame

from barspark.backtest.rules import (
    is_known_operand,
    normalize_operand_name,
    operands_of,
)
from barspark.functions.columns import named_columns
from barspark.operators.merge import get_latest_records
from barspark.sources.warehouse import Warehouse

TEMPLATE_KEY = ["slug", "purpose", "rule_name"]
_TEMPLATE_VALUES = [
    "left_operand",
    "operator",
    "right_operand",
    "right_value",
    "logic_notes",
    "priority",
]


def indicators(entries: DataFrame) -> DataFrame:
    """Return one catalog row per slug, taken from its latest entry."""
    metadata = entries.selectExpr(
        "slug",
        "display_name",
        "category",
        "indicator_type",
        "description",
        "coalesce(default_params, '{}') AS default_params",
        "coalesce(precompute, false) AS precompute",
        "coalesce(implementation_status, 'planned') AS implementation_status",
        "entry_no AS sort_order",
    )
    return get_latest_records(metadata, ["slug"], "sort_order")


def templates(entries: DataFrame) -> DataFrame:
    """Return the latest rule template per slug, purpose and name, with its 1-based list position as ``priority``."""
    exploded_rules = (
        entries.selectExpr("slug", "entry_no", "posexplode(rules) AS (index, rule)")
        .selectExpr("slug", "entry_no", "index + 1 AS priority", "rule.*")
        .dropna(subset=["purpose", "rule_name"])
    )
    return get_latest_records(
        exploded_rules, TEMPLATE_KEY, "struct(entry_no, priority)"
    ).select(*TEMPLATE_KEY, *_TEMPLATE_VALUES)


def seed_catalog(warehouse: Warehouse, entries: DataFrame) -> None:
    """Upsert the catalog, then the rule templates, so an interrupted run cannot leave orphaned templates."""
    warehouse.catalog.upsert(indicators(entries))
    warehouse.rule_templates.upsert(templates(entries))
    orphan = (
        warehouse.rule_templates.read()
        .join(warehouse.catalog.read(), "slug", "left_anti")
        .first()
    )
    if orphan is not None:
        raise RuntimeError(
            f"a rule template refers to {orphan.slug!r}, which is not in the catalog"
        )


def summary(
    catalog: DataFrame, rules: DataFrame, category: str | None = None
) -> DataFrame:
    """Return the catalog with each indicator's ``rule_count``, optionally filtered by category."""
    if category is not None:
        catalog = catalog.where(catalog.category == category)
    rule_counts = rules.groupBy("slug").agg(*named_columns(rule_count="count(*)"))
    return catalog.join(rule_counts, "slug", "left").fillna({"rule_count": 0})


def list_templates(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the templates with their indicator's display name, numbered by priority within each indicator."""
    rule_no_expr = "row_number() OVER (PARTITION BY slug ORDER BY priority, purpose, rule_name) AS rule_no"
    enriched_rules = rules.join(catalog.select("slug", "display_name"), "slug")
    return enriched_rules.selectExpr(
        *TEMPLATE_KEY, "display_name", *_TEMPLATE_VALUES, rule_no_expr
    )


def get_indicator_rules(catalog: DataFrame, rules: DataFrame, slug: str) -> DataFrame:
    """Return one indicator's templates in priority order; raise ``KeyError`` if there is no such indicator."""
    indicator = catalog.where(catalog.slug == slug)
    if indicator.isEmpty():
        raise KeyError(f"unknown indicator: {slug!r}")
    return list_templates(indicator, rules).orderBy("rule_no")


def statistics(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Count indicators, implemented indicators and templates per category; the grand total has a null category."""
    aggregations = named_columns(
        indicators="count(*)",
        implemented="count_if(implementation_status = 'implemented')",
        templates="sum(rule_count)",
    )
    return summary(catalog, rules).rollup("category").agg(*aggregations)


def operand_coverage(rules: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the templates and requests that reference each operand, and flag whether it is computable."""
    operands_expr = f"array_distinct(array({normalize_operand_name('left_operand')}, {normalize_operand_name('right_operand')}))"
    template_operands = rules.selectExpr(
        f"explode({operands_expr}) AS operand", "true AS in_template"
    ).dropna()
    request_operands = requests.selectExpr(
        "concat(entry_rules, exit_rules) AS rules"
    ).selectExpr(f"explode({operands_of('rules')}) AS operand", "false AS in_template")
    aggregations = named_columns(
        known=is_known_operand("operand"),
        templates="count_if(in_template)",
        requests="count_if(NOT in_template)",
    )
    return (
        template_operands.unionByName(request_operands)
        .groupBy("operand")
        .agg(*aggregations)
    )
