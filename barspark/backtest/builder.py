"""Convert JSON payloads from the strategy-builder front end into requests, and results into responses."""

from datetime import datetime

from pyspark.sql import DataFrame

from barspark.backtest.engine import BacktestResult
from barspark.backtest.requests import ACCEPTED, validate
from barspark.backtest.results import TRADE_COLUMNS
from barspark.backtest.rules import is_operator
from barspark.functions.clock import date_of, from_iso_text
from barspark.functions.columns import named_columns, text_literal
from barspark.session import checkpoint
from barspark.settings import DEFAULT_CAPITAL, DEFAULT_SYMBOL, DEFAULT_TIMEFRAME

_BODY_STRING_FIELDS = [
    "name",
    "symbol",
    "timeframe",
    "chart_selection",
    "trade_direction",
    "start",
    "end",
]
_RULE_STRING_FIELDS = ["parameter", "condition", "compare_parameter"]
_SIDES = ["entry", "exit"]

# Leaf fields are read as variants so that their JSON types can be validated instead of being coerced.
_RULE_SCHEMA = f"STRUCT<{', '.join(f'{name} VARIANT' for name in [*_RULE_STRING_FIELDS, 'value'])}>"
BODY_SCHEMA = ", ".join(
    [
        *(f"`{name}` VARIANT" for name in _BODY_STRING_FIELDS),
        *(f"{side}_rules ARRAY<{_RULE_SCHEMA}>" for side in _SIDES),
        "_malformed STRING",
    ]
)
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_malformed')"

# Abbreviated condition names sent by the front end.
_CONDITION_ALIASES = {"eq": "equal", "gt": "greater_than", "lt": "less_than"}
_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

RESPONSE_METRICS = [
    "total_trades",
    "win_rate",
    "total_pnl",
    "total_pnl_pct",
    "max_drawdown_pct",
]


def _is_string_or_null(value: str) -> str:
    return f"coalesce(schema_of_variant({value}), 'VOID') IN ('STRING', 'VOID')"


def _is_number_or_null(value: str) -> str:
    return f"coalesce(schema_of_variant({value}), 'VOID') RLIKE '^(BIGINT|DECIMAL|DOUBLE|VOID)'"


def _normalize_text(text: str) -> str:
    return f"nullif(replace(lower(trim(string({text}))), ' ', '_'), '')"


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload into ``fields``, flagging it ``readable`` if it is a single JSON object with valid types."""
    rule_type_checks = [
        "rule IS NOT NULL",
        *(_is_string_or_null(f"rule.{name}") for name in _RULE_STRING_FIELDS),
        _is_number_or_null("rule.value"),
    ]
    checks = [
        "fields IS NOT NULL AND fields._malformed IS NULL",
        # from_json ignores content after the first value. Detect it by wrapping the body in an array and checking the length.
        "json_array_length(concat('[', body, ']')) = 1 AND json_array_length(concat('[', body, ',0]')) = 2",
        *(_is_string_or_null(f"fields.`{name}`") for name in _BODY_STRING_FIELDS),
        *(
            f"coalesce(forall(fields.{side}_rules, rule -> {' AND '.join(rule_type_checks)}), true)"
            for side in _SIDES
        ),
    ]
    parsed = payloads.selectExpr(
        "*", f"from_json(body, '{BODY_SCHEMA}', {_STRICT_JSON_OPTIONS}) AS fields"
    )
    return checkpoint(
        parsed.selectExpr("*", f"coalesce({' AND '.join(checks)}, false) AS readable")
    )


def map_rules(parsed: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """Return one normalized condition per rule of a readable payload, flagged ``rejected`` if it cannot be mapped.

    A parameter is either an indicator's catalog display name or an operand name; case and spacing are normalized.
    """
    slug_lookup = (
        catalog_entries.groupBy(*named_columns(name=_normalize_text("display_name")))
        .agg(*named_columns(slug="max_by(slug, entry_no)"))
        .where("name IS NOT NULL")
    )
    stack_args = ", ".join(
        f"'{side}', IF(readable, fields.{side}_rules, NULL)" for side in _SIDES
    )
    alias_cases = " ".join(
        f"WHEN '{alias}' THEN '{canonical}'"
        for alias, canonical in _CONDITION_ALIASES.items()
    )
    return (
        parsed.selectExpr(
            "payload_id", f"stack({len(_SIDES)}, {stack_args}) AS (side, rules)"
        )
        .selectExpr("payload_id", "side", "posexplode(rules) AS (index, rule)")
        .selectExpr(
            "*",
            *(
                f"{_normalize_text(f'rule.{name}')} AS {name}"
                for name in _RULE_STRING_FIELDS
            ),
        )
        .selectExpr(
            "*", f"CASE condition {alias_cases} ELSE condition END AS comparison"
        )
        .join(slug_lookup.toDF("parameter", "left_slug"), "parameter", "left")
        .join(
            slug_lookup.toDF("compare_parameter", "right_slug"),
            "compare_parameter",
            "left",
        )
        .selectExpr(
            "payload_id",
            "side",
            "index + 1 AS case_id",
            "coalesce(left_slug, parameter) AS left_indicator",
            f"IF({is_operator('comparison')}, comparison, NULL) AS operator",
            "coalesce(right_slug, compare_parameter) AS right_indicator",
            "try_cast(rule.value AS DOUBLE) AS right_value",
        )
        .selectExpr("*", "left_indicator IS NULL OR operator IS NULL AS rejected")
    )


def to_requests(
    payloads: DataFrame,
    catalog_entries: DataFrame,
    run_date: datetime,
    default_symbol: str = DEFAULT_SYMBOL,
) -> DataFrame:
    """Return one request per payload, with its ``trade_direction`` and the ``status`` from ``validate``.

    Three additional statuses take precedence: ``unreadable_body``, ``bad_time`` and ``unmapped_rule``.
    """
    parsed = parse_payloads(payloads)
    condition_struct = (
        "struct(left_indicator, operator, right_value, right_indicator, case_id)"
    )
    rules = (
        map_rules(parsed, catalog_entries)
        .groupBy("payload_id")
        .agg(
            *named_columns(
                mapped=f"collect_list({condition_struct}) FILTER (WHERE side = 'entry')",
                unmapped="any(rejected)",
            )
        )
    )
    string_casts = [
        f"string(fields.`{name}`) AS `{name}`" for name in _BODY_STRING_FIELDS
    ]
    body_fields = parsed.selectExpr("payload_id", "readable", *string_casts)

    def parse_timestamp(text: str) -> str:
        return f"IF({text} RLIKE r'{_TIME_PATTERN}', {from_iso_text(text)}, NULL)"

    requests = body_fields.join(rules, "payload_id", "left").selectExpr(
        "payload_id",
        f"coalesce(symbol, {text_literal(default_symbol)}) AS symbol",
        f"coalesce(timeframe, '{DEFAULT_TIMEFRAME}') AS timeframe",
        "coalesce(lower(chart_selection), 'spot') AS series",
        "lower(trade_direction) AS trade_direction",
        f"{parse_timestamp('`start`')} AS start_ts",
        f"{parse_timestamp('`end`')} AS end_ts",
        "coalesce(mapped, array()) AS entry_rules",
        f"double({DEFAULT_CAPITAL}) AS initial_capital",
        """CASE WHEN NOT readable THEN 'unreadable_body'
                WHEN isnull(`start`) != isnull(start_ts) OR isnull(`end`) != isnull(end_ts) THEN 'bad_time'
                WHEN unmapped THEN 'unmapped_rule' END AS fault""",
    )
    validated = validate(requests, run_date)
    return checkpoint(
        validated.selectExpr(
            "* EXCEPT (fault, status)", "coalesce(fault, status) AS status"
        )
    )


def build_responses(requests: DataFrame, result: BacktestResult) -> DataFrame:
    """Return one row per payload with its metrics and nested trades, or nulls and ``success`` false if rejected."""
    trades_expr = f"sort_array(collect_list(struct({', '.join(TRADE_COLUMNS)})))"
    trades = result.trades.groupBy("payload_id").agg(*named_columns(trades=trades_expr))
    successes = result.summary.join(trades, "payload_id", "left").selectExpr(
        "payload_id",
        "true AS success",
        "symbol",
        "timeframe",
        *RESPONSE_METRICS,
        "coalesce(trades, array()) AS trades",
    )
    failures = requests.where(f"NOT {ACCEPTED}").selectExpr(
        "payload_id", "false AS success"
    )
    return successes.unionByName(failures, allowMissingColumns=True)


def paginate_equity_curves(result: BacktestResult) -> DataFrame:
    """Return the equity curves as one array of points per payload and day; a full curve is too large for one row."""
    points_expr = "flatten(sort_array(collect_list(points)))"
    return result.equity_points.groupBy(
        "payload_id", *named_columns(day=date_of())
    ).agg(*named_columns(equity_curve=points_expr))
