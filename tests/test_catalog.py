from collections import Counter, defaultdict

import pytest

from barspark.catalog import entries, queries, template_trading
from barspark.schemas import SERIES_KEY
from barspark.sources.inputs import read_input
from tests.support import assert_same_rows, records, run_reference_sql, values


def test_seed_catalog_is_incremental_and_idempotent(spark, awkward_dir, warehouse):
    entries_df = read_input(spark, awkward_dir, "catalog_entries")
    for predicate in ("entry_no < 3", "entry_no >= 3", "entry_no >= 3"):
        entries.seed_catalog(warehouse, entries_df.where(predicate))
    tables = warehouse.catalog.read(), warehouse.rule_templates.read()

    assert_same_rows(
        entries.summary(*tables), run_reference_sql(awkward_dir, "catalog_seed")
    )
    assert_same_rows(
        entries.list_templates(*tables), run_reference_sql(awkward_dir, "catalog_rules")
    )
    assert values(entries.summary(*tables, category="Trend"), "slug") == ["rsi"]
    assert [
        row.rule_name
        for row in entries.get_indicator_rules(*tables, "macd_line").collect()
    ] == ["weak", "turn"]
    assert entries.get_indicator_rules(*tables, "sma_20").isEmpty()
    with pytest.raises(KeyError):
        entries.get_indicator_rules(*tables, "EMA")


def test_template_scan_covers_all_catalog_pages(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(template_trading, "PAGE_ROWS", 5)
    assert_same_rows(
        queries.template_scan(spark, awkward_dir),
        run_reference_sql(awkward_dir, "template_scan"),
    )


def simulate_reference_trades(bars):
    """Simulate one strategy over time-ordered ``(close, hits by purpose)`` pairs and return summary metrics."""
    side = 0
    entry_price = 1.0
    cash = 1.0
    peak = 1.0
    max_drawdown = 0.0
    equity = 1.0
    pnls = []
    counts = Counter()
    for bar_index, (close, hits) in enumerate(bars):
        return_pct = 100 * side * (close - entry_price) / entry_price
        equity = cash * (1 + return_pct / 100)
        peak = max(peak, equity)
        max_drawdown = max(max_drawdown, 100 * (1 - equity / peak))
        if side == 0:
            if bar_index and close > 0 and all(hits["filter"]):
                side = any(hits["entry_long"]) - any(hits["entry_short"])
                entry_price = close
            continue
        risk_rules_apply = side == 1 or not hits["entry_long"]
        exit_reasons = [
            ("default_stop_exits", not hits["stop_loss"] and return_pct <= -1 + 1e-9),
            (
                "default_target_exits",
                not hits["take_profit"] and return_pct >= 2 - 1e-9,
            ),
            ("stop_exits", risk_rules_apply and any(hits["stop_loss"])),
            ("target_exits", risk_rules_apply and any(hits["take_profit"])),
            ("rule_exits", any(hits["exit_long" if side == 1 else "exit_short"])),
        ]
        if reason := next((name for name, applies in exit_reasons if applies), None):
            counts.update([reason, "long_trades" if side == 1 else "short_trades"])
            pnls.append(round(side * (close - entry_price), 2))
            side, cash = 0, equity
    return {
        "bars": len(bars),
        "total_trades": len(pnls),
        **{
            name: counts[name]
            for name in (
                "long_trades",
                "short_trades",
                "stop_exits",
                "target_exits",
                "rule_exits",
            )
        },
        **{
            name: counts[name]
            for name in ("default_stop_exits", "default_target_exits")
        },
        "win_rate": 100 * sum(pnl > 0 for pnl in pnls) / max(len(pnls), 1),
        "total_pnl": float(sum(pnls)),
        "max_drawdown_pct": max_drawdown,
        "equity_return_pct": 100 * (equity - 1),
    }


@pytest.mark.parametrize(
    ("session", "folder"),
    [
        ("spark", "awkward_dir"),
        ("spark", "sample_dir"),
        ("chunking_spark", "awkward_dir"),
    ],
)
def test_catalog_strategy_backtest_matches_bar_by_bar_simulation(
    request, session, folder
):
    session, folder = request.getfixturevalue(session), request.getfixturevalue(folder)
    key_columns = ["slug", *SERIES_KEY]
    runs = defaultdict(dict)
    for row in sorted(
        records(run_reference_sql(folder, "template_hits")), key=lambda row: row["ts"]
    ):
        _, hits = runs[tuple(row[name] for name in key_columns)].setdefault(
            row["ts"], (row["close"], defaultdict(list))
        )
        hits[row["purpose"]].append(row["hit"])
    total_counts = {
        row["slug"]: row["rule_count"]
        for row in records(run_reference_sql(folder, "catalog_seed"))
    }
    usable_counts = Counter(
        row["slug"] for row in records(run_reference_sql(folder, "usable_templates"))
    )
    template_stats = {
        slug: {"templates": count, "unusable_templates": count - usable_counts[slug]}
        for slug, count in total_counts.items()
    }
    expected = [
        {
            **dict(zip(key_columns, run_key)),
            "status": "traded",
            **template_stats[run_key[0]],
            **simulate_reference_trades(list(bars.values())),
        }
        for run_key, bars in runs.items()
        if total_counts[run_key[0]] == usable_counts[run_key[0]]
        if any(hits["entry_long"] + hits["entry_short"] for _, hits in bars.values())
    ]
    assert all(
        any(row[name] for row in expected)
        for name in ("long_trades", "short_trades", "default_target_exits")
    )
    for slug in total_counts.keys() - {row["slug"] for row in expected}:
        status = (
            "unusable_templates"
            if total_counts[slug] > usable_counts[slug]
            else "no_entry"
        )
        expected.append(
            {
                **dict.fromkeys(expected[0]),
                "slug": slug,
                "status": status,
                **template_stats[slug],
            }
        )
    assert any(
        row["status"] == "unusable_templates" and usable_counts[row["slug"]]
        for row in expected
    )
    assert_same_rows(queries.catalog_strategy_backtest(session, folder), expected)
