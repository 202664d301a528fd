"""Small versions of all input tables, covering the edge cases and data quality issues found in real feeds.

All data is synthetic, including the malformed CSV lines and request bodies.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from barspark.schemas import STANDARD_INDICATORS
from tests.support import (
    MONDAY,
    make_arrow_table,
    bar,
    make_feed_row,
    make_request,
    rule,
)

HOT = "KAVRIX"
EDGE_CASE_SYMBOLS = [
    "A&B/C",
    "ÖL 30",
    " padded ",
    "",
    "007",
    "a%20b=c",
    "__HIVE_DEFAULT_PARTITION__",
    "it's",
    "L" * 300,
]
NAN = float("nan")


def at(month_day, time_of_day="09:15"):
    return datetime.fromisoformat(f"2025-{month_day}T{time_of_day}")


def _make_timestamps(first_day, days, per_day, minutes=5):
    start = at(first_day)
    return [
        start + timedelta(days=day, minutes=minutes * slot)
        for day in range(days)
        for slot in range(per_day)
    ]


def _random_walk_bars(rng, timestamps, price, swing=0.006, **fields):
    """Generate bars whose prices follow a random walk with a tick size of 0.05."""

    def round_to_tick(value):
        return round(round(value * 20) / 20, 2)

    bars = []
    for ts in timestamps:
        open_price = price
        price = round_to_tick(price * (1 + rng.gauss(0, swing)))
        high = max(open_price, price) + rng.randrange(6) / 20
        low = min(open_price, price) - rng.randrange(6) / 20
        candle = {
            "open": open_price,
            "high": round_to_tick(high),
            "low": round_to_tick(low),
            "volume": rng.randrange(500),
        }
        bars.append(bar(ts, price, **{**candle, **fields}))
        price = round_to_tick(price + rng.choice([-0.1, 0, 0, 0.1]))
    return bars


def ohlc_bars(rng):
    hot_key_bars = _random_walk_bars(
        rng,
        [ts for ts in _make_timestamps("05-27", 37, 9) if rng.random() > 0.06],
        200.0,
        symbol=HOT,
    )
    hot_key_bars[150]["ingested_at"] = at("07-02")
    anomalous = _random_walk_bars(
        rng, _make_timestamps("06-29", 4, 30), 50.0, symbol="A&B/C"
    )
    anomalous[0].update(high=anomalous[0]["low"] - 0.5, low=anomalous[0]["high"])
    anomalous[30].update(volume=-40)
    anomalous[45].update(close=anomalous[45]["close"] * 3)
    anomalous[70].update(open=0.0, high=0.0, low=-0.0, close=-0.0)
    halted = _random_walk_bars(
        rng, _make_timestamps("06-28", 4, 35), 80.0, symbol="ÖL 30", volume=0
    )
    for row in (*halted[:25], *halted[60:130]):
        row.update(open=80.1, high=80.1, low=80.1, close=80.1)
    negative_price_bars = _random_walk_bars(
        rng, _make_timestamps("06-29", 3, 20), 10.0, swing=0.01, symbol="OIL"
    )
    for index in (12, 35):
        negative_price_bars[index].update(low=-30.0, close=-25.0)

    contracts = []
    for series in ("f_250731", "c_250731_200", "p_250731_200"):
        for row in _random_walk_bars(
            rng,
            _make_timestamps("06-29", 3, 25),
            20.0,
            swing=0.01,
            symbol=HOT,
            series=series,
        ):
            open_interest = rng.choice([None, 100, 110, 120, 130, 140])
            delta = (
                None if series[0] == "f" or rng.random() < 0.1 else rng.uniform(-1, 1)
            )
            contracts += (
                [{**row, "open_interest": open_interest, "delta": delta}]
                if rng.random() > 0.05
                else []
            )

    base_bars = _random_walk_bars(
        rng, _make_timestamps("06-20", 6, 6, minutes=60), 100.0, symbol="LEAD"
    )
    correlated = [
        {
            **row,
            "symbol": symbol,
            "close": row["close"] * scale + rng.choice([0, 0.05]) * scale,
        }
        for symbol, scale, rows in (
            ("lead", 2, base_bars[:26]),
            ("Éclair", 3, base_bars[10:]),
        )
        for row in rows
    ]
    constant = [{**row, "symbol": "STILL", "close": 7.0} for row in base_bars]
    edge_case_bars = [
        bar(at("06-30", "09:20"), 5.0, symbol=symbol)
        for symbol in EDGE_CASE_SYMBOLS[2:]
    ]
    edge_case_bars += [
        bar(ts, 200.0, symbol=HOT)
        for ts in (
            at("06-10", "09:17:30.5"),
            at("06-11", "08:00"),
            at("06-12", "15:25"),
        )
    ]
    edge_case_bars += [
        bar(ts, 9.0, symbol="007")
        for ts in (
            datetime(2020, 6, 1, 9, 15),
            at("03-09", "02:30"),
            at("07-05", "00:00"),
        )
    ]
    minute_bars = _random_walk_bars(
        rng,
        _make_timestamps("06-30", 2, 23, minutes=1),
        200.0,
        symbol=HOT,
        timeframe="1m",
    )
    hourly_bars = _random_walk_bars(
        rng,
        _make_timestamps("06-30", 2, 6, minutes=60),
        200.0,
        symbol=HOT,
        timeframe="1h",
    )
    return [
        *hot_key_bars,
        *anomalous,
        *halted,
        *negative_price_bars,
        *contracts,
        *base_bars,
        *correlated,
        *constant,
        *edge_case_bars,
        *minute_bars,
        *hourly_bars,
    ]


def upstream_bars(rng, stored_bars):
    recent = [
        row for row in stored_bars if row["ts"] >= at("07-01") and rng.random() < 0.5
    ]
    new_bars = _random_walk_bars(
        rng, _make_timestamps("07-03", 2, 12), 190.0, symbol=HOT
    )
    new_bars += _random_walk_bars(
        rng, _make_timestamps("04-30", 2, 6), 30.0, symbol="NEW"
    )
    new_bars += _random_walk_bars(
        rng,
        _make_timestamps("07-03", 1, 17, minutes=1),
        190.0,
        symbol=HOT,
        timeframe="1m",
    )
    new_bars += [
        bar(at("07-03"), 5.0, symbol=symbol)
        for symbol in (*EDGE_CASE_SYMBOLS, "kavrix")
    ]
    boundary_timestamps = [
        datetime(2020, 7, 5, 23, 55),
        datetime(2020, 7, 6),
        at("07-05", "00:00"),
        at("06-14", "00:05"),
    ]
    new_bars += [bar(ts, 60.0, symbol="OIL") for ts in boundary_timestamps]
    corrections = [
        {**row, "close": row["close"] + 0.05, "open": 1.0}
        for row in rng.sample(recent + new_bars, 30)
    ]
    fields = ["symbol", "timeframe", "series", "open", "high", "low", "close", "volume"]
    incomplete = [
        {**row, field: None} for field in fields for row in rng.sample(new_bars, 3)
    ]
    rows = [
        {
            **make_feed_row(row_id, row["ts"], 0),
            **row,
            "received_at": at("07-01") + timedelta(minutes=rng.randrange(5000)),
        }
        for row_id, row in enumerate(
            [*incomplete[::2], *recent, *new_bars, *corrections, *incomplete[1::2]], -3
        )
    ]
    return rows + rng.sample(rows, 25)


def csv_lines(rng):
    formatters = [
        lambda ts: f"{ts:%Y-%m-%dT%H:%M:%S}.000000Z",
        lambda ts: f'"{ts:%Y-%m-%dT%H:%M:%S}Z"',
        lambda ts: f"{ts:%Y-%m-%d %H:%M:%S}",
        lambda ts: str((ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)),
    ]
    files = {
        "a.csv": ["symbol,timestamp,open,high,low,close,volume"],
        "b.csv": ['"symbol","timestamp"'],
    }
    minute_bars = _random_walk_bars(
        rng, _make_timestamps("06-29", 5, 70, minutes=1), 200.0, symbol=HOT
    )
    minute_bars += _random_walk_bars(
        rng, _make_timestamps("06-30", 1, 30, minutes=1), 9.0, symbol='"ONLY CSV/Ö"'
    )
    for row in [
        *minute_bars,
        *({**row, "close": 201.0} for row in rng.sample(minute_bars, 20)),
    ]:
        ohlcv = ",".join(
            str(row[name]) for name in ("open", "high", "low", "close", "volume")
        )
        files[rng.choice(list(files))].append(
            f"{row['symbol']},{rng.choice(formatters)(row['ts'])},{ohlcv}"
        )
    timestamp = "2025-06-30 09:15:00"
    files["edges.csv"] = [
        f"symbol,{timestamp},1,2,0.5,-1.5,-7,extra,fields",
        f' x,{timestamp}.5Z,"1","2","1","1","3"',
        f'",{timestamp},1,2,1,1,3',
        f'"""",{timestamp},1,2,1,1,3',
        f"BIG,{timestamp},1,2,1,1,9223372036854775807",
        "GAP,2025-03-09 02:31:00,1,2,1,1,3",
        "FAR,9999999999999999,1,2,1,1,3",
    ]
    invalid_timestamps = [
        "2025-02-30 09:15:00",
        "2025-06-30 24:00:00",
        "2025-06-30 09:15:60",
        f"{timestamp}.1234567",
        "175127490000000",
    ]
    invalid_ohlcv = [
        "n/a,2,1,1,3",
        "NaN,2,1,1,3",
        "1e3,2,1,1,3",
        "+1,2,1,1,3",
        "1,,1,1,3",
        "1,2,1,1,3.0",
        "1,2,1,1,3 ",
        "1,2,1,1",
    ]
    files["junk.csv"] = [
        "",
        "#" * 5000,
        f",{timestamp},1,2,1,1,3",
        f'"",{timestamp},1,2,1,1,3',
        f"X,{timestamp},1,2,1,1,9223372036854775808",
        f'X,{timestamp},"1,2,1,1,3',
        *(f"X,{ts},1,2,1,1,3" for ts in invalid_timestamps),
        *(f"X,{timestamp},{ohlcv}" for ohlcv in invalid_ohlcv),
    ]
    lines = [(name, line) for name, content in files.items() for line in content]
    return [
        {"line_id": line_id, "file_name": name, "line": line}
        for line_id, (name, line) in enumerate(lines)
    ]


def indicator_bars(rng, stored_bars):
    spot_bars = [
        row
        for row in stored_bars
        if row["series"] == "spot" and row["symbol"] in (HOT, "OIL")
    ]
    keys = [
        row
        for row in spot_bars
        if row["ts"] > at("06-05")
        and rng.random() < 0.4
        and row["ts"].day not in range(12, 24)
    ]
    keys += [
        bar(at("06-30", "20:00"), 0, symbol="A&B/C"),
        bar(at("06-30"), 0, symbol="GONE"),
    ]
    return [
        {
            **row,
            "computed_at": MONDAY,
            **{
                name: rng.choice([None, NAN, 1.5, rng.random()])
                for name in STANDARD_INDICATORS
            },
        }
        for row in keys
    ]


def extension_updates(rng):
    payloads = [
        "{}",
        '{"a":1,"A":"1","a.b":1.50,"größe":1e5}',
        '{"a":null,"nested":{"x":[1,{"y":"},"}],"z":{}}}',
        r'{"quote\"d":"tab\tand \"quotes\", \\","\u00e4":"\ud83d\ude00","":"","null":"null"}',
        '{"nested":[],"ä":true,"big":123456789012345678901234567890123456789012}',
        json.dumps({"long": 'text, with "marks" ' * 2000}, separators=(",", ":")),
    ]
    keys = [
        (HOT, at("06-30")),
        (HOT, at("07-01", "09:20")),
        ("A&B/C", at("06-30")),
        ("NO BAR", at("05-01")),
    ]
    updates = [
        (*key, payload) for key in keys for payload in rng.sample(payloads, 5)
    ] + [("OIL", at("06-30"), "{}")]
    rows = [
        {
            "update_id": update_id,
            "symbol": symbol,
            "timeframe": "5m",
            "ts": ts,
            "payload": payload,
            "updated_at": ts,
        }
        for update_id, (symbol, ts, payload) in enumerate(updates)
    ]
    return rows + rows[::4]


def instruments():
    symbols = [HOT, "OIL", "LEAD", "NEW", "IDLE", *EDGE_CASE_SYMBOLS]
    return [
        {
            "symbol": symbol,
            "segment": ["index", "equity"][index % 2],
            "description": symbol or None,
            "created_at": MONDAY,
        }
        for index, symbol in enumerate(symbols)
    ]


def catalog_entries():
    def make_template(purpose, name, left, operator, right=None):
        right_field = "right_operand" if isinstance(right, str) else "right_value"
        return {
            "purpose": purpose,
            "rule_name": name,
            "left_operand": left,
            "operator": operator,
            right_field: right,
        }

    long_short_rules = [
        make_template("entry_long", "up", "close", "crosses_above", "ema_9"),
        make_template("entry_short", "down", "current_close", "crosses_below", "ema_9"),
        make_template("exit_long", "out", "rsi_14", "less_than", 48.0),
        make_template("exit_short", "out", "rsi_14", "greater_than", 52.0),
        make_template("filter", "lively", "atr_14", "greater_than", 0.2),
        make_template("stop_loss", "band", "close", "less_than", "sma_20"),
        make_template("take_profit", "band", "close", "greater_than", "bb_upper_20"),
    ]
    short_only_rules = [
        make_template("entry_short", "weak", "macd_line", "less_than"),
        make_template("stop_loss", "turn", "macd_line", "crosses_above", "macd_signal"),
    ]
    edge_case_rules = [
        make_template("entry_long", "strong", "rsi_14", "greater_than", 70.0),
        make_template("entry_long", "strong", "rsi_14", "greater_than_or_equal", 50.0),
        make_template("entry_short", "also", "rsi_14", "greater_than", 60.0),
        make_template("entry_long", "Spelled", "EMA 20", "equal", "close"),
        make_template("entry_long", "empty", "close", "greater_than", ""),
        make_template("filter", "éa", "close", None, "tide"),
        make_template(None, "nameless", "close", "equal"),
        None,
    ]
    entries = [
        ("ema", "Fading Mean", long_short_rules),
        ("macd_line", " Mean Gap", short_only_rules),
        ("rsi", "Gain Share", edge_case_rules),
        (
            "rsi",
            "Gain Share II",
            [make_template("entry_long", "empty", "low", "equal", "close")],
        ),
        ("ema", "Mean Gap II", None),
        ("sma_20", "fading mean", []),
    ]
    return [
        {
            "entry_no": index,
            "slug": slug,
            "display_name": name,
            "category": ["Trend", "Momentum", "trend"][index % 3],
            "indicator_type": "overlay",
            "default_params": [None, '{"span": 20}'][index % 2],
            "precompute": [None, True][index % 2],
            "implementation_status": [None, "implemented"][index % 2],
            "rules": rules,
        }
        for index, (slug, name, rules) in enumerate(entries)
    ]


def _random_rules(rng, count):
    price_operands = [
        "close",
        "Current Close",
        "open",
        "high",
        "low",
        "EMA 9",
        "ema_20",
        "ema_200",
        "sma_20",
        "bb_lower_20",
    ]
    operators = [
        "greater_than",
        "less_than",
        "greater_than_or_equal",
        "less_than_or_equal",
        "crosses_above",
        "crosses_below",
    ]
    operand_pairs = [
        ("rsi_14", 50.0),
        ("macd_line", None),
        ("macd_line", "macd_signal"),
        ("atr_14", 0.9),
    ]
    operand_pairs += [tuple(rng.sample(price_operands, 2)) for _ in range(6)]
    return [
        rule(left, rng.choice(operators), right, rng.choice([1, 2, None]))
        for left, right in rng.sample(operand_pairs, count)
    ]


def backtest_requests(rng):
    always_true = rule("high", "greater_than", -100.0)
    ranges = [
        (None, None),
        (at("06-10"), None),
        (at("06-03", "09:25"), at("07-01", "09:35")),
        (at("05-01"), at("06-04")),
    ]
    cases = [
        (
            _random_rules(rng, rng.randrange(4)),
            {
                "symbol": rng.choice([HOT, HOT, "A&B/C", "ÖL 30", "OIL"]),
                "exit_rules": _random_rules(rng, rng.randrange(2)),
                "logic": rng.choice([None, "and", "OR", "or"]),
                **dict(zip(("start_ts", "end_ts"), rng.choice(ranges))),
            },
        )
        for _ in range(40)
    ]
    cases += [
        ([always_true], {"symbol": symbol})
        for symbol in (HOT, HOT, "A&B/C", "OIL", "", "UNKNOWN")
    ]
    cases += [
        ([always_true], {"initial_capital": capital})
        for capital in (0.0, -1.0, NAN, float("inf"))
    ]
    edge_case_ranges = [
        (at("07-01"), at("06-01")),
        (at("07-01"), at("07-01")),
        (datetime(1, 1, 1), datetime(9999, 1, 1)),
    ]
    edge_case_ranges += [
        (at("07-05") - timedelta(days=1825, microseconds=extra), at("07-05"))
        for extra in (0, 1)
    ]
    cases += [
        ([], {"start_ts": start, "end_ts": end, "formula": "close - open"})
        for start, end in edge_case_ranges
    ]
    cases += [
        ([rule("close", "equal", "sma_20")] * 40, {"symbol": "ÖL 30"}),
        ([rule("rsi_14", "less_than_or_equal", 101.0)], {"symbol": "ÖL 30"}),
        ([rule("sma_50", "less_than", "bb_upper_20")], {"series": "f_250731"}),
        (
            [{**rule("close", "greater_than", "ema_9"), "right_value": 1e9}],
            {"timeframe": "1m"},
        ),
        ([{**rule("close", "greater_than", ""), "right_value": 199.0}], {}),
        *(([rule("close", "less_than", value)], {}) for value in (NAN, float("inf"))),
        *(
            ([always_true, invalid_rule], {})
            for invalid_rule in (
                None,
                rule("", "equal"),
                rule(None, "equal"),
                rule("tide", "gt"),
                rule("low", None),
            )
        ),
        *(
            ([always_true], {"exit_rules": [invalid_rule]})
            for invalid_rule in (rule("tide", "equal"), rule("close", ">"))
        ),
        (
            [
                rule(" close", "equal", "Zeta"),
                rule("ema_1", "equal", "ema_007"),
                rule("sma_10000", "equal", "Ärger"),
            ],
            {},
        ),
        (
            [
                rule(left, "equal", right)
                for left, right in (
                    ("EMA 2", "sma_7"),
                    ("rsi_21", "atr_9999"),
                    ("sma_9999", "ema_300"),
                )
            ],
            {},
        ),
        (
            [rule("rsi_3", "equal", "sma_60")],
            {
                "symbol": "ÖL 30",
                "start_ts": at("06-28", "09:30"),
                "end_ts": datetime(9999, 1, 1),
            },
        ),
    ]
    rows = [
        make_request(request_id, *rules, **{"symbol": HOT, **fields})
        for request_id, (rules, fields) in enumerate(cases)
    ]
    formulas = [
        "(close-low)/(high-low)-0.5",
        "RSI_14 - 50",
        "--1",
        "1/0",
        "-(sma_50 - current_close) * 2",
        "",
        "close +",
        "2 close",
    ]
    return [{"formula": rng.choice([None, *formulas]), **row} for row in rows]


def builder_payloads():
    def make_rule(parameter, condition, **fields):
        return {"parameter": parameter, "condition": condition, **fields}

    above_ema = make_rule(
        " Current Close ", "GT", compare_parameter="EMA 9", value=None
    )
    payloads = [
        {},
        {
            "symbol": None,
            "entry_rules": None,
            "unlisted": [1, {"a": 2}],
            "_malformed": "x",
            "trade_direction": "BEARISH",
        },
        {
            "symbol": "OIL",
            "trade_direction": "Bearish",
            "entry_rules": [make_rule("close", "gt", value=-100)],
        },
        {
            "symbol": "A&B/C",
            "trade_direction": "Bearish",
            "entry_rules": [above_ema],
            "exit_rules": [above_ema],
        },
        {
            "chart_selection": "F_250731",
            "entry_rules": [
                above_ema,
                make_rule("Mean Gap", "Greater Than Or Equal", value=0),
            ],
        },
        {
            "entry_rules": [make_rule("close", "lt", compare_parameter="FADING MEAN")],
            "start": "2025-06-10T00:00:00Z",
        },
        {
            "entry_rules": [
                make_rule("rsi 14", "gt", value=5.05e1, compare_parameter=" ")
            ],
            "timeframe": "1m",
        },
        {"start": "2025-06-10T00:00:00Z", "end": "2025-06-20T09:30:00Z", "Symbol": 5},
        {"start": "2010-06-10T00:00:00Z", "end": "2025-06-20T09:30:00Z"},
        {"symbol": "NO BARS"},
        *(
            {"end": text}
            for text in (
                "2025-02-30T00:00:00Z",
                "2025-06-10",
                "2025-06-10T00:00:00",
                "",
            )
        ),
        *(
            {"exit_rules": [invalid_rule]}
            for invalid_rule in (
                {},
                make_rule(" ", "gt"),
                make_rule("close", ">"),
                make_rule("tide", "eq"),
            )
        ),
        {"entry_rules": [make_rule("Gain Share", "gt", value=50)]},
        *(
            {name: invalid_value}
            for name, invalid_value in [
                ("name", 5),
                ("symbol", True),
                ("start", {}),
                ("entry_rules", {}),
                ("exit_rules", ""),
            ]
        ),
        *(
            {"entry_rules": [invalid_rule]}
            for invalid_rule in (
                None,
                3,
                "",
                [],
                make_rule(1, "gt"),
                make_rule("close", "gt", value="50"),
            )
        ),
    ]
    bodies = [
        json.dumps(payload, indent=index % 2 or None)
        for index, payload in enumerate(payloads)
    ]
    bodies += [
        None,
        "",
        " ",
        "null",
        "5",
        "[]",
        "[{}]",
        '{"symbol": "OIL"',
        "{} x",
        "{},{}",
        "{}]",
        "{'symbol': 'OIL'}",
    ]
    return [
        {"payload_id": payload_id, "body": body, "received_at": MONDAY}
        for payload_id, body in enumerate(bodies)
    ]


def grid_requests(rng):
    param_sets = [
        {"label": f"set {index}", "entry_rules": _random_rules(rng, 1)}
        for index in range(3)
    ]
    always_false = [rule("close", "less_than", -1e9)]
    unknown_operand = [rule("tide", "equal")]
    grids = [
        (
            [HOT, "OIL", HOT, "UNKNOWN", None],
            [],
            [
                *param_sets,
                param_sets[0],
                {"entry_rules": always_false},
                {"entry_rules": unknown_operand},
            ],
        ),
        (
            ["A&B/C", HOT],
            _random_rules(rng, 1),
            [None, {"label": "own", "entry_rules": []}, param_sets[1]],
        ),
        (["ÖL 30"], [], []),
        ([HOT], unknown_operand, []),
        ([], [], param_sets),
    ]
    return [
        {
            "grid_id": grid_id,
            "symbols": symbols,
            "timeframe": "5m",
            "entry_rules": rules,
            "param_grid": grid,
            "submitted_at": MONDAY,
        }
        for grid_id, (symbols, rules, grid) in enumerate(grids)
    ]


def external_signals(rng):
    timestamps = [
        *_make_timestamps("06-28", 7, 4),
        *_make_timestamps("05-20", 40, 1),
        at("06-13", "23:50"),
        at("06-13", "23:49"),
        datetime(1999, 1, 1),
    ]
    rows = [
        {
            "signal_id": signal_id,
            "provider": rng.choice(["alerts", "alerts", "alerts", "Alerts", None]),
            "symbol": rng.choice([HOT, HOT, HOT, HOT, "OIL", "ÖL 30", "UNKNOWN", None]),
            "kind": rng.choice(
                [
                    "entry",
                    "exit",
                    "entry",
                    "exit",
                    " ENTRY ",
                    "Exit",
                    "heartbeat",
                    "\tentry",
                    None,
                ]
            ),
            "fired_at": (
                rng.choice(timestamps) + timedelta(seconds=rng.choice([0, 0, -900, 70]))
                if signal_id % 50
                else None
            ),
            "received_at": at("07-01") + timedelta(minutes=rng.randrange(5000)),
        }
        for signal_id in range(500)
    ]
    for row, fired_at in zip(rows, timestamps[-3:]):
        row.update(symbol="OIL", kind="entry", fired_at=fired_at)
    return rows + rows[::9]


def basket_legs():
    call = (HOT, "c_250731_200")
    put = (HOT, "p_250731_200")
    start = datetime(1900, 1, 1)
    baskets = [
        [
            ("options", *call, 2, start, None),
            ("options", *put, -1, start, None),
            ("options", *put, None, start, None),
        ],
        [
            ("options", *call, 1, at("06-29", "09:40"), at("07-01", "10:00")),
            ("stocks", "OIL", "spot", 1, start, None),
        ],
        [
            ("options", *call, 1, start, None),
            ("options", "UNKNOWN", "spot", 1, start, None),
        ],
        [
            ("pair", "OIL", "spot", 1, start, None),
            ("pair", "A&B/C", "spot", -1, start, None),
        ],
        [
            ("pair", "ÖL 30", "spot", 1, start, None),
            ("pair", "A&B/C", "spot", 1, at("06-29", "09:30"), None),
        ],
        [("pair", HOT, "spot", 1, start, None), ("pair", HOT, "spot", 1, start, None)],
        [("pair", symbol, "spot", 1, start, None) for symbol in (HOT, "OIL", "A&B/C")],
        [
            ("stocks", HOT, "spot", 1, at("06-20"), at("06-25")),
            ("stocks", HOT, "spot", 1, at("06-25"), at("06-20")),
        ],
    ]
    legs = [
        (basket_id, *leg) for basket_id, basket in enumerate(baskets) for leg in basket
    ]
    columns = ["basket_id", "kind", "symbol", "series", "quantity", "from_ts", "to_ts"]
    return [
        {"leg_id": leg_id, **dict(zip(columns, leg))} for leg_id, leg in enumerate(legs)
    ]


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    stored_bars = ohlc_bars(rng)
    tables = {
        "ohlc_bars": stored_bars,
        "upstream_bars": upstream_bars(rng, stored_bars),
        "csv_lines": csv_lines(rng),
        "indicator_bars": indicator_bars(rng, stored_bars),
        "extension_updates": extension_updates(rng),
        "instruments": instruments(),
        "catalog_entries": catalog_entries(),
        "backtest_requests": backtest_requests(rng),
        "builder_payloads": builder_payloads(),
        "grid_requests": grid_requests(rng),
        "external_signals": external_signals(rng),
        "basket_legs": basket_legs(),
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rng.sample(rows, len(rows))),
            f"{output_dir}/{name}.parquet",
        )
