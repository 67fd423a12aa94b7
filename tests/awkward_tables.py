"""Small input tables covering edge cases. All data, including malformed text, is synthetic."""

import json
import math
import random
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskgauge.columns import ALL_FEATURES, MARKET_FEATURES
from riskgauge.sources.tables import SCHEMAS

FIXED_TABLES = (
    "news_queries",
    "crisis_windows",
    "tone_classes",
    "tone_vocab",
    "risk_trees",
)
EDGE_CASE_SYMBOLS = [
    'a,"b"',
    " spaced ",
    "_under",
    ".dot",
    "",
    "ü/é+%41",
    "two\nlines",
    "@at",
    "007",
]

QUERIES = [
    ("Ésterre talks", 1, "geopolitical"),
    ("a+b/c", 2, "market"),
    ("oil", 3, "macro"),
    ("it's 5%_\\", 4, "macro"),
    ("x", 5, "geopolitical"),
    ("never matched", 6, "market"),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    " 　\u0085 ",
    "​",
    "\x1f",
    "📈",
    " Gain ",
    "gain",
    "GAIN",
    "café loss",
    "café loss",
    "Kill gain-loss_40",
    "huge " * 3 + "loss",
    "filler " * 127 + "gain loss",
    'quoted "gain"\nnext line',
]


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, using the named input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def weekdays(start: date, length: int) -> list[date]:
    """Return ``length`` consecutive weekdays, beginning on or after ``start``."""
    days = (start + timedelta(days=offset) for offset in range(2 * length + 7))
    return [day for day in days if day.weekday() < 5][:length]


def landing_time(day: date, delay_days: int = 0) -> datetime:
    """Return the usual arrival time of a day's data, shifted by ``delay_days``."""
    return datetime.combine(day + timedelta(days=delay_days), time(18))


def random_walk(rng: random.Random, days: list[date]) -> list[list]:
    """Generate dated OHLCV bars with alternating periods of low and high volatility."""
    close, bars = 100.0, []
    for n, day in enumerate(days):
        volatility = 0.004 * 2 ** (1.5 * math.sin(n / 14) + 1.5)
        open_price = close
        close = close * math.exp(rng.gauss(0, volatility))
        high = max(open_price, close) * (1 + volatility)
        low = min(open_price, close) * (1 - volatility)
        bars.append([day, open_price, high, low, close, float(rng.randint(900, 5000))])
    return bars


def random_tree(
    rng: random.Random, features: tuple[str, ...], depth: int
) -> list[tuple]:
    """Generate the nodes of a valid tree. A path may split on the same feature more than once."""
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        index = len(nodes)
        nodes.append(
            (None, None, None, None, rng.uniform(-0.3, 0.3), rng.randint(1, 50))
        )
        if remaining_depth and (index == 0 or rng.random() < 0.75):
            feature = rng.choice(features)
            threshold = (
                rng.uniform(0.01, 0.08) if feature == "atr_norm" else rng.uniform(-1, 1)
            )
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            nodes[index] = (
                feature,
                threshold,
                left,
                right,
                None,
                nodes[left][5] + nodes[right][5],
            )
        return index

    build_subtree(depth)
    return nodes


def daily_bars(rng: random.Random) -> list[tuple]:
    periods = [
        (date(2019, 10, 1), 140),
        (date(2022, 12, 1), 70),
        (date(2025, 10, 23), 50),
    ]
    days = [day for start, length in periods for day in weekdays(start, length)]
    series = {
        name: random_walk(rng, days)
        for name in ("PLAIN", "plain", "GAPPY", "^IDX", "HALT")
    }
    series |= {name: random_walk(rng, days[100:130]) for name in EDGE_CASE_SYMBOLS}
    series |= {f"LEN{n}": random_walk(rng, days[-n:]) for n in (1, 21, 22, 23)}
    series["OLD"] = random_walk(rng, weekdays(date(2015, 12, 1), 60))
    series["FLAT"] = [
        [day, 0.1, 0.1, 0.1, 0.1, 1000.0 + n * n] for n, day in enumerate(days[:45])
    ]
    series["NOVOLUME"] = [[*bar[:5], 0.0] for bar in random_walk(rng, days[:40])]
    series["UNDATED"] = [[None, 1.0, 1.0, 1.0, 1.0, 1.0]]
    series["SHRINKS"] = random_walk(rng, days[:23])

    gappy_bars = series["GAPPY"]
    gappy_bars[0][1], gappy_bars[1][1], gappy_bars[1][4], gappy_bars[2][4] = (
        None,
        math.nan,
        99.0,
        None,
    )
    for bar in rng.sample(gappy_bars[3:], 40):
        bar[rng.randint(1, 5)] = rng.choice([None, math.nan, math.inf, -math.inf])
    gappy_bars[60][4], gappy_bars[61][4], gappy_bars[190][4], gappy_bars[90][2] = (
        0.0,
        0.0,
        -3.0,
        1.0,
    )
    for bar in series["HALT"][50:85] + series["HALT"][-40:]:
        bar[1:] = [70.7, 70.7, 70.7, 70.7, 0.1]

    ids = count(1)
    rows = [
        (next(ids), symbol, *bar, landing_time(bar[0] or days[0]))
        for symbol, bars in series.items()
        for bar in bars
    ]
    for bar in series["^IDX"]:
        for fetched_at in (
            landing_time(bar[0]),
            landing_time(bar[0], -1),
            datetime(2025, 12, 27),
        ):
            if rng.random() < 0.5:
                close = bar[4] * rng.uniform(1, 1.01)
                rows.append((next(ids), "^IDX", *bar[:4], close, None, fetched_at))
    # This late revision nulls out the first bar, which removes the symbol's only feature frame row.
    rows.append((next(ids), "SHRINKS", days[0], *[None] * 5, datetime(2025, 12, 30)))
    rows.append(
        (next(ids), "PLAIN", date(2025, 12, 6), *[9.0] * 5, datetime(2025, 12, 25))
    )
    rows.append(
        (next(ids), "plain", None, 1.0, 1.0, 1.0, 1.0, 1.0, datetime(2025, 12, 30))
    )
    return rows + rng.sample(rows, 60)


def bar_files(rng: random.Random) -> list[tuple]:
    header = "Date,Open,High,Low,Close,Volume"

    def make_csv_lines(length: int) -> list[str]:
        bars = random_walk(rng, weekdays(date(2021, 3, 1), length))
        return [",".join(map(str, bar)) for bar in bars]

    invalid_numbers = ["7d", "1f", "0x1p3", "NaN", "inf", "Infinity", "1e999"]
    invalid_numbers += ["", " ", "\t1", "1 2", "1_0", "."]
    numbers = [" 1.5 ", "+2", "-.5", "5.", "1E+2", "1e-2", "007", "١"]
    dates = ["2021-02-30", "0000-01-01", "2021-1-5", " 2021-01-05"]
    dates += ["2021-01-05x", "2021-01-05 23:00-09"]
    csv_by_symbol = {
        "PLAIN": "\n".join([header, *make_csv_lines(30), *make_csv_lines(3)]) + "\n",
        "CRLF": "\r\n".join(
            ["﻿" + header, "Ticker,X", "", *reversed(make_csv_lines(25)), " ", ""]
        ),
        "JUNK": "\n".join(
            [",Volume,Close,Close,Low,High,Open"]
            + [
                f"2021-01-{n + 1:02},{v},{v},3,{v},1,{v},9,9"
                for n, v in enumerate(numbers + invalid_numbers)
            ]
            + [f"{day},1,1,1,1,1,1" for day in dates]
            + ["2021-06-01", "2021-06-02,4,4,4,4,4,4\r"]
        ),
        "GAPPY": header + "\nno bars here\n",
        "EMPTY": "",
        "BLANKFIRST": "\n" + header + "\n" + make_csv_lines(1)[0],
        "FIRSTCOLUMN": "Open,High,Low,Close,Volume\n" + make_csv_lines(1)[0],
        "LOWER": "Date,open,High, Low,Close,Volume\n" + make_csv_lines(1)[0],
        **{
            symbol: "\n".join([header, *make_csv_lines(24)])
            for symbol in EDGE_CASE_SYMBOLS
        },
    }
    return [
        (symbol, datetime(2025, 1, 1), text) for symbol, text in csv_by_symbol.items()
    ]


def risk_log(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    symbols = ("PLAIN", "GAPPY", "^IDX", "FLAT", "LEN1", "LEN22", "")
    keys = sorted({(bar[1], bar[2]) for bar in bars if bar[1] in symbols and bar[2]})
    keys += [("UNKNOWN", date(2020, 3, 2)), ("PLAIN", date(2020, 3, 1))]
    rows = []
    for entry_id, (symbol, day) in enumerate(keys + rng.choices(keys, k=300)):
        probabilities = [
            rng.choice([rng.random()] * 5 + [0.0, None, math.nan, 1.5, -0.1])
            for _ in range(3)
        ]
        prediction = rng.choice([0, 1, 2] * 4 + [None, 3, -1])
        run_at = landing_time(day, rng.choice([0, 0, 40]))
        rows.append((entry_id, symbol, day, prediction, *probabilities, run_at))
    rows.append(
        (-1, "FAILED", date(2020, 3, 2), None, None, None, None, datetime(2020, 3, 2))
    )
    rows.append(
        (-2, "PLAIN", date(2025, 12, 31), 1, 0.2, 0.6, 0.2, datetime(2999, 1, 1))
    )
    return rows + rng.sample(rows, 30)


def _random_text(rng: random.Random) -> str | None:
    words = rng.choices(
        ["Gain", "loss", "calm", "shares", "40", f"firm{rng.randrange(9)}"], k=4
    )
    return rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.25 else " ".join(words)


def _random_query(rng: random.Random) -> tuple[str, int]:
    return rng.choice([*QUERIES[:4], ("retired", 2)])[:2]


def headlines(rng: random.Random) -> list[tuple]:
    rows = []
    for headline_id in rng.sample(range(-(2**60), 2**60), 600):
        day = date(2019, 11, 1) + timedelta(
            days=rng.choice([*range(120), *range(1130, 1150)])
        )
        published_at = rng.choice(
            [None, landing_time(day), landing_time(day) + timedelta(microseconds=1)]
        )
        rows.append(
            (
                headline_id,
                None if rng.random() < 0.05 else day,
                _random_text(rng),
                rng.choice([None, "Wire"]),
                *_random_query(rng),
                published_at,
                landing_time(day, rng.choice([0, 0, 46, 2000])),
                rng.choice([None, "positive", "neutral", "negative", "Positive"]),
            )
        )
    return rows + rng.sample(rows, 40)


def news_responses(rng: random.Random) -> list[tuple]:
    def make_article() -> dict | None:
        day = date(2024, 1, 1) + timedelta(days=rng.randrange(12))
        invalid_dates = [None, "soon", "2024-02-30T00:00:00Z"]
        published_at = rng.choice([f"{day}T23:30:00-05:00"] * 6 + invalid_dates)
        source = rng.choice([{"name": "Wire", "id": 1}, {}, None])
        article = {
            "title": _random_text(rng),
            "publishedAt": published_at,
            "source": source,
            "extra": [1, {}],
        }
        return rng.choice([article] * 12 + [{}, None])

    def make_valid_body() -> str:
        payload = {
            "status": "ok",
            "articles": [make_article() for _ in range(rng.randrange(12))],
        }
        return json.dumps(
            payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )

    bodies = [make_valid_body() for _ in range(40)] + [
        None,
        "",
        "<html>busy</html>",
        make_valid_body()[:-1],
        make_valid_body() + " trailing",
        make_valid_body() + make_valid_body(),
        make_valid_body() + "," + make_valid_body(),
        f"[{make_valid_body()}]",
        f" \n{make_valid_body()}\n",
        "null",
        '"ok"',
        "{}",
        "{'status': 'ok'}",
        '{"status": "ok"}',
        '{"status": "ok", "message": "fine", "articles": null}',
        '{"status": "OK", "articles": [{"title": "gain", "publishedAt": "2024-01-01"}]}',
        '{"status": "error", "message": "quota \\u00e9"}',
    ]
    rows = [
        (
            n,
            rng.randrange(6),
            *_random_query(rng),
            datetime(2024, 1, rng.choice([12, 13, 14, 15])),
            body,
        )
        for n, body in zip(rng.sample(range(1000), len(bodies)), bodies)
    ]
    rows.append((1000, 99, "oil", 3, datetime(2024, 2, 1), None))
    rows.append((1001, 0, "oil", 3, datetime(2024, 1, 15, 0, 0, 0, 1), ""))
    return rows + rng.sample(rows, 8)


def articles(rng: random.Random) -> list[tuple]:
    mentions = ["ÉSTERRE TALKS", "Ésterre talks", "A+B/C", "boiling"]
    mentions += ["it's 5%_\\", "it's 5ab", ""]
    timestamps = [datetime(2025, 12, day, 12) for day in range(20, 32)] + [
        None,
        datetime(2025, 12, 24),
        datetime(2025, 12, 23, 23, 59, 59, 999999),
        datetime(2025, 12, 31, 23, 59, 59, 999999),
        datetime(2026, 1, 1),
    ]
    return [
        (
            article_id,
            rng.choice(timestamps),
            rng.choice(["en"] * 8 + ["EN", "de", None]),
            rng.choice(
                [
                    _random_text(rng),
                    f"{rng.choice(mentions)} {rng.choice(['gain', 'loss'])}",
                ]
            ),
            rng.choice([None, "oil", "x", "padding " * 600 + rng.choice(mentions)]),
            rng.choice([None, ("wire", None), ("wire", "Wire")]),
        )
        for article_id in range(400)
    ]


def risk_trees(rng: random.Random) -> list[tuple]:
    # The full model never uses its last feature, and each model's round 2 trees are single leaves.
    model_specs = [("market", MARKET_FEATURES), ("full", ALL_FEATURES[:-1])]
    ids = count()
    return [
        (next(ids), name, boost_round, risk_class, random_tree(rng, features, depth))
        for name, features in model_specs
        for boost_round, depth in enumerate([5, 0, 4], 1)
        for risk_class in range(3)
    ]


def write_tables(
    folder: Path, only: tuple[str, ...] = tuple(SCHEMAS), seed: int = 7
) -> str:
    """Write every input table to ``folder``. Tables not listed in ``only`` are written empty."""
    rng = random.Random(seed)
    bars = daily_bars(rng)
    rows_by_table = {
        "daily_bars": bars,
        "bar_files": bar_files(rng),
        "risk_log": risk_log(rng, bars),
        "headlines": headlines(rng),
        "news_responses": news_responses(rng),
        "articles": articles(rng),
        "risk_trees": risk_trees(rng),
        "news_queries": list(QUERIES),
        "crisis_windows": [
            ("crash", date(2020, 2, 1), date(2020, 3, 23)),
            ("over new year", date(2019, 12, 1), date(2023, 1, 20)),
            ("one day", date(2020, 3, 2), date(2020, 3, 2)),
            ("weekend", date(2020, 3, 7), date(2020, 3, 8)),
            ("reversed", date(2023, 1, 1), date(2019, 1, 1)),
            ("it's all", date(1900, 1, 1), date(2100, 1, 1)),
        ],
        "tone_classes": [("POSITIVE-ish", 0), ("also positive", 1), ("Negative", 2)],
        "tone_vocab": [
            ("gain", 1.7, 0.1, -0.6),
            ("loss", -0.4, 0.0, 1.3),
            ("calm", 0.0, 0.9, 0.0),
            ("40", 0.21, 0.0, 0.0),
            ("kill", 0.0, 0.0, 9.0),
            ("huge", 900.0, -900.0, 899.5),
        ],
    }
    for name in SCHEMAS:
        rng.shuffle(rows_by_table[name])
        pq.write_table(
            table(name, rows_by_table[name] if name in only else []),
            folder / f"{name}.parquet",
        )
    return str(folder)
