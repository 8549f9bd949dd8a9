"""Small market dataset for tests. All symbols, prices and deliberately corrupted rows are synthetic."""

import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tidemark.sources.tables import SCHEMAS

DAYS = [day.date() for day in pd.bdate_range("2022-03-01", "2024-03-28")]
MISSING_VALUES = (None, math.nan, math.inf, -math.inf)
HEADER = "Date,Open,High,Low,Close,Volume"

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def as_table(name: str, rows: list) -> pa.Table:
    """Convert row sequences to an Arrow table with the declared schema of input table ``name``."""
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write every input table as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            as_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_market_data() -> dict[str, list]:
    rng = random.Random(7)
    tables = {
        "daily_bars": _daily_bars(rng),
        "intraday_bars": _intraday_bars(rng),
        "signals": _signals(rng),
        "book_entries": _book_entries(rng),
        "cache_files": _cache_files(),
        "run_configs": _run_configs(),
        "allocation_plans": [
            (1, "Bull", 1.5),
            (1, "Sideways", 0.25),
            (1, "Bear", 0.5),
            (1, "", 0.125),
            (2, "Bull", math.nan),
            (2, "Sideways", -0.5),
            (3, "Bear", math.inf),
        ],
        "regime_models": _regime_models(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def generate_random_walk(rng: random.Random, length: int) -> list[float]:
    """Generate prices that switch between persistent bear, sideways and bull regimes."""
    price, prices = 100.0, []
    while len(prices) < length:
        drift, volatility = rng.choice([(-0.006, 0.018), (0.0, 0.004), (0.006, 0.009)])
        for _ in range(rng.randint(15, 50)):
            price *= math.exp(rng.gauss(drift, volatility))
            prices.append(round(price, 3))
    return prices[:length]


def _delivery_time(day: date, days_late: int = 0) -> datetime:
    return datetime.combine(day, time(18)) + timedelta(days=days_late)


def _daily_bars(rng: random.Random) -> list:
    halted_closes = generate_random_walk(rng, 420)
    crashed_closes = generate_random_walk(rng, 330)
    halted_closes[260:335] = [halted_closes[259]] * 75
    crashed_closes[270:] = [price / 20 for price in crashed_closes[270:]]
    closes_by_symbol = {
        "AAA": generate_random_walk(rng, len(DAYS)),
        "^B=X": generate_random_walk(rng, 480),
        ".C-P": halted_closes,
        "Ü b%20": crashed_closes,
        "SIGN": generate_random_walk(rng, 330),
        "FLAT": [50.0] * 230,
        "UP": [round(10 + 0.013 * day**1.1, 4) for day in range(240)],
        "EDGE": generate_random_walk(rng, 210),
        "": generate_random_walk(rng, 30),
        "ONE": [12.5],
    }
    rows = []
    for symbol, closes in closes_by_symbol.items():
        for i, (day, close) in enumerate(zip(DAYS[-len(closes) :], closes)):
            split_factor = 2.0 if symbol == "AAA" and i < 300 else 1.0
            volume = (
                0 if symbol == ".C-P" and 260 <= i < 335 else rng.randint(-5, 2**33)
            )
            raw_close = close * split_factor
            row = [
                symbol,
                day,
                raw_close * 1.001,
                raw_close * 1.01,
                raw_close * 0.99,
                raw_close,
                close,
                volume,
                _delivery_time(day),
            ]
            if symbol == "SIGN" and i in (40, 100):
                row[6] = 0.0 if i == 40 else -close
            rows += (
                _simulate_delivery_faults(row, rng)
                if symbol in ("AAA", "^B=X")
                else [row]
            )
    market_open = datetime.combine(DAYS[-3], time(9, 30))
    rows += [
        [
            "AAA",
            DAYS[-3],
            1.0,
            2.0,
            1.0,
            1.5,
            1.5,
            n,
            market_open + timedelta(seconds=n),
        ]
        for n in range(900)
    ]
    return rows + [
        ["NONE", day, None, 2.0, 1.0, math.nan, 1.5, None, _delivery_time(day)]
        for day in DAYS[-4:]
    ]


def _simulate_delivery_faults(row: list, rng: random.Random) -> list:
    """Return the delivered records for a bar, which may be duplicated, late, missing, corrected or corrupted."""
    late_row = [*row[:-1], _delivery_time(row[1], rng.randint(1, 90))]
    scenario = rng.randrange(110)
    if scenario == 0:
        late_row[rng.randint(2, 6)] = rng.choice(MISSING_VALUES)
    elif scenario == 1:
        late_row[rng.choice([5, 7])] = rng.choice([0, None])
    elif scenario == 2:
        late_row[3], late_row[4] = row[4], row[3]
    elif scenario in (3, 4):
        late_row[5] = row[5] * (1.03 if scenario == 3 else 0.97)
    else:
        return {5: [row, row], 6: [late_row], 7: []}.get(scenario, [row])
    return [row, late_row]


def _intraday_bars(rng: random.Random) -> list:
    rows = []
    for symbol, length in {"AAA": 1500, "^B=X": 260, "": 3}.items():
        closes = generate_random_walk(rng, length)
        event_time = datetime(2024, 3, 8, 9, 30)
        for i, close in enumerate(closes):
            event_time += timedelta(seconds=rng.choice([0.001, 1, 40, 900]))
            is_stale = 700 <= i < 790
            close, volume = (
                (closes[699], 100) if is_stale else (close, rng.randint(-3, 9000))
            )
            received_at = event_time.replace(microsecond=0) + timedelta(
                seconds=rng.choice([2] * 40 + [5000])
            )
            row = [
                symbol,
                event_time,
                close,
                close * 1.001,
                close * 0.999,
                close,
                volume,
                received_at,
            ]
            if not is_stale and (i == 0 or rng.random() < 0.02):
                row[5] = rng.choice(
                    MISSING_VALUES if i == 0 else (*MISSING_VALUES, 0.0, -1.0)
                )
            if rng.random() < 0.02:
                row[rng.choice([2, 6])] = None
            rows += [row] * rng.choice([1] * 20 + [3])
    return rows


def _signals(rng: random.Random) -> list:
    rows = []
    for symbol, length in {
        "AAA": 500,
        "^B=X": 400,
        "Ü b%20": 200,
        "FLAT": 100,
        "UNKNOWN": 20,
        "ONE": 1,
        "": 9,
    }.items():
        signal, label = None, None
        for day in DAYS[-length:]:
            signal = rng.choice([-1, 0, 1, 1, 2]) if rng.random() < 0.2 else signal
            label = (
                rng.choice(["Bear", "Sideways", "Bull"])
                if rng.random() < 0.12
                else label
            )
            noisy_label = (
                rng.choice([None, "", "bull", " Bear", "Crisis"])
                if rng.random() < 0.06
                else label
            )
            row = [
                symbol,
                day,
                None if rng.random() < 0.08 else signal,
                noisy_label,
                _delivery_time(day),
            ]
            reissued_row = [
                symbol,
                day,
                rng.choice([None, -1, 1]),
                "Bull",
                _delivery_time(day, rng.randint(1, 30)),
            ]
            rows += {
                0: [row, row],
                1: [row, reissued_row],
                2: [reissued_row],
                3: [],
            }.get(rng.randrange(50), [row])
    return rows


def _book_entries(rng: random.Random) -> list:
    rows = []
    for book_id, length in {1: 400, 2: 150, 3: 90, 4: 80, 2**40: 1}.items():
        position = 0.0
        for i, day in enumerate(DAYS[-length:]):
            position = (
                rng.choice([-1.0, 0.0, 0.5, 2.0])
                if rng.random() < 0.15 and book_id != 3
                else position
            )
            row = [
                book_id,
                day,
                position,
                round(rng.gauss(0, 0.01), 4),
                None if book_id == 2 else 0.0002,
                _delivery_time(day),
            ]
            if book_id == 4:
                row[2:4] = 2.0, -0.8 if i == 30 else row[3]
            restated_row = [*row[:-1], _delivery_time(day, rng.randint(1, 200))]
            restated_row[rng.randint(2, 4)] = rng.choice((*MISSING_VALUES, 0.01))
            scenario = rng.randrange(25) if book_id < 3 else None
            rows += {0: [row, row], 1: [row, restated_row], 2: [restated_row]}.get(
                scenario, [row]
            )
    return rows


def _cache_files() -> list:
    # Synthetic CSV lines, deliberately corrupted for the tests.
    corrupt_lines = [
        "2023-01-05,1.5,2,1,1.75,100",
        "",
        HEADER,
        "2023-01-04,1,2,1,,",
        "2023-01-05,-1.,+2,.5,1e2,9223372036854775807",
        "2023-01-05,1,2,1,1,9223372036854775808",
        "2023-02-30,1,2,1,1,5",
        "2023-1-9,1,2,1,1,5",
        "2023-01-10,1,2,1,NaN,5",
        "2023-01-11,1,2,1,1,5.0",
        "2023-01-12,1,2,1,1,5,6",
        "2023-01-13, 1,2,1,1,5",
        "2023-01-17,1,2",
    ]
    contents = {
        "AAA_raw.csv": "\r\n".join([HEADER, *corrupt_lines]),
        "^B=X_raw.csv": f"{HEADER}\n2019-05-06,1,2,1,1,5\n",
        "FLAT_raw.csv": f"{HEADER}\n{DAYS[-1]},50,50,50,50.00001,5\n{DAYS[-2]},50,50,50,50,5",
        "UP_raw.csv": "",
        "EDGE_raw.csv": f"{HEADER}\n",
        ".OLD_raw.csv": f"{HEADER}\n2011-05-06,1,2,1,1,5\n",
        "ONE_raw.csv.bak": f"{HEADER}\n2011-05-06,1,2,1,1,5\n",
    }
    return [(name, datetime(2024, 1, 1), content) for name, content in contents.items()]


def _run_configs() -> list:
    runs = [
        ("AAA", None, None, None, None, None, None, None, None, None),
        ("AAA", "2022-06-01", "2030-01-01", "xgb", True, False, 0.01, 3, 1, False),
        ("^B=X", None, "2024-03-01", "XGB", True, True, math.nan, 0, 2, True),
        ("^B=X", None, "2024-04-01", "rf", False, False, math.inf, -1, 3, False),
        (".C-P", None, "2024-04-01", "rf", False, True, 0.0, 1, 99, None),
        ("FLAT", None, "2024-04-01", "rf", False, True, 0.0, 1, None, False),
        ("AAA", "2023-02-30", None, "rf", False, True, 0.001, 2, None, False),
        ("AAA", "2023-01-05\n", "", "rf", False, True, 0.001, 2, None, False),
        ("AAA", "2024-01-01", "2023-01-01", "rf", False, True, 0.001, 2, None, False),
    ]
    runs += [
        (symbol, *[None] * 9)
        for symbol in (None, "aaa", "AAA ", "UP", ".OLD", "Ü b%20", "ONE", "NONE")
    ]
    runs += [
        ("AAA", str(DAYS[300 + n]), str(DAYS[301 + 3 * n]), *[None] * 4, n % 4, 1, None)
        for n in range(40)
    ]
    return [(2**41 + i, *run) for i, run in enumerate(runs)]


def _regime_models() -> list:
    scaling_params = {
        "return_1d": (0.0, 0.012),
        "vol_21d": (0.18, 0.1),
        "rsi_14": (50.0, 18.0),
        "macd_hist": (0.0, 0.0),
    }
    centroids = {
        5: (0.6, -0.3, 1.0, 0.2),
        7: (-0.8, 1.0, -1.0, -0.3),
        9: (0.0, -0.8, 0.0, 0.0),
        11: (90.0,) * 4,
    }
    rows = [
        (1, cluster, feature, *scaling_params[feature], coordinate)
        for cluster, centroid in centroids.items()
        for feature, coordinate in zip(scaling_params, centroid)
    ]
    return rows + [
        (2, 0, "rsi_14", 50.0, 10.0, 1.0),
        (2, 1, "rsi_14", 50.0, 10.0, 1.0),
        (2, 2, "rsi_14", 40.0, 20.0, -0.5),
        (2, 2, "vol_21d", 0.2, 0.1, 0.0),
        (2, 2, "return_1d", math.nan, 1.0, 0.0),
        (3, 0, "RSI_14", 50.0, 10.0, 1.0),
        (4, 0, "vol_21d", 0.2, 0.1, 0.0),
    ]
