"""Generate random synthetic source data with a high rate of edge cases.

Values are drawn from small sets and timestamps from a coarse grid around the queries' boundary
dates, so ties, duplicates, nulls, overlaps and exact boundary values all occur frequently.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.builders import build_waybill_xml, write_sources

PLATES = ["A1", "A1", "A1", "B2", "C3", "a1", " A1"]
LICENCES = ["00 1", "00 1", "001", "00\xa01", "00 2", " 003\t", "004"]
PHONES = ["+1", "+1", "+1", "+2", "+3", "+ 3", "+4", "", None]
CARDS = ["11 11", "11 11", "11 11", "1111", "22", "33", " ", "", None]
PRICES = [Decimal(text) for text in ("100", "100", "100", "250.5", "0", "-100", "0.01")]
DISTANCES = [
    5.0,
    42.5,
    42.501,
    85.0,
    300.0,
    0.0005,
    0.0,
    -60.0,
    math.nan,
    math.inf,
    None,
]
DAYS = [date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 14), None]
PERIODS = [
    (datetime(2024, 1, 15), 2),
    *[(datetime(2024, 1, 29), 5)] * 4,
    (datetime(2024, 2, 4), 2),
    *[(datetime(2024, 2, 13), 3)] * 2,
]
EVENT_PATTERNS = [
    *["READY BEGIN END"] * 6,
    *["READY CANCEL"] * 2,
    "READY BEGIN CANCEL",
    "READY BEGIN",
    "BEGIN END",
    "READY END",
    "READY READY BEGIN END END",
    "END BEGIN READY",
    "ready begin",
    "READY",
    "",
]


def write_edge_case_sources(output_dir: Path, seed: int, order_count: int = 300) -> str:
    rng = Random(seed)
    orders = [
        _order(rng, ride_id) for ride_id in rng.sample(range(-50, 5000), order_count)
    ]
    payment_files, payment_lines = _make_bank_files(rng, order_count)
    return write_sources(
        output_dir,
        car_pool=_with_duplicates(rng, [_make_car(rng) for _ in range(60)]),
        drivers=_with_duplicates(rng, [_make_driver(rng) for _ in range(60)]),
        rides=orders,
        movement=_make_events(rng, orders),
        waybill_files=[
            _make_waybill_file(rng, file_number)
            for file_number in range(order_count // 3)
        ],
        payment_files=payment_files,
        payment_lines=payment_lines,
    )


def _random_timestamp(rng: Random, step: timedelta = timedelta(minutes=30)) -> datetime:
    first_day, days = rng.choice(PERIODS)
    return first_day + step * rng.randrange(timedelta(days=days) // step)


def _random_landing_time(rng: Random, event_time: datetime) -> datetime:
    return event_time + timedelta(hours=rng.choice([0, 0, 0, 0, 1, 30, 100]))


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=10) + [rows[0]] * 30


def _make_car(rng: Random) -> tuple:
    updated_at = _random_timestamp(rng, timedelta(hours=18))
    model = rng.choice(["M", "m", "K", None])
    flag = rng.choice(["N", "N", "N", "Y", "n", None])
    return (
        rng.choice(PLATES),
        model,
        updated_at,
        rng.choice(DAYS),
        flag,
        None,
        _random_landing_time(rng, updated_at),
    )


def _make_driver(rng: Random) -> tuple:
    updated_at = _random_timestamp(rng, timedelta(hours=18))
    names = rng.choices(["O'Neil", "O'Neil", "Ли", "", None], k=3)
    valid_to, birth_date = rng.choices(DAYS, k=2)
    licence = rng.choice(LICENCES[:-1])
    card = rng.choice(CARDS)
    return (
        licence,
        *names,
        valid_to,
        card,
        updated_at,
        birth_date,
        _random_landing_time(rng, updated_at),
    )


def _order(rng: Random, ride_id: int) -> tuple:
    placed_at = _random_timestamp(rng)
    points = rng.choices(
        ["Airport", "Airport", "AIRPORT", "Mill St 1", "Mill St 2 ", "Ферма", "", None],
        k=2,
    )
    details = (
        rng.choice(DISTANCES),
        rng.choice([*PRICES, None]),
        rng.choice(PHONES),
        rng.choice(CARDS),
    )
    return ride_id, placed_at, *points, *details, _random_landing_time(rng, placed_at)


def _make_events(rng: Random, orders: list[tuple]) -> list[tuple]:
    ride_patterns = [
        (ride_id, placed_at, rng.choice(EVENT_PATTERNS))
        for ride_id, placed_at, *_ in orders
    ]
    ride_patterns.append((orders[0][0], orders[0][1], "READY BEGIN END " * 20))
    ride_patterns.append((999_999, _random_timestamp(rng), "READY BEGIN END"))
    events = []
    for ride_id, event_time, pattern in ride_patterns:
        plate = rng.choice([*PLATES, "B2\xa0", " ", None])
        for event in pattern.split():
            event_time += timedelta(
                seconds=rng.choice(
                    [0, 0, 1800, 1800, 1800, 3600, 90_000, -1800, 0.25, 3600.000001]
                )
            )
            event_plate = rng.choice([plate] * 9 + ["C3"])
            events.append(
                (
                    len(events) * 3,
                    ride_id,
                    event_plate,
                    event,
                    event_time,
                    _random_landing_time(rng, event_time),
                )
            )
    return events


def _make_waybill_file(rng: Random, file_number: int) -> tuple:
    start = _random_timestamp(rng, timedelta(hours=3))
    shift_hours = rng.choices(
        [-2, 0, 3, 3, 4, 5, 8, 9, 24, 40], k=rng.choice([0, 1, 1, 1, 1, 1, 2])
    )
    shifts = [
        build_waybill_xml(
            rng.choice([*PLATES, ""]),
            rng.choice(LICENCES),
            start,
            start + timedelta(hours=hours),
        )
        for hours in shift_hours
    ]
    text = f"<waybills>{''.join(shifts) * rng.choice([1] * 8 + [2, 9])}</waybills>"
    name = rng.choice(
        ["wb_{:011}.xml"] * 8 + ["copy_wb_{:011}.xml", "{}.xml", "{}.XML"]
    ).format(file_number)
    return (
        name,
        rng.choice([text] * 15 + [text[:-20], "", None]),
        _random_landing_time(rng, start),
    )


def _make_bank_files(rng: Random, line_count: int) -> tuple[list[tuple], list[tuple]]:
    early_file = "payment_2024-01-20_10-00.csv"
    late_file = "payment_2024-01-20_09-30.csv"
    landing_times = {
        "payment_without_lines.csv": _random_timestamp(rng),
        early_file: datetime(2024, 1, 21),
        late_file: datetime(2024, 2, 9),
    }
    lines = [
        (-3, "unlisted.csv", "01.02.2024 10:00:00\t22\t5"),
        (
            -2,
            early_file,
            "20.01.2024 09:20:00\t22\t5",
        ),  # Makes the late-arriving file appear already loaded.
        (-1, late_file, "20.01.2024 09:10:00\t22\t5"),
    ]
    for line_id in rng.sample(range(10 * line_count), line_count):
        file_time = _random_timestamp(rng, timedelta(hours=1))
        paid_at = file_time + timedelta(
            seconds=rng.choice([0, 0, 59, 60, -300, -301, -1741])
        )
        name = f"payment_{file_time:%Y-%m-%d_%H-%M}" + rng.choice(
            [".csv"] * 12 + ["_resend.csv", ".csv.tmp"]
        )
        landing_times.setdefault(name, _random_landing_time(rng, file_time))
        text = f"{paid_at:%d.%m.%Y %H:%M:%S}\t{rng.choice([*CARDS, '99']) or ''}\t{rng.choice([*PRICES, 7])}"
        malformed_lines = [f"{text}\r", f"{text}\t", f"{text},5", text[1:], ""]
        lines.append((line_id, name, rng.choice([text] * 20 + malformed_lines)))
    return [
        (name, "time\tcard\tamount", landed_at)
        for name, landed_at in landing_times.items()
    ], lines
