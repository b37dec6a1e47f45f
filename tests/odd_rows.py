"""Synthetic edge-case rows, many malformed, appended to the input tables to stress every query."""

from math import inf, nan

from tests.building import (
    ABSENT,
    make_archived_tick,
    timestamp_at,
    date_at,
    make_history_lines,
    make_message,
    payload,
)

_MESSAGES = [
    *[make_message(-1, 3, 10, symbol="é =,%")] * 3,
    make_message(-2, 3, 0, symbol="é =,%", id="b"),
    make_message(-3, 3, -4, symbol="é =,%", id="B", volume=None),
    make_message(-4, 9, 12, delay=30, symbol="é =,%", volume=""),
    make_message(-5, 11, 13, delay=30.000001, symbol="é =,%"),
    make_message(-6, 12, 14, delay=-0.000001, symbol="é =,%"),
    make_message(-7, 13, 15, delay=0, symbol="é =,%", id="b"),
    make_message(-8, 14, "1e999"),
    make_message(-9, 15, timestamp=ABSENT),
    make_message(-10, 16, timestamp="2024-02-30 09:30:00"),
    (-11, timestamp_at(17), None, None),
    (-12, timestamp_at(18), "", b"\xff\xfe"),
    (-13, timestamp_at(400), "", payload(399) + b" and more"),
    (-14, timestamp_at(19), None, payload(18, symbol=7203)),
    (-15, timestamp_at(19), None, payload(18, symbol="7203")),
]

_ARCHIVE = [
    *[make_archived_tick(-1, 0, 10.0, "é =,%")] * 70,
    make_archived_tick(-2, 0, 0.0, "é =,%", nan),
    make_archived_tick(-3, 4.5, -3.0, "é =,%", None),
    make_archived_tick(-(2**63), 14.999999, 11.0, "é =,%", -1.0),
    make_archived_tick(2**63 - 1, 15, 12.0, "é =,%", inf),
    make_archived_tick(-4, 1, nan, "é =,%"),
    make_archived_tick(-5, 2, None, "é =,%"),
    make_archived_tick(-6, 2, 5.0, None),
    make_archived_tick(-7, 2, 5.0, ""),
    make_archived_tick(-8, 3, 6.0, ""),
    (-9, "A", None, 1.0, 1.0, 1.0, 1.0, 1.0),
]

_HISTORY = [
    *make_history_lines(
        "é =,%",
        "a.csv",
        ["", "  ", "0.5,0.5", "0.5,0.5", '" .1",', ",", " ,1", "1,2,3"],
    ),
    *make_history_lines(
        "é =,%", "b/../c", ["x,y,z", '1,2,"3,4"', "1e-3,+2.,007", "1,2,-5", "0x1p3,1,1"]
    ),
    *make_history_lines("", "a.csv", ["x,y", "0.25,0.5"]),
    *make_history_lines("one field", "a.csv", ["x", "1"]),
    *make_history_lines("blank", "a.csv", [""]),
]

_DAILY = [
    *((-100 - i, "equal", date_at(i), 0.1, 0.1, timestamp_at(i)) for i in range(60)),
    *[(-3, "restated", date_at(0), 0.1, 0.2, timestamp_at(0))] * 2,
    (-2, "restated", date_at(0), nan, None, timestamp_at(60)),
    (-4, "restated", date_at(0), 0.3, 0.4, timestamp_at(120)),
    (-5, "restated", date_at(1), -1.0, -1.5, timestamp_at(120)),
    (-6, "no values", date_at(0), None, inf, timestamp_at(0)),
]

_POINT_WRITES = [
    *[
        (
            -9,
            "é =,%",
            None,
            timestamp_at(0),
            [("a b", 1.0), ("c=,", 2.0), ("a b", 3.0), ("a b", nan)],
        )
    ]
    * 2,
    (-8, "é =,%", "", timestamp_at(0), [("c=,", 1e-300), ("", 4.0), (None, 5.0), None]),
    (-7, "é =,%", "x =,", timestamp_at(0.000001), [("A", -0.5), ("é", 1e21)]),
    (-6, "é =,%", "", timestamp_at(0), None),
    (
        -5,
        "time_seriesé =,%",
        "return",
        timestamp_at(15),
        [("close", 9.0), ("volume", 9.0)],
    ),
]

EDGE_CASE_ROWS = {
    "tick_messages": _MESSAGES,
    "tick_archive": _ARCHIVE,
    "history_lines": _HISTORY,
    "daily_returns": _DAILY,
    "point_writes": _POINT_WRITES,
}
