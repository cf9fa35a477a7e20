"""Hand-computed golden cases for the three rules. Distinct vehicle IDs let them share one feed."""

from tests.helpers import make_crossing, make_report, stop

# Each case is a tuple of (input reports, expected rows).
SPEED_CASES = {
    "at the limit": ([make_report(0, 1, 52900, spd=90)], []),
    "just above": ([make_report(30, 2, 54100, spd=91)], [(30, 2, 1, 10, 0, 91)]),
    "entry ramp": (
        [make_report(30, 3, 370000, spd=95, lane=0, dir=1)],
        [(30, 3, 1, 70, 1, 95)],
    ),
    "exit ramp, twice": (
        2 * [make_report(60, 4, spd=100, lane=4)],
        2 * [(60, 4, 1, 10, 0, 100)],
    ),
}


def make_alert(vid: int, time1: int, time2: int) -> tuple:
    return (time1, time2, vid, 1, 10, 0, 53000)


ACCIDENT_CASES = {
    "four reports": (stop(11, [0, 30, 60, 90]), [make_alert(11, 0, 90)]),
    "three reports": (stop(12, [0, 30, 60]), []),
    "long stop off the window grid": (
        stop(13, range(7, 158, 30)),
        [make_alert(13, 7, 97), make_alert(13, 37, 127), make_alert(13, 67, 157)],
    ),
    "moved one metre": (stop(14, [0, 30, 90]) + stop(14, [60], pos=53001), []),
    "lost report": (stop(15, [0, 30, 90, 120]), []),
    "speed and lane are ignored": (
        [make_report(30 * n, 16, spd=40, lane=n + 1) for n in range(4)],
        [make_alert(16, 0, 90)],
    ),
    "burst in four windows": (stop(17, range(4)), 4 * [make_alert(17, 0, 3)]),
    "five reports": (stop(18, range(5)), []),
    "a repeat counts": (stop(19, [0, 30, 30, 60]), 2 * [make_alert(19, 0, 60)]),
    "a repeat elsewhere": (stop(20, [0, 30, 60]) + stop(20, [30], pos=53001), []),
    "place of the first report": (
        stop(21, [0]) + stop(21, [30, 60, 90], xway=0),
        [make_alert(21, 0, 90)],
    ),
    "before time 0": (stop(22, [-100, -70, -40, -10]), [make_alert(22, -100, -10)]),
    "tie for the first report": (
        stop(23, [0], seg=11, dir=-1) + stop(23, [0, 60, 90]),
        [make_alert(23, 0, 90)],
    ),
}

U_TURN = [
    (0, 1, 296000),
    (30, 1, 291000),
    (60, 1, 286000),
    (90, 0, 291000),
    (120, 0, 296000),
]

AVG_SPEED_CASES = {
    "eastbound at 30 m/s": (make_crossing(31, 900), [(0, 870, 31, 1, 0, 67)]),
    "westbound at 30 m/s": (make_crossing(32, -900), [(0, 870, 32, 1, 1, 67)]),
    "62.56 mph truncates to 60": (make_crossing(33, 839), []),
    "exactly 28 m/s": (make_crossing(34, 840), [(0, 930, 34, 1, 0, 62)]),
    "leaves in segment 55": (make_crossing(35, 900)[:24], []),
    "a lost report splits the stay": (
        make_crossing(36, 900)[:15] + make_crossing(36, 900)[16:],
        [],
    ),
    "highway of the exit": (
        make_crossing(37, 900)[:15] + make_crossing(37, 900, xway=2)[15:],
        [(0, 870, 37, 2, 0, 67)],
    ),
    "skips a segment": (
        [make_report(30 * n, 38, 5280 * seg) for n, seg in enumerate([52, 53, 55, 56])],
        [],
    ),
    "reports 31 s apart": (make_crossing(39, 900, every_s=31), []),
    "no time passes": (make_crossing(40, 5280, every_s=0)[:5], []),
    "u-turn": (
        [
            make_report(time_s, 41, pos, dir=direction)
            for time_s, direction, pos in U_TURN
        ],
        [],
    ),
    "any other direction is west": (
        make_crossing(42, -900, dir=7),
        [(0, 870, 42, 1, 7, 67)],
    ),
    "backwards is not fast": (make_crossing(43, -900, dir=0), []),
    "across time 0": (
        make_crossing(44, 900, start_s=-450),
        [(-450, 420, 44, 1, 0, 67)],
    ),
}

CASES = {
    "speedfines": SPEED_CASES,
    "accidents": ACCIDENT_CASES,
    "avgspeedfines": AVG_SPEED_CASES,
}

FEED = sorted(
    row for cases in CASES.values() for reports, _ in cases.values() for row in reports
)

EXPECTED = {
    name: [row for _, rows in cases.values() for row in rows]
    for name, cases in CASES.items()
}

# Synthetic edge-case and malformed lines, mapped to their expected validation results.
LINE_VERDICTS = {
    "1,2,3,4,1,0,7,8": "ok",
    "2,2,3,4,1,0,7,8,,": "ok",
    "+3,002,-3,4,1,0,7,8": "ok",
    "4,2,3,4,1,0,-2147483648,2147483647": "ok",
    "5,2,3,4,1,0,7," + "0" * 40 + "8": "ok",
    "4,2,3,4,1,0,7": "arity",
    "4,2,3,4,1,0,7,": "arity",
    "5,2,3,4,1,0,7,8,9": "arity",
    ",1,2,3,4,1,0,7,8": "arity",
    "1;2;3;4;1;0;7;8": "arity",
    "1,2,3,4,1,0,7,8, ": "arity",
    ",,,,,,,": "arity",
    "": "arity",
    None: "arity",
    "1,2,3,4," * 5000: "arity",
    "6,2, 3,4,1,0,7,8": "field",
    "7,2,,4,1,0,7,8": "field",
    "8,2,3,4,x,0,7,8": "field",
    "9,2,3.0,4,1,0,7,8": "field",
    "9,2,1e2,4,1,0,7,8": "field",
    "9,2,+-3,4,1,0,7,-": "field",
    "10,2,3,4,1,0,7,2147483648": "field",
    "10,2147483648,99,4,1,0,7,8": "field",
    '11,2,"3",4,1,0,7,8': "field",
    "time,vid,spd,xway,lane,dir,seg,pos": "field",
    "1,2,\N{ARABIC-INDIC DIGIT THREE},4,1,0,7,8": "field",
    "\N{BYTE ORDER MARK}1,2,99,4,1,0,7,8": "field",
    "1,2,99,4,1,0,7,8\r": "field",
    "1,2,99,4,1,0,7,8\n": "field",
}
