"""A small synthetic dataset of edge cases: ties, boundary values, nulls and corrupt values."""

import datetime
import math
from random import Random

from tests.builders import at, make_delivery, make_flat_row, make_wire_line

WEEK_S = 7 * 86_400
ADDRESSES = ["A00001", "A00002", "B0000F", "C0000A"]
# Near the home receiver, its geofence boundary, the antimeridian, the North Pole and (0, 0).
PLACES = [(33.0, -117.0), (33.445, -117.0), (52.0, 179.995), (89.985, 10.0), (0.0, 0.0)]
# Noon and just before midnight on both mapped days.
START_OFFSETS_S = [0, 43_000, WEEK_S, WEEK_S + 43_000]
STEPS_S = [0, 0, 0.001, 1, 2, 5, 10, 10, 15, 30, 30, 59.999, 60, 120, 600]


def _generate_event_times(rng: Random, count: int):
    for start_offset in START_OFFSETS_S:
        seconds = start_offset
        for _ in range(count):
            seconds = round(seconds + rng.choice(STEPS_S) * (rng.random() < 0.35), 3)
            yield seconds


def _generate_readings(rng: Random, seconds: float) -> dict:
    lat, lng = PLACES[(int(seconds) // 300 + (rng.random() < 0.1)) % len(PLACES)]
    lat, lng = (
        round(v + rng.choice([0, 0.00313, -0.00727, 0.01117]), 5) for v in (lat, lng)
    )
    choices = dict(
        cs=["ABC1    ", "abc1", " XY2", "XY2", "        "],
        alt=[0, 300, 301, 999, 1000, 1300, 6499, 6500, 30_000],
        gs=[0, 120, 480],
        trk=[0, 90, 135, 179, 180, 270, 359, 360],
        vr=[0, 640],
        sq=[421, 7500, 7700, 7700],
        emer=[0, 0, 0, 1],
        gnd=[0, 0, 0, 1],
    )
    values = {name: rng.choice(c) for name, c in choices.items() if rng.random() < 0.7}
    if rng.random() < 0.7:
        values |= dict(lat=lat, lng=round(lng - 360, 5) if lng > 180 else lng)
    return values


def _inject_bad_values(rng: Random, row: dict, bad_values: dict, rate: float) -> dict:
    fields_to_replace = [name for name in bad_values if rng.random() < rate]
    return row | {name: rng.choice(bad_values[name]) for name in fields_to_replace}


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


_BAD_READINGS = dict(
    cs=["", "Ünï"],
    alt=[-25, -5000, 10**12],
    trk=[-1],
    gnd=[-1],
    emer=[-1],
    lat=[None, 90.0, -90.0, 91.0, math.nan, math.inf, -0.0000001],
    lng=[None, 180.0, -180.0, 190.0, 540.0, -725.5, math.nan, -math.inf],
)


def _generate_flat_rows(rng: Random) -> list[dict]:
    bad_values = _BAD_READINGS | dict(
        sessionid=[None, "", "TBC"],
        hex=[None, "", "a00001"],
        sid=[None, "01", "x", "9" * 20],
        tt=[None, 4],
        dmg=[None],
        dml=[None],
        tmg=[
            None,
            "",
            "24:00:00.000000",
            "12:00:60.000000",
            "12:00:00",
            "12:00:00.000000\n",
        ],
        tml=[None, "noon"],
    )
    rows, session_starts = [], {}
    for seconds in _generate_event_times(rng, 220):
        address = rng.choice(ADDRESSES)
        session_start = session_starts.setdefault((address, seconds // 1500), seconds)
        sessionid = f"{address} {at(session_start):%Y-%m-%d %H:%M:%S.%f}"
        id_fields = dict(hex=address, sessionid=sessionid, sid=rng.choice("12"))
        row = make_flat_row(seconds, **id_fields, **_generate_readings(rng, seconds))
        rows += [
            _inject_bad_values(rng, row, bad_values, 0.02)
            for _ in range(rng.choice([1, 1, 2]))
        ]
    return _add_duplicates(rng, rows)


def _generate_feed_rows(rng: Random, flat_rows: list[dict]) -> list[dict]:
    bad_values = dict(
        mt=["X_1", "", "LONG"],
        sid=["01", "9" * 20],
        fid=[1, 10],
        hex=["a00001"],
        dmg=["2020/02/30", "0000/01/01", "1999/12/31"],
        tml=["24:00:00.000", "12:00:60.000", "12:00:00.500"],
        cs=['"Q', "Ünï", "A\nB"],
        alt=["-25", "-0", "007", "9" * 20],
        gs=["410.5"],
        lat=["-", ".", "5.", "-.5", "95.0", "9" * 400],
        lng=["190", "-0"],
        vr=["-640", "-"],
        emer=["-1"],
        gnd=["-1", "-", "1x"],
    )
    suffixes = [b"", b"\r\n", b"\n", b",extra"] * 9 + [
        b"\xff",
        b"\r\n" + make_wire_line(7).encode(),
    ]
    delays = [0, 0.5, 1, 2] * 6 + [59.999, 60, -59.999, -60, 4000]
    rows = []
    for seconds in _generate_event_times(rng, 200):
        fields = _generate_readings(rng, seconds) | {"hex": rng.choice(ADDRESSES)}
        fields = _inject_bad_values(rng, fields, bad_values, 0.015)
        row = make_delivery(len(rows), seconds, rng.choice(delays), **fields)
        rows.append(row | {"payload": row["payload"] + rng.choice(suffixes)})
    for bad_payload in (
        b"",
        b"STA,,1",
        b" " + rows[0]["payload"],
        b"\xef\xbb\xbf" + rows[0]["payload"],
    ):
        rows.append(make_delivery(len(rows), 0) | {"payload": bad_payload})
    for row in flat_rows[:30]:
        fields = {name: value for name, value in row.items() if value is not None}
        fields |= {name: str(row[name]).replace("-", "/") for name in ("dmg", "dml")}
        fields |= {name: str(row[name]).removesuffix("000") for name in ("tmg", "tml")}
        rows.append(make_delivery(len(rows), 0, **fields))
    return _add_duplicates(rng, rows)


def _generate_nested_rows(rng: Random, flat_rows: list[dict]) -> list[dict]:
    sessions = {}
    for row in flat_rows:
        if len(row["sessionid"] or "") > 3 and row["dmg"] and row["tmg"] == row["tml"]:
            event_time = row["tmg"] and datetime.datetime.fromisoformat(
                f"{row['dmg']} {row['tmg']}"
            )
            sessions.setdefault(row["sessionid"], []).append(
                row | {"mg": event_time, "ml": None}
            )
    rows = [
        dict(
            window_start=datetime.datetime.fromisoformat(key[7:]),
            hex=key[:6],
            transponder=messages,
        )
        for key, messages in list(sessions.items())[::2]
    ]
    for seconds, messages in enumerate([[], [None], [None, dict(lat=1.0, lng=190.0)]]):
        rows.append(
            dict(
                window_start=at(seconds + 0.5),
                hex="d0000d",
                sid=7,
                transponder=messages,
            )
        )
    return _add_duplicates(rng, [row | {"mt": "MSG"} for row in rows])


def _generate_text_archive_rows(rng: Random, flat_rows: list[dict]) -> list[dict]:
    tolerated_values = dict(
        alt=[" +5 ", "-007"],
        lat=["1e1", " .5", "5."],
        tmg=["01:02:03", " 01:02:03.4"],
        dmg=[None],
    )
    invalid_values = dict(
        alt=["ground", "410.5", "", "9" * 20, "\t5", "５"],
        lat=["NaN", "1e999", "1d", "."],
        dmg=["2020-11-31", "2020-1-1", "0000-01-01"],
        tml=["24:00:00", "01:02:03.", "01:02:03.1234567"],
    )
    text_rows = [
        {name: None if v is None else str(v) for name, v in row.items()}
        for row in flat_rows
    ]
    valid_rows = [
        _inject_bad_values(
            rng,
            {name: str(v) for name, v in make_flat_row(s).items()},
            tolerated_values,
            0.3,
        )
        for s in range(40)
    ]
    corrupt_rows = [
        _inject_bad_values(rng, row, invalid_values, 0.15) for row in text_rows[:150]
    ]
    rows = [row | {"file_name": "sound.avro"} for row in valid_rows]
    return _add_duplicates(
        rng, rows + [row | {"file_name": "damaged.avro"} for row in corrupt_rows]
    )


def _generate_typed_archive_rows() -> list[dict]:
    base = dict(
        hex="A00001",
        tt=3,
        sid=-1,
        dmg=at(0).date(),
        tmg=0,
        tml=86_399_999_999,
        gnd=True,
    )
    altitudes = [0.5, -0.5, 1.5, 2.5, 0.49999999999999994, -0.0, 1e15, None]
    rows = [
        base | dict(file_name="sound.avro", alt=v, lat=math.nan, emer=False)
        for v in altitudes
    ]
    bad_fields = [
        dict(alt=math.nan),
        dict(vr=-math.inf),
        dict(gs=2.0**63),
        dict(tmg=86_400_000_000),
    ]
    for i, bad_field in enumerate([*bad_fields, dict(tml=-1)]):
        rows += [
            base | {"file_name": f"damaged-{i}.avro"} | overrides
            for overrides in ({}, bad_field)
        ]
    return rows


def _generate_registry_rows() -> list[dict]:
    base = dict(icao24="a00001", operator="Alpha Air", model="M1", typecode="T1")
    return [
        base,
        base,
        base | dict(operator="Ålpha", model=None, registered="2001-01-01", typecode=""),
        dict(icao24="a00002", operator=" ", typecode="T2", registration="X-1"),
        dict(icao24="a00002", operator="", typecode="T1"),
        dict(icao24="b0000f", typecode="T9"),
        dict(icao24=" C0000A", operator="Gamma"),
        dict(icao24="", operator="Nobody"),
        dict(operator="Nobody"),
    ]


def _generate_aircraft_type_rows() -> list[dict]:
    jet = dict(
        designator="T1", aircraftdescription="LandPlane", enginetype="Jet", wtc="M"
    )
    return [
        jet,
        jet | dict(enginetype=None),
        jet | dict(designator="T2", wtc="H"),
        *[jet | dict(designator="T2", wtc=None)] * 2,
        jet | dict(designator=""),
        jet | dict(designator=None),
    ]


def _generate_csv_records(files: dict[str, list[str]]) -> list[dict]:
    return [
        dict(
            file_name=name,
            exported_on=at(WEEK_S * (i // 2)).date(),
            record_no=n,
            csv_text=text,
        )
        for i, (name, records) in enumerate(files.items())
        for n, text in enumerate(["header", *records], 1)
    ]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    flat_rows = _generate_flat_rows(rng)
    valid_type_record = 'a,"b,""c""",,"", d ,e\\,"f\\",'
    make_record = "{},,,,,,,,,{}".format
    return dict(
        transponder=flat_rows,
        feed_messages=_generate_feed_rows(rng, flat_rows),
        transponder_v2=_generate_nested_rows(rng, flat_rows),
        historic=_generate_text_archive_rows(rng, flat_rows),
        historic_typed=_generate_typed_archive_rows(),
        aircraft_database=_generate_registry_rows(),
        aircraft_types=_generate_aircraft_type_rows(),
        types_csv=_generate_csv_records(
            {
                "sound.csv": [valid_type_record, valid_type_record, "", ",,,,,,,"],
                "short.csv": [valid_type_record, "a,b"],
                "long.csv": [valid_type_record, valid_type_record + ","],
                "broken.csv": [valid_type_record, '"a\nb",,,,,,,'],
                "stray.csv": [valid_type_record, 'a"b",,,,,,,'],
            }
        ),
        registry_csv=_generate_csv_records(
            {
                "a.csv": [
                    make_record("A00001 ", "One"),
                    make_record("e00001", "One"),
                    '"x\r\ny"',
                    ",",
                ],
                "b.csv": [
                    make_record("e00001", "Two"),
                    make_record("c0000a", '""'),
                    "," * 26,
                ],
                "c.csv": [
                    make_record("e00001", "Two"),
                    "c0000a",
                    f'f00001,"{'""' * 20_000}"',
                ],
                "d.csv": [make_record("a00002", "Lost"), "," * 27],
                "e.csv": [
                    make_record("e00001", "X"),
                    make_record("e00001", ""),
                    make_record("c0000a", "Z"),
                ],
                "f.csv": [make_record("a00002", "Lost"), 'x,"open'],
            }
        ),
    )
