"""Build a small synthetic export covering the edge cases the table schemas allow.

Includes nulls in nullable columns, duplicate payloads, timestamp ties, both DST transitions, JSON type
mismatches, deliberately malformed bodies, and stations at a pole and on both sides of the antimeridian.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import (
    make_address_component,
    entry,
    to_epoch_seconds,
    forecast,
    make_geocode_response,
    hour,
    make_interval,
    make_location,
    make_poll,
    make_reading,
    station,
    make_weather_row,
    write_export,
)
from velotide import schemas

ZIPS = ["07302", "10001", "1000", "", None]
STATUSES = ["In Service"] * 12 + [
    "in service",
    " In Service ",
    "In Service\t",
    "Not In Service",
    "",
    None,
]
COUNTS = [0] * 6 + [1, 2, 3, 4, 9, 25, -1, None]
STATION_NAMES = ["Alder", "alder", "Alder ", "", "0", 'Ünï "q" \\ \n 🚲', None]
CONTACT_TIMES = [
    "2024-11-04 05:03:11 PM",
    "2024-11-03 12:00:00 AM",
    "2024-11-03 12:59:59 PM",
    "2024-03-10 02:30:00 AM",
    "2024-11-04T17:03:11",
    "1969-12-31 07:00:00 PM",
    "2024-11-04 00:03:11 AM",
    "2024-11-04 05:03:11 pm",
    "2024-11-04 5:03:11 PM",
    "2024-11-04 17:03:11",
    "2024-11-04T17:03:11\n",
    "2024-11-04T24:00:00",
    "2023-02-29T10:00:00",
    " 2024-11-04T17:03:11",
    "",
    None,
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "42",
    "<html>busy</html>",
    '{"error": "busy"}',
    '{"stationBeanList": [{"id": 1}',
    '{"stationBeanList": [], "results": [], "hourly": {"data": []}} trailing',
    '{"stationBeanList": {}, "results": "none", "hourly": {"data": null}}',
    '{"StationBeanList": [], "Results": [], "hourly": []}',
    "{'results': []}",
    "1, 2",
    '{"results": []}]',
]
POSITIONS = [
    *((40.7 + 0.002 * step, -74.0) for step in (0, 0, 1, 2, 3, 6)),
    (-16.5, 179.999),
    (-16.5, -179.999),
    (89.999, 10),
    (89.999, -170),
    (0, 0),
    (0, 0.00000001),
    (None, -74.0),
]
STATION_IDS = [0, *range(2, len(POSITIONS)), 2**40]


def build_export(output_dir, seed=7):
    rng = random.Random(seed)
    choice = rng.choice
    feed_station_ids = [*STATION_IDS, 77, 78]

    def sample_ids(count):
        return rng.sample(range(-50, 10**12), count)

    def make_station_entry():
        edge_cases = [
            {"id": choice([None, -1, "7", 7.5, True, "pending"])},
            {"availableBikes": choice(["n/a", "3", 2.5, 2**40, None, [1]])},
            {"latitude": choice([None, "40.7", 140.0, 40.123456785, 0])},
            {"testStation": choice([True, False, "true", 1])},
            {
                choice(["city", "landMark", "stationName"]): choice(
                    ["🚲" * 255, "x" * 256]
                )
            },
            {"stationName": choice(STATION_NAMES), "statusValue": choice(STATUSES)},
            {"kiosk": choice([{"open": True}, [], None, 1.5]), "ID": 3},
        ]
        fields = {
            "availableBikes": choice(COUNTS),
            "availableDocks": choice(COUNTS),
            **choice(edge_cases + [{}] * 7),
        }
        return choice(
            [{**entry(choice(feed_station_ids[1:])), **fields}] * 15
            + [None, 3, "text", []]
        )

    def make_hourly_forecast(time):
        edge_cases = [
            {"time": choice([None, "noon", 1.5])},
            {"ozone": choice([None, "n/a", "1", 999.994, 999.995, -9999, 1e50])},
            {"humidity": choice([1.005, -1.005, 0.0049, 5e-05])},
            {"summary": choice([None, "It's wet", "x" * 256])},
        ]
        fields = {
            "temperature": choice([-0.5, 40, 40.01, 55.5]),
            "precipIntensity": choice([0, 0.004, 0.2]),
        }
        return choice(
            [{**hour(time, **fields), **choice(edge_cases + [{}] * 12)}] * 20 + [None]
        )

    def make_geocode_result():
        component_types = [
            "postal_code",
            "neighborhood",
            "sublocality",
            "sublocality_level_1",
            None,
        ]
        component_types += [
            "administrative_area_level_1",
            "administrative_area_level_2",
        ]
        names = [*STATION_NAMES, *ZIPS, "10001-1234"]
        components = [
            make_address_component(
                choice(names),
                *rng.sample(component_types, choice([0, 1, 2])),
                long_name=choice(names),
            )
            for _ in range(5)
        ]
        return choice(
            [
                components,
                components,
                [None, {"short_name": "Birch", "types": None}, *components],
                None,
            ]
        )

    def add_malformed_and_duplicates(payloads, id_column):
        malformed = [
            {**choice(payloads), id_column: 10**13 + n, "body": body}
            for n, body in enumerate(MALFORMED_BODIES)
        ]
        payloads = payloads + malformed
        payloads += rng.sample(payloads, 8) + [payloads[0]] * 20
        return rng.sample(payloads, len(payloads))

    start_times = [
        datetime(2024, 3, 10, 1),
        datetime(2024, 11, 2, 22),
        datetime(2024, 11, 3, 15),
        datetime(2024, 11, 4, 15),
    ]
    poll_times = [
        start + timedelta(minutes=5 * step)
        for start in start_times
        for step in range(48)
    ]
    interval_times = [
        datetime(2024, 10, 26) + timedelta(minutes=15 * step) for step in range(4 * 96)
    ] + poll_times[::9]
    hours = {time.replace(minute=0) for time in poll_times + interval_times}
    hours = sorted(hours | {time.replace(month=9) for time in hours})

    readings = [
        make_reading(
            reading_id,
            choice(feed_station_ids + [2] * 8),
            time,
            choice(COUNTS + [0] * 20),
            choice(COUNTS),
            choice(STATUSES),
        )
        | {"last_communication_time": choice(CONTACT_TIMES)}
        for reading_id in sample_ids(3_000)
        for time in [
            choice(poll_times) + timedelta(seconds=choice([0, 0, 0, 1, 299, 0.25]))
        ]
    ]
    polls = [
        make_poll(
            poll_id,
            choice(poll_times[::5]),
            *(make_station_entry() for _ in range(choice([0, 6, 12]))),
        )
        | choice([{}] * 5 + [{"fetched_at": time}])
        for poll_id in sample_ids(80)
        for time in [1_730_610_000 + 600 * rng.randrange(12)]
    ]
    polls[1]["body"] = json.dumps(
        json.loads(polls[1]["body"]), indent=2, ensure_ascii=False
    )
    forecasts = [
        forecast(
            response_id,
            choice([*ZIPS, *ZIPS[:2], "100011"]),
            start + 1_800 * rng.randrange(-20, 20),
            *map(make_hourly_forecast, times),
        )
        for response_id in sample_ids(120)
        for start in [to_epoch_seconds(choice([*start_times, datetime(2024, 10, 28)]))]
        for times in [[start + 3_600 * step for step in (*range(7), 3)]]
    ]
    availability = [
        make_interval(
            station_id,
            time,
            choice(COUNTS),
            choice(COUNTS),
            latitude=latitude,
            longitude=longitude,
            zip=choice(ZIPS),
        )
        | {
            "station_status": choice(STATUSES),
            "borough": choice([STATION_NAMES[station_id % 2]] * 20 + [None]),
            "hood": choice(STATION_NAMES),
        }
        | {
            "temperature": choice([-0.5, 40, 55.5, None]),
            "precip_intensity": choice([0, 0, 0.2, None]),
        }
        | {
            "wind_speed": choice([0, 3.5, 12]),
            "weather_status": choice(
                ["observed", "observed", "predicted", "Predicted", None]
            ),
        }
        for station_id, (latitude, longitude) in zip(STATION_IDS, POSITIONS)
        for time in interval_times
        if rng.random() < 0.9
    ]
    geocode_fetch_times = [10, to_epoch_seconds(start_times[0])]
    rows_by_table = {
        schemas.STATIONS: [
            station(
                station_id,
                name=choice(STATION_NAMES),
                latitude=latitude,
                longitude=longitude,
                total_docks=choice([None, 0, 9, 30]),
            )
            | {"postal_code": choice([*ZIPS, " 07302-1 ", "  "])}
            for station_id, (latitude, longitude) in zip(STATION_IDS, POSITIONS)
        ],
        schemas.STATION_LOCATIONS: [
            make_location(
                location_id,
                choice(feed_station_ids[::2] + [2]),
                choice(ZIPS),
                hood_1=choice(STATION_NAMES),
                borough=choice(STATION_NAMES),
            )
            for location_id in sample_ids(16)
        ]
        + [
            make_location(-100 - station_id, station_id, ZIPS[station_id % 3])
            for station_id in (2, 4, 6, 78)
        ],
        schemas.WEATHER: [
            make_weather_row(
                zip_code,
                time,
                choice(["observed", "observed", "predicted", "Observed"]),
                summary=choice(STATION_NAMES),
            )
            | {
                "temperature": choice([-0.5, 40, 55.5]),
                "precip_intensity": choice([0, 0.2]),
            }
            | (
                {"status": "observed", "precip_intensity": time.day % 2}
                if time.hour == 16
                else {}
            )
            for zip_code in ZIPS[:-1]
            for time in hours
            if rng.random() < 0.7
        ],
        schemas.STATIONS_RAW: [
            {
                "id": row_id,
                "data": payload["body"] or "null",
                "created_at": choice(poll_times[::20]),
            }
            for row_id, payload in zip(
                sample_ids(30), add_malformed_and_duplicates(polls, "poll_id")
            )
        ],
        schemas.DOCKS: readings,
        schemas.AVAILABILITY: availability,
        schemas.SNAPSHOTS: add_malformed_and_duplicates(polls, "poll_id"),
        schemas.FORECASTS: add_malformed_and_duplicates(forecasts, "response_id"),
        schemas.GEOCODES: add_malformed_and_duplicates(
            [
                make_geocode_response(
                    response_id,
                    choice(feed_station_ids),
                    *(make_geocode_result() for _ in range(choice([0, 1, 3]))),
                    fetched_at=choice(geocode_fetch_times),
                )
                for response_id in sample_ids(40)
            ],
            "response_id",
        ),
    }
    return write_export(output_dir, rows_by_table)
