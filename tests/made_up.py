"""Small input tables for the tests. All rows are synthetic, including the malformed CSV text."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faremill.sources.tables import SCHEMAS

HEADER = (
    "trip_id,fare_amount,pickup_datetime,pickup_longitude,pickup_latitude,"
    "dropoff_longitude,dropoff_latitude,passenger_count,remark"
)
START = datetime(2024, 1, 1)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema_ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema_ddl))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def trip(trip_id: int, **changes) -> dict:
    """Build a realistic trip record, deterministic per ID, with a fare based mainly on distance."""
    rng = random.Random(trip_id)
    lat_delta = rng.uniform(0.005, 0.09)
    lon_delta = rng.uniform(-0.06, 0.06)
    latitude = round(rng.uniform(40.72, 40.76), 6)
    longitude = round(rng.uniform(-74.0, -73.97), 6)
    pickup_time = START + timedelta(seconds=rng.randrange(120 * 86400))
    return {
        "trip_id": trip_id,
        "fare_amount": round(
            3 + 230 * math.hypot(lat_delta, 0.76 * lon_delta) + rng.expovariate(1), 1
        ),
        "pickup_datetime": pickup_time,
        "pickup_longitude": longitude,
        "pickup_latitude": latitude,
        "dropoff_longitude": round(longitude + lon_delta, 6),
        "dropoff_latitude": round(latitude + lat_delta, 6),
        "passenger_count": rng.randint(1, 6),
        "fleet_id": rng.choice([1, 1, 1, 2, 3, None]),
        "received_at": pickup_time + timedelta(days=rng.choice([0, 0, 0, 40])),
        **changes,
    }


def line(trip_id: int, **texts: str) -> str:
    """Format a trip as a CSV line, overriding the given fields with raw text."""
    values = trip(trip_id)
    values |= {
        "pickup_datetime": f"{values['pickup_datetime']} UTC",
        "remark": "",
        **texts,
    }
    return ",".join(str(values[column]) for column in HEADER.split(","))


def make_model_record(
    model_id: int, name: str, day: int, widths: list[int], weekdays: int = 7, **changes
) -> dict:
    rng = np.random.default_rng(abs(model_id))

    def make_batch_norm_params(units: int) -> dict:
        ranges = {
            "gamma": (0.5, 1.5),
            "beta": (-0.2, 0.2),
            "running_mean": (0, 0.5),
            "running_var": (0.3, 1.5),
        }
        return {
            tensor_name: rng.uniform(*bounds, units).tolist()
            for tensor_name, bounds in ranges.items()
        }

    layers = [
        {
            "weight": rng.normal(0, 0.3, (units, input_dim)).tolist(),
            "bias": rng.normal(0, 0.3, units).tolist(),
            **make_batch_norm_params(units),
        }
        for input_dim, units in zip([23, *widths], widths)
    ]
    layers[0]["bias"][0] = -1e9
    return {
        "model_id": model_id,
        "model_name": name,
        "saved_at": datetime(2022, 1, day),
        "dp": 0.2,
        "feature_mean": [40.74, -73.98, 40.78, -73.98, 3.0, 6.0],
        "feature_stddev": [0.03, 0.03, 0.04, 0.04, 1.5, 3.0],
        "hour_embedding": rng.normal(0, 1, (24, 12)).tolist(),
        "am_pm_embedding": rng.normal(0, 1, (2, 1)).tolist(),
        "weekday_embedding": rng.normal(0, 1, (weekdays, 4)).tolist(),
        "input_norm": make_batch_norm_params(6),
        "hidden_layers": layers,
        "out_weight": rng.normal(0, 1, widths[-1]).tolist(),
        "out_bias": 15.0,
        **changes,
    }


def make_trial_record(trial_id: int, run_id: int, **changes) -> dict:
    rng = random.Random(trial_id)
    lr = 10 ** rng.uniform(-4, -1)
    return {
        "trial_id": trial_id,
        "run_id": run_id,
        "lr": lr,
        "wd": 10 ** rng.uniform(-4, -0.6),
        "dp": rng.uniform(0.001, 0.5),
        "n_layers": rng.randint(1, 3),
        **{f"layer_{layer_no}": float(rng.randint(8, 64)) for layer_no in (1, 2, 3)},
        "status": "ok",
        "loss": round(3 + abs(math.log10(lr) + 2) + rng.random() / 5, 1),
        "finished_at": START,
        **changes,
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables covering every kind of edge case, skewed so that individual hot keys hold a third of the rows."""
    return {
        "trips": _make_trips(),
        "trip_lines": _make_lines(),
        "ride_lines": _make_ride_lines(),
        "trip_corrections": _make_corrections(),
        "fare_requests": _make_requests(),
        "tuning_runs": _make_runs(),
        "tuning_trials": _make_trials(),
        "fare_models": [
            make_model_record(
                1, "net", 1, [8], feature_stddev=[0.03, 0.03, 0.04, 0.04, 0.0, 3.0]
            ),
            make_model_record(2, "net", 2, [9, 8, 10]),
            make_model_record(-3, "Net", 2, [8]),
            make_model_record(4, "../a b/été", 9, [10]),
            make_model_record(2**62 + 1, "net", 9, [12, 8], weekdays=6),
        ],
    }


def _make_trips() -> list[dict]:
    edge_floats = math.nan, math.inf, -math.inf, -0.0, 0.0
    edge_cases = [
        *({name: None} for name in list(trip(0))[1:8]),
        *(
            {name: value}
            for name in ("fare_amount", "pickup_latitude", "dropoff_longitude")
            for value in edge_floats
        ),
        *({"fare_amount": fare} for fare in (2.49, 2.5, 200.0, 200.01)),
        *({"passenger_count": count} for count in (-1, 0, 7)),
        *(
            {"pickup_latitude": lat, "dropoff_latitude": lat}
            for lat in (39.999999, 40.0, 42.0, 42.000001)
        ),
        {
            "pickup_latitude": 40.7,
            "dropoff_latitude": 40.7,
            "pickup_longitude": -74.0,
            "dropoff_longitude": -74.0,
        },
        {
            "pickup_latitude": 40.7,
            "dropoff_latitude": -74.0,
            "pickup_longitude": -74.0,
            "dropoff_longitude": 40.7,
        },
        {"pickup_latitude": 407.1, "dropoff_longitude": -740.2},
        {"pickup_datetime": datetime(1969, 12, 31, 23, 59, 58, 500_000)},
        {"pickup_datetime": datetime(2000, 1, 1)},
        *({"pickup_datetime": datetime(2024, 3, 10, hour, 30)} for hour in (2, 6, 7)),
        {"pickup_datetime": datetime(2024, 2, 29, 23, 59, 59, 999_999)},
        {"pickup_datetime": datetime(2290, 5, 5, 5, 5, 5, 5), "fleet_id": 99},
        {"received_at": datetime(2030, 1, 1), "fare_amount": -1.0},
    ]
    valid_rows = [trip(trip_id) for trip_id in range(-5, 700)]
    edge_case_rows = [
        trip(1000 + i, **overrides) for i, overrides in enumerate(edge_cases)
    ]
    near_duplicates = [
        trip(8) | {"trip_id": trip_id, "fleet_id": 5} for trip_id in range(2000, 2250)
    ]
    rows = (
        valid_rows
        + valid_rows[::50]
        + edge_case_rows
        + edge_case_rows[::5]
        + near_duplicates
        + [trip(7)] * 500
    )
    return random.Random(0).sample(rows, len(rows))


def _make_lines() -> list[dict]:
    numbers = [
        "",
        '""',
        '"7"',
        "-0",
        "007",
        "1e3",
        "1.5E-2",
        "1e999",
        " 5",
        "5 ",
        "+5",
        ".5",
        "5.",
        "NaN",
        "$5",
    ]
    numbers += ["0x1", "٣", "3000000000"]
    times = [
        "",
        "2024-02-29T23:59:59Z",
        '"2024-03-10 02:30:00 UTC"',
        "2023-02-29 00:00:00 UTC",
    ]
    times += [
        "2024-01-01 24:00:00 UTC",
        "2024-01-01 00:00:60 UTC",
        "2024-01-01 00:00:00",
        "2024-01-01T00:00:00 UTC",
    ]
    times += ["0000-01-01 00:00:00 UTC"]
    remarks = [
        '"a, ""b"" c"',
        '""""',
        " é 🧾 ",
        "back\\",
        '"back\\"',
        '"open',
        'in"side',
        '"shut"x',
    ]
    remarks += ["a,b", "a\rb\r", "a b"]
    remarks += ['"' + 'word, ""quoted"" ' * 1500 + '"']
    edge_case_lines = [
        *(
            line(1, **{column: text})
            for column in ("fare_amount", "passenger_count")
            for text in numbers
        ),
        *(line(2, pickup_datetime=text) for text in times),
        *(line(3, remark=text) for text in remarks),
        *(text + line(4)[1:] for text in ("", str(2**63 - 1), str(2**63), "1.0")),
        *(
            "",
            " ",
            HEADER,
            ",,,,,,,,",
            line(5)[:40],
            line(5) + line(6),
            line(6),
            line(6),
        ),
    ]
    files = {
        "damaged.csv": dict(enumerate([HEADER, *edge_case_lines], 1)),
        "_a b+c/100% é*.csv": dict(enumerate([HEADER, *map(line, range(300))], 1)),
        "gaps.csv": {
            1: HEADER,
            5: line(1),
            9: "",
            1_200_000: line(2, pickup_datetime=""),
        },
        "header only.csv": {1: HEADER},
        "": {1: HEADER, 2: line(9, fare_amount="12")},
    }
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in files.items()
        for line_no, text in lines.items()
    ]
    return random.Random(0).sample(rows, len(rows))


def _make_ride_lines() -> list[dict]:
    header = 'key,"Fare_Amount",pickup_datetime,tolls,never'
    files = {
        "north/rides.csv": [
            header,
            *(f"{n:03d},{n},2024-03-10 02:30:00 UTC,{n % 3}," for n in range(90)),
        ],
        "south [old]/rides.csv": [
            "TOLLS,key,fare_amount",
            '1.5,"a, ""b""",7',
            '"",,8',
            "",
            "1,2",
            '1,"open,3',
        ],
        "east/rides.csv": [
            header,
            header,
            "k,9,2024-02-29T23:59:59Z,,",
            "k,9,,,k,9,,,",
        ],
        "odd names.csv": [
            'line_no,file_name,target,"a.b `c`, d",when',
            f"{2**63},x,-0,$5,2023-02-29 00:00:00 UTC",
        ],
        "header only.csv": ["key,meter_no"],
    }
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return random.Random(0).sample(rows, len(rows))


def _make_corrections() -> list[dict]:
    def correction(
        record_id: int, trip_id: int, day: int, voided: bool = False, **changes
    ) -> dict:
        return trip(
            trip_id,
            correction_id=record_id,
            corrected_at=START + timedelta(days=day),
            voided=voided,
            **changes,
        )

    rows = [
        correction(1, 10, 1, fare_amount=50.0),
        correction(2, 11, 1, voided=True),
        correction(3, 11, 2, fare_amount=51.0),
        correction(5, 12, 1, fare_amount=52.0),
        correction(4, 12, 2, voided=True),
        correction(6, 13, 1, fare_amount=53.0),
        correction(7, 13, 1, fare_amount=54.0),
        correction(8, 14, 1, fare_amount=None),
        correction(9, 1000, 1),
        correction(10, 9000, 1),
        correction(11, 9001, 1, voided=True),
        correction(12, 15, 1, pickup_datetime=datetime(2021, 6, 1)),
        *(correction(100 + i, 7, i % 5, fare_amount=20.0 + i) for i in range(30)),
    ]
    return rows + rows[::3]


def _make_requests() -> list[dict]:
    def request(request_id: int, trip_id: int, wait_seconds: float, **changes) -> dict:
        trip_record = trip(trip_id)
        requested_at = trip_record["pickup_datetime"] - timedelta(seconds=wait_seconds)
        model_id = [None, 1, 2, -3, 77, 2**62 + 1, 2**62][request_id % 7]
        return trip_record | {
            "request_id": request_id,
            "requested_at": requested_at,
            "model_id": model_id,
            **changes,
        }

    boundary_waits = [-1e-6, 0, 0.999999, 3600, 3600.000001]
    rows = [
        *(request(i, i, 600) for i in range(150)),
        *(request(200 + i, 7, 50.5 * i) for i in range(90)),
        *(
            request(300 + i, 20, wait_seconds, model_id=2)
            for i, wait_seconds in enumerate(boundary_waits)
        ),
        request(400, 21, 5, model_id=2) | {"trip_id": None},
        request(401, 9000, 5, model_id=2),
        request(402, 22, 5, model_id=2, pickup_latitude=math.nan),
        request(403, 23, 5, model_id=77, passenger_count=None),
        request(404, 24, 5, model_id=None, pickup_datetime=None),
        request(405, 25, 5, model_id=4, dropoff_longitude=math.inf),
    ]
    return rows + rows[::4] + rows[2:3] * 100


def _make_runs() -> list[dict]:
    defaults = {"started_at": START, "available_memory": 2**20, "train_rows": 100_000}
    edge_cases = [
        {
            "max_evals": 400,
            "parallelism": 4,
            "number_of_epochs": 2,
            "utilisation": 0.01,
        },
        {
            "max_evals": 0,
            "parallelism": 0,
            "train_rows": 32768,
            "available_memory": 2**40,
        },
        {"max_evals": -1, "train_rows": 0, "utilisation": math.nan},
        {"train_rows": None, "utilisation": math.inf},
        {"number_of_epochs": -1, "utilisation": 0.0},
        {"train_rows": 800_000_000, "available_memory": None},
        {"available_memory": -5},
        {"available_memory": 1},
    ]
    return [
        {"run_id": run_id, **defaults, **overrides}
        for run_id, overrides in enumerate(edge_cases, 1)
    ]


def _make_trials() -> list[dict]:
    failure_cases = [{"status": "fail", "loss": loss} for loss in (None, 0.1)]
    failure_cases += [{"loss": loss} for loss in (math.nan, -math.inf, None)]
    queued = {"status": "new", "loss": None, "finished_at": None}
    rows = [
        *(
            make_trial_record(trial_id, 1, **overrides)
            for trial_id, overrides in enumerate(failure_cases)
        ),
        *(
            make_trial_record(trial_id, 1, **(queued if trial_id % 6 == 0 else {}))
            for trial_id in range(10, 200)
        ),
        *(
            make_trial_record(12, 1, **queued) | {"trial_id": trial_id}
            for trial_id in (201, 202)
        ),
        make_trial_record(
            203, 1, **queued, lr=1e-4, wd=0.3, dp=0.5, layer_1=8.0, layer_2=64.0
        ),
        make_trial_record(
            204,
            1,
            lr=0.01,
            wd=1e-4,
            dp=0.001,
            n_layers=2,
            layer_1=32.0,
            layer_2=16.0,
            loss=2.5,
        ),
        *(
            make_trial_record(trial_id, 2, **(queued if trial_id >= 320 else {}))
            for trial_id in range(300, 323)
        ),
        *(
            make_trial_record(trial_id, 3, **(queued if trial_id >= 419 else {}))
            for trial_id in range(400, 423)
        ),
        *(make_trial_record(500 + run_id, run_id) for run_id in (4, 5, 6, 99)),
        make_trial_record(600, 7, status="fail", loss=None),
    ]
    return rows + rows[::7] + rows[20:21] * 130
