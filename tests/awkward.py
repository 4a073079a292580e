"""Generate small edge-case tables. All vehicles, names and corrupted cells are synthetic test data."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cellfade.schema import (
    CHARGE,
    DECLARED_COLUMNS,
    ENERGY,
    HISTORY_SCHEMA,
    M_VS,
    REQUIRED_COLUMNS,
    TEMPERATURE,
    TIME,
    UNIT,
)
from tests.helpers import DAY, make_reading

SCHEMAS = {
    "readings": to_arrow_schema(HISTORY_SCHEMA),
    "new_readings": to_arrow_schema(HISTORY_SCHEMA),
    "data_files": pa.schema(
        {"path": "string", "modified_at": "timestamp[us]", "content": "string"}
    ),
    "upload_files": pa.schema(
        {
            "upload_id": "int64",
            "uploaded_at": "timestamp[us]",
            "path": "string",
            "content": "string",
        }
    ),
    "refresh_runs": pa.schema(
        {"run_id": "int64", "triggered_at": "timestamp[us]", "run_type": "string"}
    ),
}

# Load timestamps span a month boundary and include the hour skipped by the European DST transition.
START = datetime(2023, 3, 26, 2, 30)
NAN = float("nan")
DIRTY_VALUES = {
    CHARGE: [None, NAN, 0.0, -0.0, -1.0, 127.5],
    TEMPERATURE: [None, None, NAN, NAN, 0.0, -0.0, -273.0],
    M_VS: [None, NAN, 0.0, -0.0],
    UNIT: [None, 0],
    TIME: [None, 0],
    ENERGY: [None, 0, -1, 655_350],
}
FLEETS = ["North", " north ", "NORTH", "Östra", "ÖSTRA", "车队", "a, b", "", " ", None]
NUMERIC_EDGE_CASES = [
    "",
    " ",
    "N/A",
    "NaN",
    "inf",
    "1d",
    "0x10",
    "1e",
    "--",
    "1.2.3",
    "12,5",
    "١٢",
    "1e999",
    "+.5",
    "7.",
]
FILE_NAMES = [
    "a b.csv",
    "100%+(1).csv",
    "%41.csv",
    "_under.csv",
    ".dot.csv",
    "x[1]{2}*.csv",
    "é.csv",
    "k=v.csv",
]


def _generate_series(
    rng: random.Random, unit: int, time: int, n_bursts: int, ticks: int = 1
) -> list[dict]:
    """Generate bursts of driving, charging and stuck-sensor readings, many of which span midnight."""
    rows = []
    capacity = rng.uniform(400, 900)
    odometer_m = rng.randrange(30_000_000)
    base_temp = rng.randrange(-12, 25)
    for _ in range(n_bursts):
        time += rng.choice(
            [1_800, 1_801, 3_600, 3_601, DAY, DAY + 1, 3 * DAY, 9 * DAY, 31 * DAY]
        )
        if rng.random() < 0.5:
            time += -time % DAY + DAY - rng.choice([0, 60, 600, 2_000])
        capacity *= rng.choice([0.995] * 8 + [0.85, 1.15])
        charge_step = rng.choice([-1.5, 0, 2.0])
        charge = rng.randrange(80, 120) / 2
        fleet = rng.choice(FLEETS)
        for _ in range(rng.randint(1, 12)):
            time += ticks * rng.choice([1, 60, 60, 300, 1_800])
            charge += charge_step * rng.choice([0, 1, 1])
            odometer_m = (
                5
                if rng.random() < 0.01
                else odometer_m + (charge_step < 0) * rng.choice([0, 700, 90_000])
            )
            signals = {
                "odometer_distance_m": odometer_m,
                "vehicle_speed_kph": rng.choice([0] * 8 + [35.5]),
                "hvbatt_max_cell_temp_c": base_temp + rng.randrange(9),
                "hvbatt_min_cell_temp_c": base_temp - rng.randrange(3),
                "altitude": rng.choice([-3, 0, 250]),
                "hvac_cycle_wh": rng.randrange(3_000),
            }
            raw_signals = {
                name: rng.choice(
                    [f"{value}"] * 15
                    + [f" {value} ", None, rng.choice(NUMERIC_EDGE_CASES)]
                )
                for name, value in signals.items()
            }
            energy = round(capacity * charge + charge_step * rng.randrange(40))
            temperature = base_temp + rng.randrange(-12, 12) / 2
            m_vs = rng.choice([-0.5, 0.5, 0.5, 0.5, 2.0, 10.0, 31.5])
            rows.append(
                make_reading(
                    unit,
                    time,
                    energy,
                    charge,
                    temperature,
                    m_vs,
                    fleet=fleet,
                    c0=len(rows),
                    **raw_signals,
                )
            )
    return rows


def _inject_dirty_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Inject invalid values, duplicates, and conflicting readings with the same timestamp."""
    dirty_rows = []
    for row in rows:
        column = rng.choice(list(DIRTY_VALUES))
        dirty_rows.append(
            row | {column: rng.choice(DIRTY_VALUES[column])}
            if rng.random() < 0.12
            else row
        )
        while rng.random() < 0.15:
            column = rng.choice([ENERGY, CHARGE, TEMPERATURE, M_VS])
            overrides = {
                column: row[column] + rng.choice([-1, 0, 0, 1]),
                "fleet": rng.choice(FLEETS),
                "altitude": "130",
            }
            dirty_rows.append(row | overrides)
    return dirty_rows


def _generate_fleet_readings(rng: random.Random) -> list[dict]:
    rows = _generate_series(rng, 1, 1_680_000_000, 120)
    rows += [rows[50] | {ENERGY: 20_000 + rng.randrange(30)} for _ in range(90)] + [
        rows[200]
    ] * 130
    for unit in range(2, 14):
        rows += _generate_series(
            rng, unit, 1_680_000_000, rng.choice([1, 4, 9, 20, 30])
        )
    rows += _generate_series(rng, -7, -40 * DAY, 14)
    rows += _generate_series(rng, 2**53 + 1, 1_680_000_000, 10)
    rows += _generate_series(rng, 3, 1_680_000_000_000, 2, ticks=1_000)
    rows += [
        make_reading(99, 100 + step, 30_000 - step**2, temperature=90.0 + step % 2 * 10)
        for step in range(8)
    ]
    rows += [
        make_reading(98, 100 + step, 30_000 - 3 * step**2, temperature=150.0)
        for step in range(4)
    ]
    return _inject_dirty_rows(rng, rows)


def _assign_source_files(
    rng: random.Random, rows: list[dict], file_names: list[str]
) -> list[dict]:
    load_times = {
        name: START
        + timedelta(hours=12 * rng.randrange(20), microseconds=rng.randrange(2))
        for name in file_names
    }
    assigned_rows, name = [], file_names[0]
    for row in rows:
        name = rng.choice(file_names) if rng.random() < 0.1 else name
        assigned_rows.append(row | {"source_file": name, "loaded_at": load_times[name]})
    return rng.sample(assigned_rows, len(assigned_rows))


def _csv_content(rng: random.Random, rows: list[dict]) -> str:
    required = [column.header for column in REQUIRED_COLUMNS]
    headers = required + rng.sample(
        ["", "", "fleet", "fleet", "Altitude", "Unnamed: 0.1", "note", "note", "a,b"], 3
    )
    rng.shuffle(headers)
    if rng.random() < 0.2:
        to_corrupt = rng.choice(required)
        headers[headers.index(to_corrupt)] = rng.choice(
            [f" {to_corrupt}", to_corrupt.upper(), rng.choice(required)]
        )
    header_to_column = {column.header: column.name for column in DECLARED_COLUMNS}

    def quote_cell(cell: str) -> str:
        return '"' + cell.replace('"', '""') + '"'

    def format_line(cells: list[str]) -> str:
        return ",".join(
            quote_cell(cell) if "," in cell or rng.random() < 0.1 else cell
            for cell in cells
        )

    def format_cell(row: dict, header: str) -> str:
        value = (
            row.get(header_to_column[header])
            if header in header_to_column
            else 'said "ok", left'
        )
        text = "" if value is None else str(value)
        variants = [f" {text} ", rng.choice(NUMERIC_EDGE_CASES)] + (
            [f"{text}.75", f"{value:.4e}"] if isinstance(value, int) else []
        )
        return rng.choice(variants) if rng.random() < 0.06 else text

    lines = [format_line(headers)]
    for row in rows:
        text = format_line([format_cell(row, header) for header in headers])
        edge_cases = [
            ["", text],
            ["  "],
            [text[: rng.randrange(len(text))]],
            [text + ",surplus"],
            [text, text],
            [lines[0]],
        ]
        lines += rng.choice(edge_cases) if rng.random() < 0.15 else [text]
    newline = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"])
        + newline.join(lines)
        + rng.choice(["", newline])
    )


def tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    rows = _generate_fleet_readings(rng)
    file_names = FILE_NAMES + [
        f"{prefix}{number}.csv" for prefix in "fF" for number in range(30)
    ]
    readings = _assign_source_files(rng, rows, file_names)
    redelivered = [row for row in readings if row["source_file"] in file_names[:8]]
    new_readings = [
        row
        for row in redelivered
        if row["source_file"] in file_names[:2] or rng.random() < 0.7
    ]
    new_readings += _inject_dirty_rows(
        rng, [row for row in redelivered if row["source_file"] == file_names[2]]
    )
    late_rows = [
        row | {TIME: row[TIME] + rng.choice([-2 * DAY, -1, 0, 30])}
        for row in rng.sample(rows, 80)
        if row[TIME]
    ]
    new_readings += _assign_source_files(
        rng, late_rows, ["late.csv", file_names[9]]
    ) + [make_reading(0, 5, source_file=file_names[10])]

    def generate_content() -> str:
        start = rng.randrange(len(rows))
        return (
            _csv_content(rng, rows[start : start + rng.choice([0, 3, 25, 60])])
            if rng.random() < 0.92
            else ""
        )

    paths = file_names[:30] + [
        "UPPER.CSV",
        "notes.txt",
        "f1.csv.bak",
        "old/f2.csv",
        "p=1/f3.csv",
    ]
    files = [
        {
            "path": path,
            "modified_at": START + timedelta(days=rng.randrange(9)),
            "content": generate_content(),
        }
        for path in paths
    ]
    files += [
        {"path": path, "modified_at": START, "content": None}
        for path in ("locked.csv", "locked.txt")
    ]
    subfolders = ["", "a/", "b/deep er/", "done.csv/", "_x/"]
    uploaded_names = file_names[:14] + ["new.csv", "n.CSV"]
    uploads = [
        {
            "upload_id": upload_id,
            "uploaded_at": uploaded_at,
            "path": path,
            "content": generate_content(),
        }
        for upload_id in (-1, 2, 3, 10, 11, 12)
        for uploaded_at in [
            START + timedelta(days=rng.randrange(3), microseconds=rng.choice([0, 120]))
        ]
        for path in sorted(
            {rng.choice(subfolders) + rng.choice(uploaded_names) for _ in range(8)}
        )
    ]
    runs = [
        {
            "run_id": run_id,
            "triggered_at": START + timedelta(hours=12 * rng.randrange(-2, 18)),
            "run_type": "manual",
        }
        for run_id in range(25)
    ]
    return dict(zip(SCHEMAS, (readings, new_readings, files, uploads, runs)))


def write_tables(folder: Path, seed: int = 0) -> Path:
    for name, rows in tables(seed).items():
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return folder


def write_empty_tables(folder: Path) -> Path:
    for name, schema in SCHEMAS.items():
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return folder
