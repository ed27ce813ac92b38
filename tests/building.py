"""Builders for small test inputs. All names, numbers and corrupted text are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ladderflow.models.linear import LinearModel
from ladderflow.schema import FEATURES, TABLE_SCHEMAS, NUMERIC_COLUMNS, TARGET
from ladderflow.session import create_small_dataframe

# Daylight saving time starts on this day in the test session's time zone (02:00 jumps to 03:00).
START_TIME = datetime(2024, 3, 10, 1, 58)

MODEL = LinearModel(2.0, dict(zip(FEATURES, (1.0, 0.5, 1.0, 1.5, 0.5, 0.0))))

# A valid event, for which the model predicts 5.25.
VALID_EVENT = {
    "country": "Arvel",
    "year": 2017,
    "gdp": 1.0,
    "family": 1.0,
    "health": 0.75,
    "freedom": 0.5,
    "generosity": 0.5,
    "corruption": 0.25,
    TARGET: 5.5,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,6)": pa.decimal128(10, 6),
    "decimal(6,3)": pa.decimal128(6, 3),
}


def at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def make_event_json(without=(), **overrides):
    """Return ``VALID_EVENT`` as JSON, omitting the keys in ``without`` and applying ``overrides`` as raw JSON text."""
    fields = {
        key: json.dumps(value)
        for key, value in VALID_EVENT.items()
        if key not in without
    } | overrides
    return (
        "{"
        + ", ".join(f'"{key}": {raw_json}' for key, raw_json in fields.items())
        + "}"
    )


def message(offset, value=make_event_json(), partition=0, topic="scores", seconds=0):
    return (
        topic,
        partition,
        offset,
        at(seconds),
        value.encode() if isinstance(value, str) else value,
    )


def make_raw_row(
    raw_event_id,
    status="VALID",
    position=(None, None, None),
    text=make_event_json(),
    payload=...,
    seconds=0,
):
    processed_at = (
        None if status == "RECEIVED" else at(seconds + raw_event_id % 7 - 1.25)
    )
    return (
        raw_event_id,
        text,
        text if payload is ... else payload,
        status,
        None,
        *position,
        at(seconds),
        processed_at,
    )


def make_fact_row(
    prediction_id,
    raw_event_id,
    country_id=1,
    date_id=1,
    seconds=0,
    scores=("5.5", "5.25", "0.25"),
    **overrides,
):
    features = [
        Decimal(str(overrides.get(name, VALID_EVENT[name]))) for name in FEATURES
    ]
    year = overrides.get("year", VALID_EVENT["year"])
    return (
        prediction_id,
        raw_event_id,
        country_id,
        date_id,
        year,
        *features,
        *map(Decimal, scores),
        at(seconds),
    )


def country(country_id, name):
    return country_id, name, START_TIME


def make_date_row(date_id, year, month_no=1):
    return date_id, date(year, 1, 1), year, month_no, 1, 1, "January", START_TIME


def make_model_row(model_id, model=MODEL):
    return model_id, START_TIME, *model.weights.values()


def generate_features_and_score(rng: random.Random):
    """Generate six random features and a score equal to the model's prediction plus Gaussian noise."""
    features = [round(rng.uniform(0, 1.2), 4) for _ in FEATURES]
    prediction = MODEL.intercept + sum(
        value * weight for value, weight in zip(features, MODEL.coefficients.values())
    )
    return [*features, round(prediction + rng.gauss(0, 0.4), 3)]


def make_yearly_csv_lines(seed, num_rows):
    """Return the lines of a well-formed CSV file with canonical headers."""
    rng = random.Random(seed)
    data_lines = [
        ",".join(map(str, [f"Land {i % 9}", *generate_features_and_score(rng)]))
        for i in range(num_rows)
    ]
    return [",".join(["country", *NUMERIC_COLUMNS]), *data_lines]


def enumerate_file_lines(files):
    return [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def make_table_df(spark, table, rows):
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS[table])


def write_parquet(path, table, rows):
    """Write rows to a single Parquet file using the table's schema and return its path."""
    schema = TABLE_SCHEMAS[table]
    columns = [
        pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, dtype in enumerate(schema.values())
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, names=list(schema)), path)
    return str(path)


def write_tables(output_dir, **tables):
    """Write every table to ``output_dir`` and return its path. Unspecified tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_parquet(
            Path(output_dir, f"{table}.parquet"), table, tables.get(table, [])
        )
    return str(output_dir)


def write_files(output_dir, files):
    """Write text files from a mapping of relative path to lines and return the directory path."""
    for relative_path, lines in files.items():
        path = Path(output_dir, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(output_dir)
