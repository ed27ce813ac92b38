"""Small tables of edge-case rows. All data is synthetic and deliberately corrupted."""

import json
import random

from ladderflow.models.linear import LinearModel
from ladderflow.schema import FEATURES, NUMERIC_COLUMNS, TARGET
from tests.building import (
    MODEL,
    country,
    make_date_row,
    make_event_json,
    make_fact_row,
    message,
    enumerate_file_lines,
    generate_features_and_score,
    make_raw_row,
    make_model_row,
    write_tables,
    make_yearly_csv_lines,
)

ACCEPTED = ("VALID", None, None)
MALFORMED = ("INVALID_SCHEMA", "malformed", None)
NOT_OBJECT = ("INVALID_SCHEMA", "not_object", None)

# Message values paired with the (status, code, field) expected after validation and scoring.
VALIDATION_CASES = [
    (make_event_json(), ACCEPTED),
    (make_event_json(extra='{"gdp": -1, "gdp": [null]}'), ACCEPTED),
    (make_event_json(note=json.dumps('a "long" note\n' * 4000)), ACCEPTED),
    (make_event_json(country='""'), ACCEPTED),
    (make_event_json(country=json.dumps('Ísk "Free", \\ \U0001f30d')), ACCEPTED),
    (
        make_event_json(country=json.dumps("\U0001f30d" * 150, ensure_ascii=False)),
        ACCEPTED,
    ),
    (
        make_event_json(
            gdp="1", family="true", health="false", freedom="5E-1", generosity="-0.0"
        ),
        ACCEPTED,
    ),
    (make_event_json(year="2015", **{TARGET: "0"}), ACCEPTED),
    (make_event_json(year="2019", **{TARGET: "10"}), ACCEPTED),
    (make_event_json(gdp="0." + "3" * 60), ACCEPTED),
    (make_event_json(gdp="5.7504"), ACCEPTED),
    (make_event_json(corruption="9999.9999994"), ACCEPTED),
    ('{"gdp": -1, ' + make_event_json()[1:], ACCEPTED),
    ('{"gdp": "x", ' + make_event_json()[1:], ACCEPTED),
    (make_event_json().replace('"gdp"', '"\\u0067dp"'), ACCEPTED),
    (" " + make_event_json().replace(", ", " ,\n\t") + "\r\n", ACCEPTED),
    (None, MALFORMED),
    ("", MALFORMED),
    (" ", MALFORMED),
    (make_event_json().encode().replace(b"Arvel", b"Arv\xe9l"), MALFORMED),
    ("\ufeff" + make_event_json(), MALFORMED),
    (make_event_json()[:-1], MALFORMED),
    (make_event_json()[:-1] + ",}", MALFORMED),
    (make_event_json().replace('"', "'"), MALFORMED),
    (make_event_json() + " sent", MALFORMED),
    (make_event_json() + "]", MALFORMED),
    (make_event_json() + ", 1] and more", MALFORMED),
    (make_event_json() + "," + make_event_json(), MALFORMED),
    (make_event_json() + "\n" + make_event_json(), MALFORMED),
    (make_event_json(gdp="NaN"), MALFORMED),
    (make_event_json(gdp="-Infinity"), MALFORMED),
    (make_event_json(gdp="01"), MALFORMED),
    (make_event_json(gdp=".5"), MALFORMED),
    (make_event_json(country='"a\\qb"'), MALFORMED),
    (make_event_json(country='"a\tb"'), MALFORMED),
    (f"[{make_event_json()}]", NOT_OBJECT),
    (json.dumps(make_event_json()), NOT_OBJECT),
    ("null", NOT_OBJECT),
    ("true", NOT_OBJECT),
    ("17", NOT_OBJECT),
    (
        "{}",
        ("INVALID_SCHEMA", "missing", ",".join(["country", "year", *NUMERIC_COLUMNS])),
    ),
    (
        make_event_json(without=["health", "gdp"]),
        ("INVALID_SCHEMA", "missing", "gdp,health"),
    ),
    (
        make_event_json(without=["gdp"], GDP="1", year="2020", family="null"),
        ("INVALID_SCHEMA", "missing", "gdp"),
    ),
    (make_event_json(country="7"), ("INVALID_SCHEMA", "type", "country")),
    (
        make_event_json(country="true", gdp="null"),
        ("INVALID_SCHEMA", "type", "country"),
    ),
    (make_event_json(year="2019.0"), ("INVALID_SCHEMA", "type", "year")),
    (make_event_json(year="2019e0"), ("INVALID_SCHEMA", "type", "year")),
    (make_event_json(year='"2019"'), ("INVALID_SCHEMA", "type", "year")),
    (make_event_json(year=str(2**63)), ("INVALID_SCHEMA", "type", "year")),
    (make_event_json(gdp="null", year="1"), ("INVALID_SCHEMA", "type", "gdp")),
    (make_event_json(gdp='"1.2"'), ("INVALID_SCHEMA", "type", "gdp")),
    (make_event_json(gdp="[1]"), ("INVALID_SCHEMA", "type", "gdp")),
    (make_event_json(gdp='{"a": 1, "a": 2}'), ("INVALID_SCHEMA", "type", "gdp")),
    (make_event_json()[:-1] + ', "gdp": null}', ("INVALID_SCHEMA", "type", "gdp")),
    (make_event_json(year="2014"), ("INVALID_VALUES", "range", "year")),
    (make_event_json(year="true"), ("INVALID_VALUES", "range", "year")),
    (make_event_json(year=str(2**63 - 1)), ("INVALID_VALUES", "range", "year")),
    (make_event_json(year="2020", gdp="-1"), ("INVALID_VALUES", "range", "year")),
    (
        make_event_json(family="-1e-9", health="-2", gdp="1e999"),
        ("INVALID_VALUES", "negative", "family"),
    ),
    (make_event_json(gdp="-1e999"), ("INVALID_VALUES", "negative", "gdp")),
    (
        make_event_json(gdp="1e999", **{TARGET: "11"}),
        ("INVALID_VALUES", "range", "gdp"),
    ),
    (make_event_json(health="9" * 400), ("INVALID_VALUES", "range", "health")),
    (make_event_json(**{TARGET: "10.001"}), ("INVALID_VALUES", "range", TARGET)),
    (
        make_event_json(country=json.dumps("x" * 151), gdp="1e5"),
        ("PREDICTION_ERROR", "constraint", "country"),
    ),
    (
        make_event_json(corruption="9999.9999995"),
        ("PREDICTION_ERROR", "constraint", "corruption"),
    ),
    (
        make_event_json(gdp="1e308", health="1e308"),
        ("PREDICTION_ERROR", "constraint", "gdp"),
    ),
    (
        make_event_json(gdp="5.751"),
        ("PREDICTION_ERROR", "constraint", "predicted_score"),
    ),
    (
        make_event_json(gdp="5000"),
        ("PREDICTION_ERROR", "constraint", "predicted_score"),
    ),
]

_LATER_YEARS_HEADER = (
    "Overall rank,Country or region,Score,GDP per capita,Social support,Healthy life expectancy,"
    "Freedom to make life choices,Generosity,Perceptions of corruption"
)

_MALFORMED_NUMBERS = (
    "inf",
    "0.5d",
    '"1,204"',
    "1e999",
    "\t1",
    "0x1p0",
    "1_0",
    "-",
    "\u0663",
)

FILES = {
    "2015.csv": make_yearly_csv_lines(1, 30),
    "a b+c/2016.csv": make_yearly_csv_lines(2, 30),
    "Z/2016.csv": make_yearly_csv_lines(2, 10),
    "a/2017.csv": [
        '"Trust..Government.Corruption.","Generosity","Freedom","Health..Life.Expectancy.","Family",'
        '"Economy..GDP.per.Capita.","Happiness.Score","Country",Score,Notes,NOTES,"odd, `name`",,year\r',
        '0.1,0.2,0.3,0.4,0.5,0.6,5,"Arvel, ""Free"" State",9,a,b,c,d,1999\r',
        '0.10,2e-1,.3,+0.4," 0.5 ",0.6,5.,"Arvel, ""Free"" State",8\r',
        '0,0,0,0,0,0,1, padded ,1,"' + 'say ""hi"", ' * 3000 + '"\r',
        "-0.0,0,0,0,0,0,1, padded ,1,N/A,NaN,,\r",
        '0,0,0,0,0,-1,1,#back\\slash\\,1,"N/A","",""\r',
        "0,0,0,0,0,0,2,  \r",
        '0,0,0,0,0,0,2,"in\rside"\r',
        '0,0,0,0,0,0,2,""""\r',
        "0,0,0,0,0,0,2,null\r",
        "\r",
        "   \r",
        ",,,,,,,,,,,,,\r",
        ",,,,,,,,,,,,,,\r",
    ],
    "a/2018.csv": [
        _LATER_YEARS_HEADER,
        *(f"1,Junk,5,{cell},1,1,1,1,1" for cell in _MALFORMED_NUMBERS),
        "1,N/A,5,1,1,1,1,1,1",
        "1,Short,5,1",
        "1,Short,5,1,,N/A",
        _LATER_YEARS_HEADER,
        "2,Ísk,6,1,1,1,1,1,1",
        "3,I\u0301sk,6,1,1,1,1,1,1",
        "4,Ísk,6.0,1,1,1,1,1,1",
    ],
    "a/2019.csv": [_LATER_YEARS_HEADER, "1,,5,1,1,1,1,1,1", "2,Solo,4,0,1,1,1,1,1"],
    "header only/2019.csv": [_LATER_YEARS_HEADER + ",Unused"],
    "lacking/2019.csv": ["Country,score,Family,GENEROSITY", "Arvel,5,1,1", ""],
    "blank header/2015.csv": ["", "x", "x,y"],
    **dict.fromkeys(
        ["a/2020.csv", "a/x2017.csv", "a/2017.csv.csv"], make_yearly_csv_lines(3, 2)
    ),
}

_COUNTRY_NAMES = [
    "Arvel",
    "Arvel",
    "ARVEL ",
    "",
    "a",
    "Tor & Ume",
    "tor  and ume",
    "Ísk",
    "I\u0301SK",
    "x" * 151,
]


def write_edge_case_tables(output_dir):
    rng = random.Random(5)
    chained_names = ["a" * (14 - step) + "b" * step for step in range(15)]
    chained_ids = rng.sample(range(100, 200), len(chained_names))
    worse_model = LinearModel(0.0, MODEL.coefficients)
    return write_tables(
        output_dir,
        survey_lines=[
            (path, 7 * line_no - 20, line)
            for path, line_no, line in reversed(enumerate_file_lines(FILES))
        ],
        curated_observations=_make_curated_rows(rng),
        topic_messages=_make_messages(rng),
        linear_models=[
            make_model_row(9),
            make_model_row(-3, worse_model),
            make_model_row(4),
        ],
        raw_happiness_events=_make_raw_rows(),
        fact_predictions=_make_fact_rows(rng),
        dim_country=[
            country(*entry)
            for entry in [
                *enumerate(_COUNTRY_NAMES, 1),
                *zip(chained_ids, chained_names),
            ]
        ],
        dim_date=[
            make_date_row(1, 2017),
            make_date_row(2, 2017),
            make_date_row(5, 2016, month_no=13),
        ],
        fact_model_versions=[
            (key, [None, 2, 7, 2**40][key % 4]) for key in [*range(70, 104), 71, 72]
        ]
        + [(-1, 5)],
    )


def _make_curated_rows(rng):
    ones = ["1"] * 6
    rows = [
        (
            f"Land {i % 4}",
            str(2015 + i % 5),
            *map(str, generate_features_and_score(rng)),
        )
        for i in range(20)
    ]
    rows += [
        ("Arvel", year, *ones, "5")
        for year in ("2017.75", " 2016 ", "-0.5", "19", "3e9", "2147483647.5", None)
    ]
    rows += [
        (name, "2017", *ones, "5")
        for name in (None, "", "N/A", "NaN", " ", 'q"\\\n', "x" * 151, "Arvel")
    ]
    rows += [
        ("Arvel", "2017", *ones, score)
        for score in ("1e-7", "0.30000000000000004", "-1", "11", "inf", "1e999")
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _make_messages(rng):
    case_messages = [
        message(offset, value, seconds=40 * offset)
        for offset, (value, _) in enumerate(VALIDATION_CASES)
    ]
    random_messages = [
        message(
            rng.randrange(2**62),
            make_event_json(
                country=f'"Land {i % 5}"',
                year=2015 + i % 4,
                **dict(zip(NUMERIC_COLUMNS, values)),
            ),
            partition=rng.randrange(3),
            topic=rng.choice(["Zeta", "scores", "é"]),
            seconds=rng.choice([0, 0, 1800, -90000]),
        )
        for i, values in enumerate(generate_features_and_score(rng) for _ in range(60))
    ]
    return [
        *case_messages,
        *random_messages,
        *case_messages[::3],
        *[random_messages[0]] * 40,
    ]


def _make_raw_rows():
    unprocessed_texts = [
        text for text, _ in VALIDATION_CASES[::4] if isinstance(text, str)
    ]
    return [
        *(
            make_raw_row(i, position=("scores", 1, i**9), seconds=70 * i)
            for i in range(1, 41)
        ),
        *(
            make_raw_row(200 + i, "RECEIVED", text=text)
            for i, text in enumerate(unprocessed_texts)
        ),
        make_raw_row(50, "RECEIVED", ("scores", 0, 0)),
        make_raw_row(51, "VALID", ("scores", 0, 0), payload=None),
        make_raw_row(
            52,
            "RECEIVED",
            ("scores", 0, 0),
            text=make_event_json(gdp="1.000002", year="2017.0", family="true"),
        ),
        make_raw_row(
            53,
            "RECEIVED",
            ("scores", 0, 3),
            text=make_event_json(country='"Newland"', year="2015"),
        ),
        make_raw_row(54, "INVALID_SCHEMA", ("scores", 0, 20), text="{", payload="{"),
        make_raw_row(55, "valid", ("scores", 0, 20), text=make_event_json(country="1")),
        make_raw_row(
            56,
            "INVALID_VALUES",
            ("scores", None, 20),
            text=make_event_json(gdp='"1"', health="1e999"),
        ),
        make_raw_row(
            57,
            "PREDICTION_ERROR",
            ("scores", None, 20),
            text=make_event_json(gdp="1.000001", **{TARGET: "5.499"}),
        ),
        *(
            make_raw_row(60 + step, position=("Zeta", 0, 2**20 * step - 1))
            for step in (0, 1, 3)
        ),
        make_raw_row(65, position=("Zeta", 0, 2**20)),
    ]


def _make_fact_rows(rng):
    regular_rows = []
    for i in range(1, 36):
        *features, actual = generate_features_and_score(rng)
        error = rng.choice(["0", "0.25", "0.251", "0.75", "0.751", "2"])
        scores = (str(actual), f"{actual - float(error):.3f}", error)
        delay = rng.choice([0, 1, 60, 60.000001, -0.000001])
        overrides = dict(zip(FEATURES, features)) | {"year": 2015 + i % 3}
        regular_rows.append(
            make_fact_row(100 - i, i, 1 + i % 6, 1, 70 * i + delay, scores, **overrides)
        )
    return [
        *regular_rows,
        make_fact_row(101, 51),
        make_fact_row(102, 52),
        make_fact_row(103, 52, scores=("5.5", "1", "4.5")),
        make_fact_row(104, 56, scores=("-0.05", "10.001", "-1"), year=2020),
        make_fact_row(105, 57, country_id=10, date_id=5),
        make_fact_row(106, 1, seconds=70),
        make_fact_row(107, 36, country_id=900, scores=("9", "0", "9")),
        make_fact_row(108, 37, date_id=70, scores=("9", "0", "9")),
        make_fact_row(2**40, 2**41, scores=("9", "0", "9")),
    ]
