"""Table and column names, validation limits and table schemas shared by all jobs."""

FEATURES = ("gdp", "family", "health", "freedom", "generosity", "corruption")
TARGET = "actual_happiness_score"
NUMERIC_COLUMNS = (*FEATURES, TARGET)
OBSERVATION_COLUMNS = ("country", "year", *NUMERIC_COLUMNS)

FIRST_YEAR = 2015
LAST_YEAR = 2019
YEARLY_FILE_NAMES = tuple(f"{year}.csv" for year in range(FIRST_YEAR, LAST_YEAR + 1))
MAX_SCORE = 10
MAX_COUNTRY_LENGTH = 150

# A raw event starts as RECEIVED and ends in one of the other four statuses.
RECEIVED = "RECEIVED"
VALID = "VALID"
INVALID_SCHEMA = "INVALID_SCHEMA"
INVALID_VALUES = "INVALID_VALUES"
PREDICTION_ERROR = "PREDICTION_ERROR"
STATUSES = (RECEIVED, VALID, INVALID_SCHEMA, INVALID_VALUES, PREDICTION_ERROR)

# These columns uniquely identify a Kafka message, and sorting by them defines the arrival order.
POSITION_COLUMNS = ("kafka_topic", "kafka_partition", "kafka_offset")
SCORE_COLUMNS = ("actual_score", "predicted_score", "prediction_error")

FEATURE_TYPE = "decimal(10,6)"
SCORE_TYPE = "decimal(6,3)"

LINES = "survey_lines"
CURATED = "curated_observations"
MESSAGES = "topic_messages"
LINEAR_MODELS = "linear_models"
RAW = "raw_happiness_events"
COUNTRIES = "dim_country"
DATES = "dim_date"
FACTS = "fact_predictions"
MODEL_VERSIONS = "fact_model_versions"

# The surrogate key of each warehouse table, with parent tables listed before their children.
TABLE_ID_COLUMNS = {
    RAW: "raw_event_id",
    COUNTRIES: "country_id",
    DATES: "date_id",
    FACTS: "prediction_id",
}

Schema = dict[str, str]

POSITION_SCHEMA = {
    "kafka_topic": "string",
    "kafka_partition": "int",
    "kafka_offset": "bigint",
}
OBSERVATION_SCHEMA = {
    "country": "string",
    "year": "int",
    **dict.fromkeys(NUMERIC_COLUMNS, "double"),
}
PREDICTION_SCHEMA = {
    "source_year": "int",
    **dict.fromkeys(FEATURES, FEATURE_TYPE),
    **dict.fromkeys(SCORE_COLUMNS, SCORE_TYPE),
}

TABLE_SCHEMAS: dict[str, Schema] = {
    LINES: {"file_path": "string", "line_no": "bigint", "line_text": "string"},
    CURATED: {
        "row_no": "bigint",
        **dict.fromkeys(("country", "survey_year", *NUMERIC_COLUMNS), "string"),
    },
    MESSAGES: {
        **POSITION_SCHEMA,
        "kafka_timestamp": "timestamp_ntz",
        "message_value": "binary",
    },
    LINEAR_MODELS: {
        "model_id": "bigint",
        "saved_at": "timestamp_ntz",
        "intercept": "double",
        **{f"coef_{feature}": "double" for feature in FEATURES},
    },
    RAW: {
        "raw_event_id": "bigint",
        "event_payload_text": "string",
        "event_payload": "string",
        "processing_status": "string",
        "error_message": "string",
        **POSITION_SCHEMA,
        "received_at": "timestamp_ntz",
        "processed_at": "timestamp_ntz",
    },
    COUNTRIES: {
        "country_id": "bigint",
        "country_name": "string",
        "created_at": "timestamp_ntz",
    },
    DATES: {
        "date_id": "bigint",
        "full_date": "date",
        "year_no": "int",
        "month_no": "int",
        "day_no": "int",
        "quarter_no": "int",
        "month_name": "string",
        "created_at": "timestamp_ntz",
    },
    FACTS: {
        "prediction_id": "bigint",
        "raw_event_id": "bigint",
        "country_id": "bigint",
        "date_id": "bigint",
        **PREDICTION_SCHEMA,
        "prediction_timestamp": "timestamp_ntz",
    },
    MODEL_VERSIONS: {"prediction_id": "bigint", "model_version": "bigint"},
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string that Spark's readers accept."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
