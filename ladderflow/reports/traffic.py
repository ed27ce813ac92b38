"""Reports on Kafka topic traffic and the completeness of its ingestion into the raw table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag

from ladderflow.functions.json_text import json_type_of
from ladderflow.functions.literals import sql_literal, sql_strings
from ladderflow.functions.measures import VALID_EVENT_RATE, count_status, has_status
from ladderflow.functions.times import truncate_to_hour
from ladderflow.operators.frames import (
    add_pushdown_barrier,
    with_derived_columns,
    aliased_columns,
)
from ladderflow.operators.payloads import parse_json_documents, extract_payload_fields
from ladderflow.operators.validation import MESSAGE_TEXT, get_field_types, validate
from ladderflow.schema import (
    INVALID_SCHEMA,
    INVALID_VALUES,
    POSITION_COLUMNS,
    PREDICTION_ERROR,
    RECEIVED,
    VALID,
)

_PARTITION_COLUMNS = ("kafka_topic", "kafka_partition")
_VALIDATION_COUNTS = {
    "total_events": "count(*)",
    "valid_events": count_status(VALID),
    "schema_errors": count_status(INVALID_SCHEMA),
    "value_errors": count_status(INVALID_VALUES),
}

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8 percent.
_SKETCH_BITS = 14


def check_offset_continuity(raw: DataFrame) -> DataFrame:
    """Report duplicate offsets and offset gaps in the raw table, per Kafka partition.

    A partition can be too large to sort in one task, so offset ranges are merged hierarchically:
    within blocks of 2^20 offsets, then within blocks of 2^42, and finally across the partition.
    """
    offset_aggregates = {
        "landed_rows": "count(*)",
        "replayed_rows": "count(*) - 1",
        "first_offset": "kafka_offset",
        "last_offset": "kafka_offset",
        **dict.fromkeys(("gap_count", "missing_offsets", "longest_gap"), "0L"),
    }
    merge_aggregates = {
        "landed_rows": "sum(landed_rows)",
        "replayed_rows": "sum(replayed_rows)",
        "first_offset": "min(first_offset)",
        "last_offset": "max(last_offset)",
        "gap_count": "sum(gap_count) + count_if(gap > 0)",
        "missing_offsets": "sum(missing_offsets + gap)",
        "longest_gap": "max(greatest(longest_gap, gap))",
    }
    offset_ranges = (
        raw.dropna(subset=POSITION_COLUMNS)
        .groupBy(*POSITION_COLUMNS)
        .agg(*aliased_columns(offset_aggregates))
    )
    for block_expr in (
        "shiftright(first_offset, 20)",
        "shiftright(first_offset, 42)",
        "0",
    ):
        block_window = Window.partitionBy(*_PARTITION_COLUMNS, "block").orderBy(
            "first_offset"
        )
        offset_ranges = with_derived_columns(
            offset_ranges, {"block": block_expr}
        ).withColumn("previous", lag("last_offset").over(block_window))
        offset_ranges = with_derived_columns(
            offset_ranges, {"gap": "coalesce(first_offset - previous - 1, 0)"}
        )
        offset_ranges = offset_ranges.groupBy(*_PARTITION_COLUMNS, "block").agg(
            *aliased_columns(merge_aggregates)
        )
    return offset_ranges.drop("block")


def compute_consumer_backlog(messages: DataFrame, raw: DataFrame) -> DataFrame:
    """Count the published messages per Kafka partition that are finished, ingested but unfinished, or pending."""
    published = messages.groupBy(*POSITION_COLUMNS).agg(
        F.min("kafka_timestamp").alias("sent_at")
    )
    ingested = raw.groupBy(*POSITION_COLUMNS).agg(
        *aliased_columns({"is_finished": f"any(NOT {has_status(RECEIVED)})"})
    )
    aggregates = {
        "messages": "count(*)",
        "finished": "count_if(is_finished)",
        "unfinished": "count_if(NOT is_finished)",
        "pending": "count_if(is_finished IS NULL)",
        "first_pending_offset": "min(kafka_offset) FILTER (WHERE is_finished IS NULL)",
        "oldest_pending_at": "min(sent_at) FILTER (WHERE is_finished IS NULL)",
        "is_complete": "every(is_finished IS TRUE)",
    }
    return (
        published.join(ingested, list(POSITION_COLUMNS), "left")
        .groupBy(*_PARTITION_COLUMNS)
        .agg(*aliased_columns(aggregates))
    )


def detect_payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last seen timestamps per top-level key and JSON type."""
    field_types = get_field_types()
    expected_types = sql_literal(field_types, "map<string, string>")
    regular_schema_expr = f"transform(array_distinct(json_object_keys(json_text)), key -> (key, {expected_types}[key] AS value))"
    fields_expr = "try_cast(document AS map<string, variant>)"
    variant_schema_expr = f"map_entries(transform_values({fields_expr}, (key, member) -> {json_type_of('member')}))"
    payload_schemas = parse_json_documents(
        messages, MESSAGE_TEXT, field_types
    ).selectExpr(
        "kafka_timestamp",
        f"if(is_regular, {regular_schema_expr}, {variant_schema_expr}) AS shape",
    )
    aggregates = {
        "messages": "count(*)",
        "first_seen": "min(kafka_timestamp)",
        "last_seen": "max(kafka_timestamp)",
    }
    return (
        add_pushdown_barrier(payload_schemas, ["shape"])
        .selectExpr("kafka_timestamp", "inline(shape) AS (field_name, kind)")
        .groupBy(
            "field_name",
            *aliased_columns({"json_type": "if(kind = 'integer', 'number', kind)"}),
        )
        .agg(*aliased_columns(aggregates))
        .selectExpr(
            "field_name",
            "json_type",
            f"field_name IN ({sql_strings(field_types)}) AS is_required",
            *aggregates,
        )
    )


def summarize_quality_by_country(raw: DataFrame) -> DataFrame:
    """Summarize processing outcomes by the payload's country, including events with no fact row."""
    aggregates = (
        _VALIDATION_COUNTS
        | {"prediction_errors": count_status(PREDICTION_ERROR)}
        | VALID_EVENT_RATE
    )
    parsed = extract_payload_fields(raw, "event_payload", get_field_types())
    return (
        parsed.select("payload.country", "processing_status")
        .groupBy("country")
        .agg(*aliased_columns(aggregates))
    )


def summarize_quality_by_hour(messages: DataFrame) -> DataFrame:
    """Summarize validation outcomes by publish hour to detect a faulty producer. Supports streaming input."""
    by_hour = with_derived_columns(
        validate(messages), {"event_hour": truncate_to_hour("kafka_timestamp")}
    ).groupBy("event_hour")
    return by_hour.agg(*aliased_columns(_VALIDATION_COUNTS | VALID_EVENT_RATE))


def distinct_payloads(messages: DataFrame) -> DataFrame:
    """Return the delivery count and approximate distinct payload count, per date and overall (null date)."""
    hash_expr = "if(message_value IS NULL, NULL, xxhash64(message_value))"
    daily_sketches = messages.groupBy(
        *aliased_columns({"event_date": "date(kafka_timestamp)"})
    ).agg(
        *aliased_columns(
            {
                "deliveries": "count(*)",
                "sketch": f"hll_sketch_agg({hash_expr}, {_SKETCH_BITS})",
            }
        )
    )
    aggregates = {
        "deliveries": "sum(deliveries)",
        "distinct_payloads": "hll_sketch_estimate(hll_union_agg(sketch))",
    }
    return daily_sketches.rollup("event_date").agg(*aliased_columns(aggregates))
