"""Extract typed fields from JSON text without implicit type coercion.

Most payloads contain only the expected keys with the correct types. These take a fast path: one
regex match verifies them and ``from_json`` parses them. The rest are parsed as variants, which
are more expensive but distinguish a missing key from a null or mistyped value.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ladderflow.functions import json_text
from ladderflow.functions.literals import sql_name, sql_string, sql_strings
from ladderflow.operators.frames import with_derived_columns
from ladderflow.schema import to_ddl

# The Spark type and the accepted JSON types for each field type. Booleans are cast to 1 and 0.
_JSON_TO_SQL_TYPES = {"string": "string", "integer": "bigint", "number": "double"}
_ACCEPTED_JSON_TYPES = {
    "string": ("string",),
    "integer": ("integer", "boolean"),
    "number": ("number", "integer", "boolean"),
}


def parse_json_documents(
    df: DataFrame, json_sql: str, field_types: Mapping[str, str]
) -> DataFrame:
    """Add ``json_text``, ``is_json``, ``is_object``, ``is_regular`` and ``document``.

    ``is_regular`` flags objects that contain only correctly typed keys from ``field_types``. Any other
    strictly valid JSON is parsed into the variant ``document``. For duplicate keys, the last value is used.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_derived_columns(
        df,
        {"json_text": json_sql},
        {"is_regular": json_text.is_simple_json_object("json_text", field_types)},
        {
            "document": f"if(is_regular, NULL, {json_text.parse_json_with_checksum('json_text')})"
        },
        {"document": json_text.extract_verified_json("document", "json_text")},
        {
            "is_json": "is_regular OR document IS NOT NULL",
            "is_object": f"is_regular OR document IS NOT NULL AND {json_text.starts_with_json_object('json_text')}",
        },
    )


def extract_payload_fields(
    df: DataFrame, json_sql: str, field_types: Mapping[str, str]
) -> DataFrame:
    """Add ``is_json``, ``is_object`` and two structs with a field per top-level key in ``field_types``.

    ``payload`` holds a key's value if it exists and has the expected type. Where that value is null,
    ``present`` indicates whether the key exists.
    """
    payload_schema = {
        key: _JSON_TO_SQL_TYPES[field_type] for key, field_type in field_types.items()
    }
    value_exprs, presence_exprs = [], []
    for key, field_type in field_types.items():
        member_sql = json_text.member("document", key)
        has_valid_type = f"{json_text.json_type_of(member_sql)} IN ({sql_strings(_ACCEPTED_JSON_TYPES[field_type])})"
        value_exprs.append(
            f"if({has_valid_type}, try_cast({member_sql} AS {payload_schema[key]}), NULL) AS {sql_name(key)}"
        )
        presence_exprs.append(f"{member_sql} IS NOT NULL AS {sql_name(key)}")
    struct_exprs = {
        "payload": f"if(is_regular, from_json(json_text, {sql_string(to_ddl(payload_schema))}), struct({', '.join(value_exprs)}))",
        "present": f"struct({', '.join(presence_exprs)})",
    }
    return with_derived_columns(
        parse_json_documents(df, json_sql, field_types), struct_exprs
    ).drop("json_text", "is_regular", "document")
