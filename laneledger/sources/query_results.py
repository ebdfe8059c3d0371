"""Parse parcel records from the operations query service's stored JSON responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    get,
    lit,
    posexplode,
    regexp_replace,
    schema_of_variant,
    try_parse_json,
    when,
    xxhash64,
    zip_with,
)

from laneledger.functions.numbers import WEIGHT_TYPE, weight_value
from laneledger.operators.reshaping import evaluate_once

# Records are nested under query_result.data.rows. Variant fields preserve their JSON types.
_RECORD_SCHEMA = (
    "struct<tracking_id: variant, status: variant, weight: variant, dest: variant>"
)
_ENVELOPE_SCHEMA_TEMPLATE = (
    "array<struct<query_result: struct<data: struct<rows: array<{}>>>, seal: bigint>>"
)

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_FIELD_NAME_OR_STRING_PATTERN = (
    rf'"(?:({_STRING_CONTENT_PATTERN})"(?=\s*+:)|{_STRING_CONTENT_PATTERN}")'
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_RESPONSE_COLUMNS = ["result_id", "query_id", "retrieved_at"]


def extract_response_records(responses: DataFrame) -> DataFrame:
    """Explode responses into records numbered by ``item_no``. Fields of the wrong type are null."""
    items = _parse_responses(responses).select(
        *_RESPONSE_COLUMNS, posexplode("records").alias("at", "item")
    )
    return items.select(
        *_RESPONSE_COLUMNS,
        (col("at") + 1).alias("item_no"),
        _variant_string_or_null(col("item.tracking_id")).alias("tracking_id"),
        _variant_string_or_null(col("item.status")).alias("status"),
        _weight(col("item.weight")).alias("weight"),
        _variant_string_or_null(col("item.dest")).alias("dest"),
    )


def unusable_answers(responses: DataFrame) -> DataFrame:
    """Return responses with malformed JSON or no record array, such as error responses."""
    failure_reason = when(col("is_json"), "no_record_list").otherwise("unreadable")
    invalid_responses = _parse_responses(responses).filter(col("records").isNull())
    return invalid_responses.select(
        *_RESPONSE_COLUMNS, failure_reason.alias("fault"), "body"
    )


def _parse_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed ``records`` and ``is_json``, which is true if the body is one JSON value.

    Spark's parsers ignore content after the first value. To detect it, the body is wrapped in an
    array whose second element must be a sentinel that the body cannot contain: its own hash.
    """
    sentinel = xxhash64("body")
    wrapped_json = concat(lit("["), "body", format_string(',{"seal": %d}]', sentinel))
    schema = _ENVELOPE_SCHEMA_TEMPLATE.format(_RECORD_SCHEMA)
    # try_parse_json fails on duplicate keys, and from_json fails on records that are not objects.
    lenient_parsed = from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
    parsed = coalesce(
        try_parse_json(wrapped_json).try_cast(schema),
        when(_rows(get(lenient_parsed, 0)).isNotNull(), lenient_parsed),
        _parse_records_individually(wrapped_json),
    )
    return (
        responses.withColumn("parts", evaluate_once(parsed))
        .withColumn("is_json", get("parts", 1)["seal"] == sentinel)
        .withColumn("records", when(col("is_json"), _rows(get("parts", 0))))
    )


def _parse_records_individually(wrapped_json: Column) -> Column:
    """Extract and parse each record separately, as a slow fallback that handles any JSON.

    String records are extracted without quotes and could be mistaken for objects. A copy of the
    body with string values emptied and field names intact identifies the actual objects.
    """

    def parse_record(record_json: Column, masked_json: Column) -> Column:
        return when(masked_json.startswith("{"), from_json(record_json, _RECORD_SCHEMA))

    def with_parsed_records(envelope: Column, masked_envelope: Column) -> Column:
        records = zip_with(_rows(envelope), _rows(masked_envelope), parse_record)
        return envelope.withField("query_result.data.rows", records)

    payloads = wrapped_json, regexp_replace(
        wrapped_json, _FIELD_NAME_OR_STRING_PATTERN, '"$1"'
    )
    envelopes = (
        from_json(
            payload, _ENVELOPE_SCHEMA_TEMPLATE.format("string"), _STRICT_JSON_OPTIONS
        )
        for payload in payloads
    )
    return zip_with(*envelopes, with_parsed_records)


def _rows(response: Column) -> Column:
    return response["query_result"]["data"]["rows"]


def _variant_string_or_null(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _weight(value: Column) -> Column:
    dtype = schema_of_variant(value)
    parsed_weight = weight_value(value.cast("string"))
    return when(dtype == "STRING", parsed_weight).when(
        dtype != "BOOLEAN", value.try_cast(WEIGHT_TYPE)
    )
