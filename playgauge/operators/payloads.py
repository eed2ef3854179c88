"""Parsing of JSON event payloads and of the specs that declare their fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    map_keys,
    posexplode,
    size,
    when,
)

from playgauge.functions.payloads import (
    parse_json_array,
    parse_json_object,
    json_type,
    get_string_field,
)
from playgauge.operators.rows import with_opaque_columns


def parse_payload_fields(events: DataFrame) -> DataFrame:
    """Explode each payload that is a valid JSON object into one typed row per top-level field.

    Any other payload produces one row with a null ``field`` and its raw text in ``unreadable``.
    """
    value = col("value")
    value_type = col("json_type")
    item_count = when(
        value_type == "array", size(value.try_cast("array<variant>"))
    ).when(value_type == "object", size(value.try_cast("map<string, variant>")))
    payloads = events.select("seq", "event_id", "event_data")
    parsed = with_opaque_columns(
        payloads, {"fields": parse_json_object(col("event_data"))}
    )
    malformed_payload = when(col("fields").isNull(), col("event_data")).alias(
        "unreadable"
    )
    return (
        parsed.select("seq", "event_id", "fields", malformed_payload)
        .select(
            "seq",
            "event_id",
            "unreadable",
            explode_outer("fields").alias("field", "value"),
        )
        .filter(coalesce("field", "unreadable").isNotNull())
        .withColumn("json_type", json_type(value))
        .select(
            "seq",
            "field",
            "event_id",
            "json_type",
            when(value_type.isin("string", "boolean"), value.try_cast("string")).alias(
                "text_value"
            ),
            when(value_type == "number", value.try_cast("double")).alias(
                "number_value"
            ),
            item_count.alias("item_count"),
            "unreadable",
        )
    )


def explode_spec_arguments(specs: DataFrame) -> DataFrame:
    """Return one row per argument declared by each event type, numbered from 1."""
    argument = col("argument")
    return specs.select(
        "event_id", posexplode(parse_json_array(col("args"))).alias("index", "argument")
    ).select(
        "event_id",
        (col("index") + 1).alias("arg_no"),
        get_string_field(argument, "name").alias("name"),
        get_string_field(argument, "type").alias("arg_type"),
        get_string_field(argument, "info").alias("info"),
    )


def count_argument_usage(specs: DataFrame, events: DataFrame) -> DataFrame:
    """Return each declared argument with the ``events`` count of its event type."""
    event_counts = events.groupBy("event_id").agg(count("*").alias("events"))
    return (
        explode_spec_arguments(specs)
        .join(event_counts, "event_id", "left")
        .fillna({"events": 0})
    )


def with_specs(events: DataFrame, specs: DataFrame) -> DataFrame:
    """Add ``has_spec``, and the ``info`` and number of ``declared_args`` of each event's type."""
    spec_lookup = specs.select(
        "event_id",
        lit(True).alias("has_spec"),
        "info",
        array_size(parse_json_array(col("args"))).alias("declared_args"),
    )
    return events.join(spec_lookup, "event_id", "left").fillna({"has_spec": False})


def compute_field_coverage(events: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute the fraction of valid payloads containing each declared or observed field, per event type."""
    # Append a null sentinel field to count the payloads themselves, so the log is parsed only once.
    fields = array_append(
        map_keys(parse_json_object(col("event_data"))), lit(None).cast("string")
    )
    observed = (
        events.select("event_id", explode(fields).alias("field"))
        .groupBy("event_id", "field")
        .agg(count("*").alias("present"))
    )
    declared = explode_spec_arguments(specs).select(
        "event_id", col("name").alias("field"), lit(True).alias("declared")
    )
    payload_count = F.max(when(col("field").isNull(), col("present"))).over(
        Window.partitionBy("event_id")
    )
    return (
        observed.join(declared.dropna().distinct(), ["event_id", "field"], "full")
        .withColumn("payloads", payload_count)
        .dropna(subset=["field", "payloads"])
        .fillna({"declared": False, "present": 0})
        .withColumn("coverage", col("present") / col("payloads"))
        .select("event_id", "field", "declared", "payloads", "present", "coverage")
    )
