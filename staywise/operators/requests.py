"""Deduplicate, validate and explode JSON scoring requests, and monitor them for feature drift."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from staywise.functions.literals import (
    to_aliased_columns,
    quoted,
    sql_list,
    sql_literal,
    struct_array,
)
from staywise.functions.parsing import number_text, truncate_to_utc_month
from staywise.ml.linear import LinearModel
from staywise.ml.scorers import Model, make_unseen_category
from staywise.operators.execution import let, with_column_barrier
from staywise.operators.key_filter import split_by_bloom_filter
from staywise.sources.scratch import stage

MAX_RECORDS = 10_000

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches the start of a non-string JSON value after it is cast to a string.
_NON_STRING_JSON_PATTERN = re.compile(r"[-0-9\[{]|true|false|Infinity")


def deduplicate_requests(
    requests: DataFrame, processed: DataFrame | None = None
) -> DataFrame:
    """Return one row per ``request_id``, including null, and exclude IDs already in ``processed``.

    A Bloom filter of the duplicate IDs keeps nearly all other payloads out of the shuffle. Duplicates
    are dropped map-side, so an endlessly retried request cannot overload a single task.
    """
    request_ids = requests.select("request_id")
    if processed is not None:
        request_ids = request_ids.union(processed.select("request_id"))
    duplicate_ids = stage(
        request_ids.groupBy("request_id")
        .count()
        .filter("count > 1")
        .select("request_id")
    )
    possible_duplicates, unique_requests = split_by_bloom_filter(
        requests, F.col("request_id"), duplicate_ids
    )
    deduplicated = possible_duplicates.dropDuplicates(["request_id"])
    if processed is not None:
        deduplicated = deduplicated.join(processed, "request_id", "left_anti")
    return unique_requests.unionByName(deduplicated)


def validate_requests(requests: DataFrame, model: Model) -> DataFrame:
    """Add each request's ``status``, ``record_count``, ``missing_features`` and parsed ``records``.

    The status is the first that applies: 'malformed' unless the payload is a JSON object whose
    ``records`` is an array of objects; 'bad_size' outside 1 to 10,000 records; 'missing_features' if a
    feature key is absent from every record; 'bad_value' if a numeric feature has a non-null, non-numeric
    value; otherwise 'accepted'. Invalid payloads never raise an error.
    """
    has_valid_size = f"array_size(records) BETWEEN 1 AND {MAX_RECORDS}"
    missing_feature_exprs = ", ".join(
        f"if({has_valid_size} AND forall(records, record -> record.{quoted(name)} IS NULL), {sql_literal(name)}, NULL)"
        for name in sorted(model.feature_columns)
    )
    numeric_values = f"cast(array({', '.join(map(_feature_as_string, model.numeric_features))}) AS array<string>)"
    has_invalid_number = f"exists({numeric_values}, text -> text IS NOT NULL AND {number_text('text')} IS NULL)"
    status = f"""CASE
        WHEN records IS NULL THEN 'malformed'
        WHEN NOT {has_valid_size} THEN 'bad_size'
        WHEN size(missing_features) > 0 THEN 'missing_features'
        WHEN exists(records, record -> {has_invalid_number}) THEN 'bad_value'
        ELSE 'accepted' END"""
    validation_exprs = {
        "record_count": "array_size(records)",
        "missing_features": f"array_compact(cast(array({missing_feature_exprs}) AS array<string>))",
    }
    return with_column_barrier(
        _with_parsed_records(requests, model).select(
            "*", *to_aliased_columns(validation_exprs)
        ),
        "status",
        F.expr(status),
    )


def explode_accepted_records(validated_requests: DataFrame, model: Model) -> DataFrame:
    """Explode accepted requests into one row of typed features per record, with a zero-based ``record_no``."""

    def cast_feature(name: str) -> str:
        if name in model.numeric_features:
            return f"try_cast({_feature_as_string(name)} AS double)"
        if not any(map(_NON_STRING_JSON_PATTERN.match, model.categories(name))):
            return _feature_as_string(name)
        # The number 7 must not match the category "7". Type checks are slow, so only ambiguous features use them.
        is_string_or_null = f"coalesce(schema_of_variant(record.{quoted(name)}), 'VOID') IN ('STRING', 'VOID')"
        return f"if({is_string_or_null}, {_feature_as_string(name)}, {sql_literal(make_unseen_category(model, name))})"

    return (
        validated_requests.filter("status = 'accepted'")
        .selectExpr(
            "request_id",
            "received_at",
            "posexplode_outer(records) AS (record_no, record)",
        )
        .select(
            "*",
            *to_aliased_columns(
                {name: cast_feature(name) for name in model.feature_columns}
            ),
        )
        .drop("record")
    )


def compute_feature_drift(records: DataFrame, model: LinearModel) -> DataFrame:
    """Compute the missing rate and drift from the training data per UTC month and feature."""
    numeric_terms = {term.feature: term for term in model.numeric_terms}

    def build_drift_exprs(name: str) -> dict[str, str]:
        column = quoted(name)
        mean = shift = unknown_share = "double(NULL)"
        if name in numeric_terms:
            mean = f"avg({column})"
            shift = f"({mean} - {sql_literal(numeric_terms[name].center)}) / {sql_literal(numeric_terms[name].spread)}"
        else:
            unknown_share = f"count_if({column} NOT IN ({sql_list(model.categories(name))})) / count(*)"
        return {
            "feature": sql_literal(name),
            "record_count": "count(*)",
            "missing_share": f"(count(*) - count({column})) / count(*)",
            "mean_value": mean,
            "standardized_shift": shift,
            "unknown_share": unknown_share,
        }

    monthly = records.groupBy(
        F.expr(truncate_to_utc_month("received_at")).alias("month_start")
    )
    monthly = monthly.agg(
        struct_array(map(build_drift_exprs, model.feature_columns)).alias("features")
    )
    return monthly.select("month_start", F.inline("features"))


def _with_parsed_records(requests: DataFrame, model: Model) -> DataFrame:
    """Add parsed ``records``, or null if malformed. Values remain variants to distinguish missing keys from nulls.

    A variant cannot hold an object with duplicate keys, and these leave the parser out of sync. The rare payloads
    with nested objects in their records are therefore parsed twice more, for their keys and their values as strings.
    """
    features = model.feature_columns
    variants = F.col("as_variants")

    def parse_records_as(value_type: DataType) -> Column:
        return _parse_payload(
            StructType([StructField(name, value_type) for name in features])
        )

    def repair_record(record: Column, index: Column) -> Column:
        def resolve_value(name: str) -> Column:
            variant = F.get(variants, index)[name]
            text = record["texts"][name]
            json_null = F.when(
                F.array_contains(record["keys"], name), F.parse_json(F.lit("null"))
            )
            return F.coalesce(
                F.when(variant.try_cast("string") == text, variant),
                text.cast("variant"),
                json_null,
            ).alias(name)

        return F.struct(*map(resolve_value, features))

    def attach_keys(string_values: Column, entries: Column) -> Column:
        return F.struct(string_values.alias("texts"), F.map_keys(entries).alias("keys"))

    parsed = with_column_barrier(
        requests, "as_variants", parse_records_as(VariantType())
    )
    open_brace_count = F.octet_length("payload") - F.octet_length(
        F.replace("payload", F.lit("{"))
    )
    reparsed = F.zip_with(
        parse_records_as(StringType()),
        _parse_payload(MapType(StringType(), StringType())),
        attach_keys,
    )
    records = F.when(
        open_brace_count == F.array_size(variants) + 1, variants
    ).otherwise(F.transform(reparsed, repair_record))
    return with_column_barrier(parsed, "records", records).drop("as_variants")


def _parse_payload(record_type: DataType) -> Column:
    """Parse ``records`` as an array of ``record_type``; null unless the payload is one JSON object with such an array.

    Spark's parser ignores trailing content after the first JSON value. The payload is therefore wrapped in an
    array ending with its hash as a sentinel, which is the second element only if the payload is a single value.
    """
    payload_schema = StructType(
        [
            StructField("records", ArrayType(record_type)),
            StructField("_payload_hash", LongType()),
        ]
    )
    wrapped = F.expr(
        """concat('[', payload, ',{"_payload_hash":', string(xxhash64(payload)), '}]')"""
    )

    def extract_records_if_valid(parsed: Column) -> Column:
        records = F.get(parsed, 0)["records"]
        is_single_value = F.get(parsed, 1)["_payload_hash"] == F.xxhash64("payload")
        return F.when(
            is_single_value & F.forall(records, lambda record: record.isNotNull()),
            records,
        )

    return let(
        F.from_json(wrapped, ArrayType(payload_schema), _STRICT_JSON_OPTIONS),
        extract_records_if_valid,
    )


def _feature_as_string(feature: str) -> str:
    return f"try_cast(record.{quoted(feature)} AS string)"
