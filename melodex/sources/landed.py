"""The landing zone: raw API responses, validated before any flattening.

Every landed response gets a ``reason`` (NULL when accepted), an
``is_retry`` flag for repeated copies of one request, the parsed ``payload``
(a VARIANT) and the length of its item list.  Parsing happens once, after the
shuffle that finds retries, and all flatteners read the same payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodex.constants import ENDPOINT_LISTS

# Columns that identify one request and its answer: copies equal in all of
# them (NULL equal to NULL) are retries of the same request.
REQUEST_KEY = ("batch", "request_seq", "endpoint", "query", "album_id", "page_offset",
               "genre_id", "artist_id")


def item_list(payload: Column, endpoint: Column) -> Column:
    """The endpoint's item list as ``array<variant>``; NULL when absent or not an array."""
    branches = None
    for ep, path in ENDPOINT_LISTS.items():
        arr = F.try_variant_get(payload, path, "array<variant>")
        branches = F.when(endpoint == ep, arr) if branches is None else branches.when(endpoint == ep, arr)
    return branches


def parsed_body(body: Column) -> Column:
    """The body as a VARIANT; NULL when it is not one JSON value with nothing after it.

    Spark's parser stops at the end of the first value.  Parsed as the first
    of two array elements, a body with trailing text breaks the array or
    keeps the second element, a number, from being the last.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",7]")))
    alone = (F.try_variant_get(pair, "$[1]", "int") == 7) & F.variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.variant_get(pair, "$[0]", "variant"))


def _retry_flags(landed: DataFrame) -> DataFrame:
    """``is_retry``: an earlier copy (by fetched_at, then response_id) of the same request exists.

    The first copy of each request is found with a grouped ``min``, which is
    partially aggregated before the shuffle, so a request landed many times
    collapses early.  The join back is an equi-join that adaptive execution
    can split when one request holds many copies.  The body enters the key as
    its SHA-256 digest, so the shuffle carries a short fixed-size key.
    """
    keyed = landed.withColumn("_body_key", F.sha2(F.col("body"), 256))
    key = list(REQUEST_KEY) + ["_body_key"]
    first = (keyed.groupBy(*key)
             .agg(F.min(F.struct("fetched_at", "response_id")).alias("_first")))
    first = first.select(*[F.col(k).alias(f"_k_{k}") for k in key], "_first")
    cond = [keyed[k].eqNullSafe(first[f"_k_{k}"]) for k in key]
    joined = keyed.join(first, cond, "inner")
    return joined.select(
        *landed.columns,
        (F.struct("fetched_at", "response_id") != F.col("_first")).alias("is_retry"),
    )


def validate_responses(landed: DataFrame) -> DataFrame:
    """Landed rows with ``payload``, ``reason``, ``is_retry`` and ``item_count``.

    ``reason`` is the first failed check: 'status' (not 200), 'no_body',
    'malformed' (not JSON), 'unknown_endpoint', or for want of the endpoint's
    list as an array 'error_body' (there is a top-level ``error`` object) or
    'no_list'.
    """
    flagged = _retry_flags(landed)
    with_payload = flagged.withColumn("payload", parsed_body(F.col("body")))
    items = item_list(F.col("payload"), F.col("endpoint"))
    error_obj = F.startswith(
        F.schema_of_variant(F.variant_get(F.col("payload"), "$.error", "variant")), F.lit("OBJECT"))
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("status"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(F.col("payload").isNull(), F.lit("malformed"))
        .when(~F.col("endpoint").isin(*ENDPOINT_LISTS) | F.col("endpoint").isNull(), F.lit("unknown_endpoint"))
        .when(items.isNotNull(), F.lit(None))
        .when(F.coalesce(error_obj, F.lit(False)), F.lit("error_body"))
        .otherwise(F.lit("no_list"))
    )
    return (with_payload
            .withColumn("reason", reason)
            .withColumn("item_count", F.when(F.col("reason").isNull(), F.size(items)).cast("int")))


def landed_response_validation(landed: DataFrame) -> DataFrame:
    """One row per landed response: its endpoint, batch, rejection reason, retry flag and item count."""
    return validate_responses(landed).select(
        "response_id", "endpoint", "batch", "reason", "is_retry", "item_count")


def accepted_responses(validated: DataFrame) -> DataFrame:
    """Accepted first copies: what the flatteners read."""
    return validated.filter(F.col("reason").isNull() & ~F.col("is_retry"))


def rejected_responses(validated: DataFrame) -> DataFrame:
    """Rejected responses with their reason, for the quarantine table."""
    return validated.filter(F.col("reason").isNotNull()).drop("payload", "item_count")


# ---------------------------------------------------------------------------
# DuckDB SQL stating the results over landed_responses.

_LIST_PATH_SQL = "CASE endpoint " + " ".join(
    f"WHEN '{ep}' THEN '{path}'" for ep, path in ENDPOINT_LISTS.items()) + " END"

_ENDPOINTS_SQL = ", ".join(f"'{ep}'" for ep in ENDPOINT_LISTS)

# Every landed response with reason, retry flag and item count.
VALIDATED_RESPONSES_SQL = f"""
SELECT *,
       CASE WHEN reason IS NULL THEN CAST(json_array_length(body, {_LIST_PATH_SQL}) AS INTEGER) END AS item_count
FROM (
  SELECT l.*,
         CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'status'
              WHEN body IS NULL THEN 'no_body'
              WHEN NOT json_valid(body) THEN 'malformed'
              WHEN endpoint IS NULL OR endpoint NOT IN ({_ENDPOINTS_SQL}) THEN 'unknown_endpoint'
              WHEN json_type(body, {_LIST_PATH_SQL}) = 'ARRAY' THEN NULL
              WHEN json_type(body, '$.error') = 'OBJECT' THEN 'error_body'
              ELSE 'no_list'
         END AS reason,
         row_number() OVER (PARTITION BY batch, request_seq, endpoint, query, album_id, page_offset,
                                         genre_id, artist_id, body
                            ORDER BY fetched_at, response_id) > 1 AS is_retry
  FROM landed_responses l) v
"""

LANDED_RESPONSE_VALIDATION_SQL = f"""
SELECT response_id, endpoint, batch, reason, is_retry, item_count FROM ({VALIDATED_RESPONSES_SQL}) v
"""

# Accepted first copies, the input of every flattener.
ACCEPTED_RESPONSES_SQL = f"SELECT * FROM ({VALIDATED_RESPONSES_SQL}) v WHERE reason IS NULL AND NOT is_retry"
