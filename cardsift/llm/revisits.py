"""Resolve "not modified" revisit records to the content of their original responses.

A crawler that gets a 304 archives only its headers. The content comes from the latest earlier full response for the
same canonical URL, provided that the validators match, and the headers are updated as in an HTTP cache (RFC 9111).

The as-of join shuffles only URLs and timestamps. Each URL's history is sorted in hourly buckets, and one row per hour
carries the latest response forward, so a heavily skewed URL is spread across tasks. Records are read once, and
payloads are shuffled once, in a final join where Spark splits skewed partitions if many revisits share a response.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    floor,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    unix_seconds,
    when,
)

from cardsift.llm.urls import canonical_url
from cardsift.llm.warc import get_header, get_header_values
from cardsift.sources.scratch import Workspace, materialize_as_parquet

# Connection-specific headers, which are never stored (RFC 9110, 7.6.1; RFC 9111, 3.1).
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
# Headers needed to interpret the archived payload, which a 304 must not overwrite.
PAYLOAD_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Match each revisit record to its original response, returning one row per revisit.

    ``records`` must have the columns of ``warc.parse_records``; others are ignored. Each output row has the
    revisit's ``record_id``, ``url``, ``canonical_url`` and ``fetched_at``, and a ``resolution``:

    * ``resolved``: ``response_id``, ``response_at``, the merged ``headers`` and the ``payload`` are populated.
    * ``validator_mismatch``: the ETags or, as a fallback, the Last-Modified dates differ, or the 304 has only
      validators that the response lacks. Only ``response_id`` and ``response_at`` are populated.
    * ``no_earlier_response``: there is no strictly earlier, complete 200 response.
    * ``other_profile``: the revisit has a profile other than "not modified".
    * ``unusable``: the URL or timestamp is null or malformed.

    A 304 is also accepted if it has no validators or its payload digest matches the response's. Ties on response
    timestamp go to the greatest record id. Responses are deduplicated, but duplicate revisits each produce a row.
    Null headers and null payloads are treated as empty.
    """
    is_full_response = (
        (col("warc_type") == "response")
        & (col("status") == 200)
        & ~col("truncated").eqNullSafe(True)
    )
    is_revisit = col("warc_type") == "revisit"
    is_304 = coalesce(
        col("profile").rlike("/server-not-modified>?$"),
        col("status") == 304,
        lit(False),
    )
    relevant_records = records.filter(is_full_response | is_revisit).select(
        *("record_id", "url", "fetched_at", "payload_digest"),
        monotonically_increasing_id().alias("row_no"),
        is_revisit.alias("is_revisit"),
        is_304.alias("is_304"),
        canonical_url(col("url")).alias("canonical_url"),
        coalesce("headers", array()).alias("headers"),
        coalesce("payload", lit(b"")).alias("payload"),
    )
    materialized = materialize_as_parquet(relevant_records)
    metadata = materialized.drop("payload")
    with Workspace(records.sparkSession) as workspace:
        valid_metadata = metadata.dropna(subset=["canonical_url", "fetched_at"])
        responses = valid_metadata.filter(~col("is_revisit")).withColumnRenamed(
            "fetched_at", "response_at"
        )
        response = F.max(
            struct("record_id", "payload_digest", "headers", "row_no")
        ).alias("response")
        responses = responses.groupBy("canonical_url", "response_at").agg(response)
        previous_responses = workspace.store(
            _find_previous_response_times(valid_metadata)
        ).join(workspace.store(responses), ["canonical_url", "response_at"])
        pairs = metadata.filter("is_revisit").join(
            previous_responses, ["canonical_url", "fetched_at"], "left"
        )
        matched = materialize_as_parquet(_resolve_pairs(pairs))
    return matched.join(
        materialized.filter(~col("is_revisit")).select("row_no", "payload"),
        "row_no",
        "left",
    ).drop("row_no")


def _find_previous_response_times(metadata: DataFrame) -> DataFrame:
    """Return the time of the latest strictly earlier response for each revisit URL and timestamp."""

    def previous_response_time(order_col: str, *partition_cols: str) -> Column:
        preceding_rows = (
            Window.partitionBy("canonical_url", *partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("answered").over(preceding_rows)

    response_time = F.max(when(~col("is_revisit"), col("fetched_at"))).alias("answered")
    fetches = metadata.groupBy("canonical_url", "fetched_at").agg(
        F.max("is_revisit").alias("is_revisit"), response_time
    )
    fetches = fetches.withColumn("hour", floor(unix_seconds("fetched_at") / 3600))
    hourly_latest = fetches.groupBy("canonical_url", "hour").agg(
        F.max("answered").alias("answered")
    )
    forward_filled = hourly_latest.select(
        "canonical_url", "hour", previous_response_time("hour").alias("carried")
    )
    joined = fetches.join(forward_filled, ["canonical_url", "hour"])
    joined = joined.withColumn(
        "response_at", coalesce(previous_response_time("fetched_at", "hour"), "carried")
    )
    return joined.filter("is_revisit").select(
        "canonical_url", "fetched_at", "response_at"
    )


def _resolve_pairs(pairs: DataFrame) -> DataFrame:
    resolution = (
        when(~col("is_304"), "other_profile")
        .when(col("canonical_url").isNull() | col("fetched_at").isNull(), "unusable")
        .when(col("response").isNull(), "no_earlier_response")
        .when(_validators_match(), "resolved")
        .otherwise("validator_mismatch")
    )
    is_resolved = col("resolution") == "resolved"
    return pairs.withColumn("resolution", resolution).select(
        *("record_id", "url", "canonical_url", "fetched_at", "resolution"),
        when(col("is_304"), col("response.record_id")).alias("response_id"),
        when(col("is_304"), col("response_at")).alias("response_at"),
        when(is_resolved, merge_headers(col("response.headers"), col("headers"))).alias(
            "headers"
        ),
        # Unresolved revisits keep their own row_no as the join key: it matches no payload and, unlike null, avoids skew.
        when(is_resolved, col("response.row_no"))
        .otherwise(col("row_no"))
        .alias("row_no"),
    )


def _validators_match() -> Column:
    """Check whether the revisit's validators match the response's. ETags use weak comparison, as in a conditional GET."""
    header_cols = col("headers"), col("response.headers")
    new_etag, old_etag = (
        regexp_replace(get_header(headers, "etag"), "^W/", "")
        for headers in header_cols
    )
    new_date, old_date = (
        get_header(headers, "last-modified") for headers in header_cols
    )
    same_digest = when(
        lower("payload_digest") == lower("response.payload_digest"), True
    )
    return coalesce(
        same_digest,
        new_etag == old_etag,
        new_date == old_date,
        new_etag.isNull() & new_date.isNull(),
    )


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Upsert a 304's allowed headers, replacing all stored headers with the same name (case-insensitive)."""
    connection_options = split(
        replace(
            lower(array_join(get_header_values(new_headers, "connection"), ",")),
            lit(" "),
        ),
        ",",
    )
    names = transform(new_headers["name"], lambda name: lower(name))
    allowed_names = array_except(
        names, concat(lit([*HOP_BY_HOP_HEADERS, *PAYLOAD_HEADERS]), connection_options)
    )

    def apply_updates(updated_names: Column) -> Column:
        def is_updated(header: Column) -> Column:
            return array_contains(updated_names, lower(header["name"]))

        return concat(
            F.filter(stored_headers, lambda header: ~is_updated(header)),
            F.filter(new_headers, is_updated),
        )

    return transform(array(array_compact(allowed_names)), apply_updates)[0]
