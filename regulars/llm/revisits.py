"""Resolve "not modified" revisit records to the full responses they refer to.

When a crawler receives 304 Not Modified, it stores only that response. The content comes from the
latest earlier full response for the URL, provided their validators match (RFC 9111, section 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.columns import or_false
from regulars.llm.expressions import let
from regulars.llm.warc import header_value
from regulars.operators.skew import Scan, salted_join, scan_groups
from regulars.session import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Headers that a 304 may update on a stored response (RFC 9110, section 15.4.5). Headers that
# describe the payload bytes or the connection are never copied.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

# Query parameters used only for referral tracking.
TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|fbclid|gclid)(=|$)"

# Capture groups: scheme, host and port, path, query.
_URL_PATTERN = (
    r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
)
_DEFAULT_PORT_PATTERN = r"^(http://.*):80$|^(https://.*):443$"


def canonical_url(url: Column) -> Column:
    """Normalise a URL so that URLs for the same resource compare equal.

    Lowercases the scheme and host, replaces an empty path with ``/`` and sorts query parameters.
    Removes user info, the default port, tracking parameters and the fragment. Values that aren't
    URLs are only trimmed.
    """

    def normalise(url: Column) -> Column:
        scheme, host, path, query = (
            F.regexp_extract(url, _URL_PATTERN, group) for group in range(1, 5)
        )
        origin = F.regexp_replace(
            F.lower(F.concat_ws("://", scheme, host)), _DEFAULT_PORT_PATTERN, "$1$2"
        )
        params = F.filter(
            F.split(query, "&"),
            lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
        )
        sorted_query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
        base_url = F.concat(origin, F.when(path == "", "/").otherwise(path))
        return F.when(scheme != "", F.concat_ws("?", base_url, sorted_query)).otherwise(
            url
        )

    return let(F.trim(url), normalise)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of ``warc.parse_records``.

    Each row has the revisit's ``record_id``, ``url``, ``canonical_url`` and ``captured_at``; the
    ``response_id`` and ``response_at`` of the latest strictly earlier complete 200 response for the
    canonical URL; and one of these ``outcome`` values:

    - ``resolved``: ``payload`` and ``headers`` come from that response, with the permitted headers
      overridden by the revisit's. Both are null for other outcomes.
    - ``validator_mismatch``: the ETags or payload digests differ, or Last-Modified differs when
      ETags can't be compared. There is no fallback to an older response, as the page has changed.
    - ``no_validator``: none of the three validators is present on both records.
    - ``no_earlier_response``, or ``malformed`` if the revisit has no URL or timestamp.

    Timestamp ties between responses are broken by record id and then by content. Duplicate revisits
    each produce a row, while duplicate responses count once. Other columns and records are
    ignored.

    The as-of join uses only headers, and splits heavily captured URLs into time ranges to handle
    skew. Payloads are shuffled once, and those needed by many revisits are replicated across tasks.
    """
    record_type = F.col("record_type")
    is_revisit = (record_type == "revisit") & F.col("profile").endswith(
        NOT_MODIFIED_PROFILE
    )
    is_full_response = (
        (record_type == "response") & (F.col("status") == 200) & F.col("complete")
    )
    response_key = F.struct(
        "record_id",
        "captured_at",
        F.xxhash64("url", "headers", "payload").alias("digest"),
    )
    captures = materialize(
        records.filter(is_revisit | is_full_response).select(
            "record_id",
            "url",
            canonical_url(F.col("url")).alias("canonical_url"),
            "captured_at",
            _cache_validators().alias("validators"),
            F.when(is_revisit, _filter_permitted_headers(F.col("headers"))).alias(
                "updates"
            ),
            F.when(is_full_response, response_key).alias("identity"),
        )
    )
    revisits = materialize(_validate_revisits(_with_latest_response(captures)))

    responses = records.filter(is_full_response).select(
        response_key.alias("identity"), "headers", "payload"
    )
    is_resolved = F.col("outcome") == "resolved"
    resolved = salted_join(
        revisits.filter(is_resolved),
        responses.dropDuplicates(["identity"]).hint("merge"),
        ["identity"],
        "inner",
        "record_id",
    ).withColumn("headers", _merged(F.col("headers"), F.col("updates")))
    return resolved.unionByName(
        revisits.filter(~is_resolved), allowMissingColumns=True
    ).select(
        "record_id",
        "url",
        "canonical_url",
        "captured_at",
        "outcome",
        F.col("identity.record_id").alias("response_id"),
        F.col("identity.captured_at").alias("response_at"),
        "headers",
        "payload",
    )


def _cache_validators() -> Column:
    """Build the validators struct. ETags use weak comparison, as in the conditional request."""
    headers = F.col("headers")
    return F.struct(
        F.regexp_replace(header_value(headers, "etag"), "^W/", "").alias("etag"),
        header_value(headers, "last-modified").alias("last_modified"),
        F.lower("payload_digest").alias("digest"),
    )


def _filter_permitted_headers(headers: Column) -> Column:
    return F.coalesce(
        F.filter(headers, lambda header: header["name"].isin(*PERMITTED_HEADERS)),
        F.array(),
    )


def _merged(headers: Column, updates: Column) -> Column:
    unchanged = F.filter(
        headers, lambda header: ~F.array_contains(updates["name"], header["name"])
    )
    return F.concat(unchanged, updates)


def _forward_fill(value: Column) -> Scan:
    """Build a scan that returns the last non-null value up to and including the current row."""
    return Scan(
        within=lambda window: F.last(value, True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda order: F.max_by(value, F.when(value.isNotNull(), order)),
        across=lambda last_values, window: F.last(last_values, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        mend=F.coalesce,
    )


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """As-of join each revisit to its latest earlier ``response``.

    Revisits have a null ``identity``, so they sort before responses with the same timestamp.
    """
    is_response = F.isnotnull("identity")
    has_join_keys = or_false(F.col("canonical_url") != "") & F.isnotnull("captured_at")
    scans = {
        "response": _forward_fill(
            F.when(is_response, F.struct("identity", "validators"))
        )
    }
    joined = scan_groups(
        captures.filter(has_join_keys),
        ["canonical_url"],
        ["captured_at", "identity"],
        scans,
    )
    all_captures = joined.unionByName(
        captures.filter(~has_join_keys), allowMissingColumns=True
    )
    return all_captures.filter(~is_response).withColumn("placed", has_join_keys)


def _validate_revisits(revisits: DataFrame) -> DataFrame:
    def matches(name: str) -> Column:
        return F.col("validators")[name] == F.col("response.validators")[name]

    # Null if the revisit and response share no validator, and false if either comparison fails.
    is_valid = F.least(
        F.coalesce(matches("etag"), matches("last_modified")), matches("digest")
    )
    outcome = (
        F.when(~F.col("placed"), "malformed")
        .when(F.isnull("response"), "no_earlier_response")
        .when(is_valid.isNull(), "no_validator")
        .when(is_valid, "resolved")
        .otherwise("validator_mismatch")
    )
    validated = revisits.withColumns(
        {"outcome": outcome, "identity": F.col("response.identity")}
    )
    return validated.drop("response", "validators", "placed")
