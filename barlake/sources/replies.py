"""Validate and flatten provider replies.

A reply is the response to one request for one symbol. It holds either an `error`, or `dates` and
`quotes`: one labelled numeric series per field, aligned with the dates. Each reply is loaded in
full or rejected.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    exists,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    struct,
    try_element_at,
    when,
)

from barlake.functions.numbers import finite, whole_number
from barlake.operators.joins import skew_join
from barlake.schemas import REPLY_ERRORS
from barlake.storage.scratch import materialize

# Maps provider labels to output column names.
UNADJUSTED_LABELS = {
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
}
BAR_LABELS = {
    label: column
    for label, column in UNADJUSTED_LABELS.items()
    if column != "adj_close"
}

LabelMapping = Mapping[str, str]


def validate_replies(
    replies: DataFrame, labels: LabelMapping = UNADJUSTED_LABELS
) -> DataFrame:
    """Add `reason` and `field` columns describing each reply's first validation error.

    Both are null for valid replies. Labels must match exactly, and extra labels are ignored.
    The numeric values themselves are not validated.
    """
    required_labels = lit(list(labels))
    num_dates = array_size("dates")
    checks = {
        "missing_field": lambda label: coalesce(_count_label(label), lit(0)) == 0,
        "repeated_field": lambda label: _count_label(label) > 1,
        "ragged_field": lambda label: ~array_size(_get_series(label)).eqNullSafe(
            num_dates
        ),
    }
    fields = {
        reason: get(F.filter(required_labels, check), 0)
        for reason, check in checks.items()
    }
    first_error = coalesce(
        _error_when(col("error").isNotNull(), "provider_error"),
        _error_when(num_dates.isNull() | exists("dates", isnull), "bad_dates"),
        *(
            _error_when(field.isNotNull(), reason, field)
            for reason, field in fields.items()
        ),
    )
    return replies.withColumn("fault", first_error).select(*replies.columns, "fault.*")


def get_valid_replies(validated_df: DataFrame) -> DataFrame:
    """Return the valid replies without the validation columns."""
    return validated_df.filter(col("reason").isNull()).drop("reason", "field")


def get_invalid_replies(validated_df: DataFrame) -> DataFrame:
    """Return the invalid replies with all columns, including the rejection reason."""
    return validated_df.filter(col("reason").isNotNull())


def get_reply_errors(validated_df: DataFrame) -> DataFrame:
    """Return the identifiers and rejection reason of each invalid reply."""
    return get_invalid_replies(validated_df).select(*REPLY_ERRORS.names)


def explode_replies(
    replies: DataFrame,
    labels: LabelMapping = UNADJUSTED_LABELS,
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode valid replies into one bar per `position`, passing other columns through.

    Non-finite prices become null. Volume is truncated toward zero, or null if it does not fit a
    bigint. With `keep_empty`, a reply without dates yields one row with null values.
    """
    passthrough_cols = [
        name for name in replies.columns if name not in ("error", "dates", "quotes")
    ]
    series = [_get_series(label).alias(column) for label, column in labels.items()]
    explode = posexplode_outer if keep_empty else posexplode
    entries = explode(arrays_zip("dates", *series)).alias("position", "entry")
    value_cols = [
        (whole_number if column == "volume" else finite)(f"entry.{column}").alias(
            column
        )
        for column in labels.values()
    ]
    return replies.select(*passthrough_cols, entries).select(
        *passthrough_cols,
        "position",
        col("entry.dates").cast("date").alias("date"),
        *value_cols,
    )


def get_latest_replies(replies: DataFrame, latest_ids: DataFrame) -> DataFrame:
    """Return the replies whose `reply_id` is in `latest_ids` (see `get_latest_reply_ids`)."""
    return replies.join(latest_ids.select("reply_id"), "reply_id", "left_semi")


def get_latest_reply_ids(replies: DataFrame, *key_cols: str) -> DataFrame:
    """Return the highest `reply_id` per key. Reads only the key and ID columns, not the series."""
    return replies.groupBy(*key_cols).agg(F.max("reply_id").alias("reply_id"))


def mark_recovered(validated_df: DataFrame) -> DataFrame:
    """Return invalid replies, flagged `recovered` if that symbol and date later succeeded."""
    latest_valid_ids = get_latest_reply_ids(
        validated_df.filter(col("reason").isNull()), "ticker", "as_of"
    )
    invalid_df = skew_join(
        get_invalid_replies(validated_df),
        latest_valid_ids.withColumnRenamed("reply_id", "last_good"),
        ["ticker", "as_of"],
        "left",
        spread_by=["reply_id"],
    )
    is_recovered = coalesce(col("last_good") > col("reply_id"), lit(False))
    return invalid_df.withColumn("recovered", is_recovered).drop("last_good")


def isolate_bad_symbols(
    replies: DataFrame, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write invalid replies in full, with their rejection reasons, to a new quarantine directory.

    Returns the valid replies, unchanged, and the quarantined rows.
    """
    validated_df = validate_replies(replies)
    return get_valid_replies(validated_df), materialize(
        mark_recovered(validated_df), quarantine_path
    )


def _count_label(label: Column) -> Column:
    labels = col("quotes.label")
    return array_size(labels) - array_size(array_remove(labels, label))


def _get_series(label: Column | str) -> Column:
    position = array_position(col("quotes.label"), label).cast("int")
    return try_element_at(col("quotes.series"), nullif(position, lit(0)))


def _error_when(condition: Column, reason: str, field: Column | None = None) -> Column:
    error = struct(
        lit(reason).alias("reason"), lit(field).cast("string").alias("field")
    )
    return when(condition, error)
