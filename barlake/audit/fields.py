"""Detect schema drift in the provider's replies before it causes a load to fail."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    col,
    count,
    count_if,
    get,
    posexplode,
    sort_array,
    struct,
    transform,
)

from barlake.functions.names import ascii_lower


def provider_field_drift(replies: DataFrame) -> DataFrame:
    """Count the replies per run in which each field is present, missing or duplicated.

    A field is an ASCII-lowercased label, and `spellings` counts its distinct original labels.
    Duplicates are adjacent in each reply's sorted labels, so they are found without shuffling
    replies or reading series data.
    """
    successful_replies = replies.filter(col("error").isNull())
    labels = transform(
        array_compact(col("quotes.label")),
        lambda label: struct(ascii_lower(label).alias("field"), label.alias("label")),
    )
    exploded_labels = successful_replies.select(
        "as_of", sort_array(labels).alias("labels")
    ).select("as_of", "labels", posexplode("labels").alias("place", "entry"))

    def is_same_field(offset: int) -> Column:
        neighbour = get("labels", col("place") + offset)
        return neighbour["field"].eqNullSafe(col("entry.field"))

    label_counts = exploded_labels.groupBy("as_of", "entry.field", "entry.label").agg(
        count_if(~is_same_field(-1)).alias("replies"),
        count_if(~is_same_field(-1) & is_same_field(1)).alias("clashes"),
    )
    field_counts = label_counts.groupBy("as_of", "field").agg(
        F.sum("replies").alias("replies"),
        count("*").alias("spellings"),
        F.sum("clashes").alias("clashes"),
    )
    # Small enough to broadcast: one row per calendar day.
    totals = broadcast(
        successful_replies.groupBy("as_of").agg(count("*").alias("answered"))
    )
    missing_count = col("answered") - col("replies")
    return (
        field_counts.join(totals, "as_of")
        .withColumn("lacking", missing_count)
        .drop("answered")
    )
