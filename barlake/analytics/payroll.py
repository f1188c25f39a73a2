"""Headcount and salary aggregates from the warehouse staff table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from barlake.operators.median import exact_medians
from barlake.storage.scratch import new_scratch_path, materialize


def team_payroll(staff: DataFrame) -> DataFrame:
    """Compute headcount and total, mean and exact median salary per team and overall.

    Team names are matched exactly, and null forms its own group. The grand total row is returned
    even when the input is empty.
    """
    team_scope = struct(lit(False).alias("is_total"), "team")
    total_scope = struct(
        lit(True).alias("is_total"), lit(None).cast("string").alias("team")
    )
    by_salary = (
        staff.select(explode(array(team_scope, total_scope)).alias("scope"), "salary")
        .groupBy("scope", "salary")
        .agg(count("*").alias("people"))
    )
    # Exact medians take several passes, so materialize the counts to avoid rescanning the input.
    salary_counts = materialize(
        by_salary, new_scratch_path(staff.sparkSession, "salaries")
    )
    one_row = staff.sparkSession.range(1, numPartitions=1)
    total_placeholder = one_row.select(
        total_scope.alias("scope"), lit(0).alias("people")
    )
    paid_count = F.sum(when(col("salary").isNotNull(), col("people")).otherwise(0))
    total_salary = F.sum(
        col("salary").cast("decimal(19, 0)") * col("people").cast("decimal(18, 0)")
    )
    totals = (
        salary_counts.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("scope")
        .agg(
            F.sum("people").alias("headcount"),
            paid_count.alias("paid"),
            total_salary.alias("total"),
        )
    )
    medians = exact_medians(salary_counts, "scope", "salary", "people")
    return totals.join(medians, "scope", "left").select(
        "scope.*",
        "headcount",
        "paid",
        col("total").cast("bigint").alias("total_salary"),
        try_divide(col("total").cast("double"), "paid").alias("mean_salary"),
        col("median").alias("median_salary"),
    )
