"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Iterative proportional fitting (raking) assigns a factor to each value of each dimension. A
document's sampling probability is the product of its factors, capped at 1 because sampling is
without replacement. Token counts cover all documents. Targets and factors are stored as tables, so
dimensions can have any cardinality.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    exp,
    greatest,
    inline,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from barlake.llm.frames import (
    nest_rows,
    apply_arrow_udf,
    materialize_table,
    unnest_rows,
    sanitize_text,
)
from barlake.llm.topics import Terms, Topics, fit_topics
from barlake.llm.wide_raking import (
    LOG_FACTOR_LIMIT,
    MAX_SWEEPS,
    TOLERANCE,
    Block,
    SweepResult,
    WideCells,
    group_by_wide_key,
    has_stalled,
    rake_narrow,
)
from barlake.llm.words import as_bytes, lengths_to_offsets, iter_chunks, hash_words
from barlake.operators.joins import skew_join
from barlake.operators.profiles import build_key_profile
from barlake.storage.scratch import (
    IterationState,
    new_scratch_path,
    materialize_with_metrics,
    scratch_scope,
)

log = logging.getLogger(__name__)

DIMENSIONS = ("source", "lang", "topic")

# Maximum cell and target rows to rake in memory. Larger inputs run on Spark, with the same result.
MAX_IN_MEMORY_ROWS = 200_000

# A sweep takes one scan if all dimensions except the widest have at most this many combinations.
MAX_GROUPS = 200_000

# Target shares per dimension, each a mapping or a DataFrame of `value` and `share`. The value None
# is the default entry, which covers nulls and all unlisted values.
Targets = Mapping[str, Mapping[str | None, float] | DataFrame]

# Join key for the value None, since a null key would never match.
_DEFAULT_KEY = ""
_VALUE_KEY_PREFIX = "="

_DIGIT_COLUMNS = ("share", "digit")
_RESIDUAL_THRESHOLD = 1e-4


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling factors and the expected token shares of the resulting sample.

    `tables` has one row per value of each dimension and is valid until the caller's
    `scratch_scope` exits. The properties collect one number per value for inspection.
    `attained` differs from `targets` where the corpus has too few tokens for a value.

    Dimensions can also conflict, e.g. when each source has a single language. `residuals` then
    gives the misallocated share of the sample per dimension. The last dimension takes precedence.
    """

    tables: dict[str, DataFrame]
    residuals: dict[str, float]

    @property
    def log_factors(self) -> dict[str, dict[str | None, float]]:
        return self._collected("log_factor", np.asarray)

    @property
    def targets(self) -> dict[str, dict[str | None, float]]:
        return self._collected("share", _normalize_shares)

    @property
    def attained(self) -> dict[str, dict[str | None, float]]:
        return self._collected("sampled", _normalize_shares)

    def _collected(
        self, column: str, transform: Callable
    ) -> dict[str, dict[str | None, float]]:
        result = {}
        for name, table in self.tables.items():
            rows = table.select("value", column).toArrow()
            metrics = transform(rows[column].to_numpy()).tolist()
            result[name] = dict(zip(rows["value"].to_pylist(), metrics))
        return result


def with_tokens_and_topic(docs: DataFrame, topics: Topics | None = None) -> DataFrame:
    """Add `n_tokens` (the whitespace-delimited word count) and the nearest `topic` to each row.

    If `topics` is omitted, it is fitted on `docs`. Texts with no sufficiently long words get a null
    topic. Callers that already have topic labels or token counts should supply those columns.
    """
    topics = topics or fit_topics(docs)
    profile = apply_arrow_udf(
        lambda texts: _profile_texts(texts, topics),
        "struct<n_tokens: bigint, topic: int>",
        sanitize_text(),
    )
    profiled = nest_rows(docs, profile=profile)
    return unnest_rows(
        profiled, n_tokens=col("profile.n_tokens"), topic=col("profile.topic")
    )


def token_cells(docs: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Sum `n_tokens` per combination of values. Partial aggregation mitigates source skew."""
    group_cols = (col(name).cast("string").alias(name) for name in dimensions)
    cells = docs.groupBy(*group_cols).agg(F.sum("n_tokens").alias("n_tokens"))
    return materialize_table(cells.filter(col("n_tokens") > 0), "token-cells")


def tempered_targets(cells: DataFrame, power: float = 0.5) -> dict[str, DataFrame]:
    """Return targets proportional to token counts raised to `power`, upweighting rare values.

    Every value of every dimension, including null, gets its own target.
    """
    share = F.pow(F.sum("n_tokens"), lit(power)).alias("share")
    names = cells.drop("n_tokens").columns
    return {name: cells.groupBy(col(name).alias("value")).agg(share) for name in names}


def attainable_targets(
    cells: DataFrame, power: float = 0.5, keep: float = 0.5
) -> dict[str, DataFrame]:
    """Return targets that upweight rare values and are jointly feasible at sample fraction `keep`.

    The targets are the marginals of a sample that draws from each cell in proportion to its token
    count raised to `power`, capped at the tokens available. They equal `tempered_targets` when the
    dimensions are independent and no cell hits its cap, but unlike those they never conflict.
    """
    names = cells.drop("n_tokens").columns
    tokens = col("n_tokens")
    weighted = nest_rows(cells, share=F.pow(tokens, lit(power)), supply=tokens)
    budget = keep * (cells.agg(F.sum(tokens)).first()[0] or 0)
    share = F.sum(_quota_column(weighted, budget)).alias("share")
    return {
        name: weighted.groupBy(col("row")[name].alias("value")).agg(share)
        for name in names
    }


def fit_mixture(
    cells: DataFrame,
    targets: Targets,
    keep: float = 0.5,
    in_memory_rows: int = MAX_IN_MEMORY_ROWS,
) -> Mixture:
    """Rake the output of `token_cells` to `targets`, sampling the fraction `keep` of all tokens.

    Shares need not sum to 1. Values that are neither listed in a dimension's targets nor covered by
    None are excluded from the sample. A value with too few tokens is kept in full, and the shortfall
    is redistributed within its dimension in proportion to the targets. If the targets conflict,
    fitting stops as soon as it stalls, logs a warning and reports the error in `residuals`.
    """
    paths = [new_scratch_path(cells.sparkSession, "factors") for _ in targets]
    with scratch_scope():
        return _fit(cells, targets, keep, in_memory_rows, paths)


def fit_tempered_mixture(
    docs: DataFrame, power: float = 0.5, keep: float = 0.5
) -> Mixture:
    """Fit a mixture to `attainable_targets`. `docs` needs `n_tokens` and all three dimensions."""
    paths = [new_scratch_path(docs.sparkSession, "factors") for _ in DIMENSIONS]
    with scratch_scope():
        cells = token_cells(docs)
        return _fit(
            cells,
            attainable_targets(cells, power, keep),
            keep,
            MAX_IN_MEMORY_ROWS,
            paths,
        )


def mark_sample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add the sampling `probability` and a `kept` flag to each row.

    The random draw is a hash of `doc_id` and the seed, so it is deterministic across runs and
    partitionings. Rows with the same id, including null, share a draw. Rows are shuffled only when
    a dimension's factor table is too large to broadcast.
    """
    draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(1 << 53)
    tables = list(mixture.tables.values())
    defaults = [
        table.filter(col("key") == _DEFAULT_KEY).first().log_factor for table in tables
    ]
    rows = nest_rows(docs, draw=draw, **_keys(list(mixture.tables)))
    scored = _with_probability(rows, tables, defaults)
    probability = col("probability")
    return unnest_rows(scored, probability=probability, kept=col("draw") < probability)


def tempered_sample(
    docs: DataFrame, power: float = 0.5, keep: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample rows using a tempered mixture of sources, languages and topics.

    Topics are fitted if there is no `topic` column. Null is treated as a regular value. Texts with
    no words have zero weight: they are sampled like other texts with the same dimension values, or
    excluded if there are none.
    """
    inputs = {name: col(name) for name in ("doc_id", "text", "source", "lang")}
    if "topic" in map(str.lower, docs.columns):
        with_counts = with_tokens_and_topic(nest_rows(docs, **inputs), Topics.single())
        profiled = with_counts.withColumn("topic", col("row.topic"))
    else:
        profiled = with_tokens_and_topic(nest_rows(docs, **inputs))
    flagged = mark_sample(profiled, fit_tempered_mixture(profiled, power, keep), seed)
    return unnest_rows(flagged.filter("kept"))


def _dimension_key(name: str) -> Column:
    return coalesce(
        concat(lit(_VALUE_KEY_PREFIX), col(name).cast("string")), lit(_DEFAULT_KEY)
    )


def _keys(names: Sequence[str]) -> dict[str, Column]:
    return {f"key_{dim}": _dimension_key(name) for dim, name in enumerate(names)}


def _with_probability(
    rows: DataFrame, tables: list[DataFrame], defaults: list[float]
) -> DataFrame:
    """Add `probability` by joining log factors on `_keys`, using `defaults` for unmatched keys."""
    input_rows = rows
    rows = rows.withColumn("exponent", lit(0.0))
    for dim, (table, default) in enumerate(zip(tables, defaults)):
        key = f"key_{dim}"
        factors = table.select(col("key").alias(key), "log_factor")
        rows = skew_join(
            rows, factors, key, "left", profile=build_key_profile(input_rows, key)
        )
        exponent = col("exponent") + coalesce("log_factor", lit(default))
        rows = rows.withColumn("exponent", exponent).drop("log_factor")
    return rows.withColumn("probability", least(exp("exponent"), lit(1.0)))


def _fit(
    cells: DataFrame,
    targets: Targets,
    keep: float,
    in_memory_rows: int,
    paths: list[str],
) -> Mixture:
    if not 0 < keep <= 1 or not targets:
        raise ValueError("keep must lie in (0, 1], and targets must be given")
    spark = cells.sparkSession
    keys = _keys(list(targets))
    tables, sizes = zip(
        *(_build_share_table(spark, shares) for shares in targets.values())
    )

    pooled = cells.select(
        *(column.alias(key) for key, column in keys.items()), "n_tokens"
    )
    for key, table in zip(keys, tables):
        target_keys = table.select(col("key").alias(key), col("key").alias("named"))
        pooled = skew_join(pooled, target_keys, key, "left")
        pooled = pooled.withColumn(key, coalesce("named", lit(_DEFAULT_KEY))).drop(
            "named"
        )
    pooled, metrics = materialize_with_metrics(
        pooled.groupBy(*keys).agg(F.sum("n_tokens").alias("n_tokens")),
        new_scratch_path(spark, "pooled-cells"),
        {"rows": F.count("*"), "tokens": F.sum("n_tokens")},
    )

    budget = keep * (metrics["tokens"] or 0)
    wide_dim = sizes.index(max(sizes))
    if metrics["rows"] + sum(sizes) <= in_memory_rows:
        fitted = _rake_in_memory(pooled, list(tables), budget, wide_dim)
    elif math.prod(sizes) // sizes[wide_dim] <= MAX_GROUPS:
        fitted = _rake_by_scans(pooled, list(tables), budget, wide_dim)
    else:
        fitted = _rake_by_joins(pooled, list(tables), budget)
    factors, residuals = {}, {}
    for name, table, path in zip(targets, fitted, paths):
        aggregates = {"misplaced": _total_quota_error(), "budget": F.sum("quota")}
        factors[name], totals = materialize_with_metrics(table, path, aggregates)
        residuals[name] = totals["misplaced"] / (2 * totals["budget"] or 1)
    if max(residuals.values()) > _RESIDUAL_THRESHOLD:
        log.warning(
            "the targets cannot be met together; shares off target: %s", residuals
        )
    return Mixture(factors, residuals)


def _total_quota_error() -> Column:
    return F.sum(F.abs(col("sampled") - col("quota")))


def _build_share_table(
    spark: SparkSession, shares: Mapping[str | None, float] | DataFrame
) -> tuple[DataFrame, int]:
    """Return a dimension's (`key`, `value`, `share`) table and row count, always including None."""
    if not isinstance(shares, DataFrame):
        values = pa.array([None if v is None else str(v) for v in shares], pa.string())
        weights = pa.array(map(float, shares.values()), pa.float64())
        shares = spark.createDataFrame(pa.table({"value": values, "share": weights}))
    typed_shares = shares.select(
        col("value").cast("string"), col("share").cast("double")
    )
    default_row = spark.range(1, numPartitions=1).select(
        lit(None).cast("string"), lit(0.0)
    )
    aggregated = (
        typed_shares.union(default_row)
        .groupBy("value")
        .agg(F.sum("share").alias("share"))
    )
    table, metrics = materialize_with_metrics(
        aggregated.withColumn("key", _dimension_key("value")).fillna(0.0, "share"),
        new_scratch_path(spark, "shares"),
        {"rows": F.count("*"), "least": F.min("share")},
    )
    if metrics["least"] < 0:
        raise ValueError("targets must not be negative")
    return table, metrics["rows"]


def _rake_in_memory(
    cells: DataFrame, tables: list[DataFrame], budget: float, wide_dim: int
) -> list[DataFrame]:
    """Rake on the driver, adding `log_factor`, `quota` and `sampled` tokens to each share table."""
    keys = cells.drop("n_tokens").columns
    pooled = cells.toArrow().sort_by([(key, "ascending") for key in keys])
    values = [table.toArrow().sort_by("key") for table in tables]
    codes = np.array(
        [pc.index_in(pooled[k], v["key"]).to_numpy() for k, v in zip(keys, values)]
    )
    shares = [table["share"].to_numpy() for table in values]
    eligible = np.all([share[code] > 0 for share, code in zip(shares, codes)], axis=0)
    codes, tokens = (
        codes[:, eligible],
        pooled["n_tokens"].to_numpy().astype(float)[eligible],
    )

    narrow_tables = {
        dim: values[dim] for dim in _dimensions_after(wide_dim, len(tables))
    }
    groups, group_ids = np.unique(
        codes[list(narrow_tables)], axis=1, return_inverse=True
    )
    quotas = _allocate_quotas(
        shares[wide_dim],
        np.bincount(codes[wide_dim], tokens, len(shares[wide_dim])),
        budget,
    )
    block = Block(quotas, codes[wide_dim], group_ids, tokens)
    supplies = np.bincount(group_ids, tokens)
    fitted, exponents = _fit_narrow(
        narrow_tables, wide_dim, groups, supplies, budget, block.sweep
    )
    fitted[wide_dim] = _with_fit_columns(
        values[wide_dim], *block.fitted(*exponents), quotas
    )
    return [
        cells.sparkSession.createDataFrame(fitted[dim]).coalesce(1)
        for dim in sorted(fitted)
    ]


def _rake_by_scans(
    cells: DataFrame, tables: list[DataFrame], budget: float, wide_dim: int
) -> list[DataFrame]:
    """Rake like `_rake_in_memory`, but keep the cells and the wide dimension on the executors."""
    spark = cells.sparkSession
    narrow_tables = {
        dim: tables[dim].toArrow().sort_by("key")
        for dim in _dimensions_after(wide_dim, len(tables))
    }
    cells = cells.withColumnRenamed(f"key_{wide_dim}", "key").withColumn(
        "group", lit(0)
    )
    for dim, table in narrow_tables.items():
        key = f"key_{dim}"
        digits = pa.table(
            [table["key"], table["share"], np.arange(len(table))],
            [key, *_DIGIT_COLUMNS],
        )
        lookup = materialize_table(
            spark.createDataFrame(digits).filter("share > 0").coalesce(1), "digits"
        )
        group = col("group") * len(table) + col("digit")
        cells = (
            skew_join(cells, lookup, key)
            .withColumn("group", group)
            .drop(key, *_DIGIT_COLUMNS)
        )
    rows = materialize_table(
        group_by_wide_key(cells).join(tables[wide_dim].filter("share > 0"), "key"),
        "wide-cells",
    )
    rows = rows.withColumn("quota", _quota_column(rows, budget))

    sizes = list(map(len, narrow_tables.values()))
    groups = np.indices(sizes).reshape(len(sizes), math.prod(sizes))
    totals = rows.select(inline("cells")).groupBy("group").sum("tokens").toArrow()
    supplies = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), groups.shape[1])
    wide_cells = WideCells(rows)
    fitted, exponents = _fit_narrow(
        narrow_tables, wide_dim, groups, supplies, budget, wide_cells.sweep
    )

    results = {
        dim: spark.createDataFrame(table).coalesce(1) for dim, table in fitted.items()
    }
    factors = wide_cells.fitted(*exponents).join(rows.select("key", "quota"), "key")
    factors = tables[wide_dim].join(factors, "key", "left").fillna(0.0)
    log_factor = when(col("share") > 0, col("log_factor")).otherwise(-np.inf)
    results[wide_dim] = factors.withColumn("log_factor", log_factor)
    return [results[dim] for dim in sorted(results)]


def _dimensions_after(wide_dim: int, num_dims: int) -> list[int]:
    """Return the other dimension indices in raking order, starting after the wide dimension."""
    return [*range(wide_dim + 1, num_dims), *range(wide_dim)]


def _fit_narrow(
    narrow_tables: dict[int, pa.Table],
    wide_dim: int,
    groups: np.ndarray,
    supplies: np.ndarray,
    budget: float,
    sweep: Callable[[np.ndarray], SweepResult],
) -> tuple[dict[int, pa.Table], tuple[np.ndarray, np.ndarray]]:
    """Return the fitted narrow share tables and the group exponents for `Block.fitted`."""
    offsets = lengths_to_offsets(list(map(len, narrow_tables.values())))
    codes = groups + offsets[:-1, None]
    dim_slices = list(map(slice, offsets, offsets[1:]))

    def sum_by_value(amounts: np.ndarray) -> np.ndarray:
        return np.bincount(codes.ravel(), np.tile(amounts, len(codes)), offsets[-1])

    quotas = sum_by_value(supplies).astype(float)
    for table, dim_slice in zip(narrow_tables.values(), dim_slices):
        quotas[dim_slice] = _allocate_quotas(
            table["share"].to_numpy(), quotas[dim_slice], budget
        )
    before, after = rake_narrow(sweep, codes, quotas)
    # End the final sweep on the last dimension so that it takes precedence in a conflict.
    follows_wide = np.repeat(
        [dim > wide_dim for dim in narrow_tables], np.diff(offsets)
    )
    factors = np.where(follows_wide, after, before)
    exponents = before[codes].sum(axis=0), factors[codes].sum(axis=0)
    sampled = sum_by_value(sweep(exponents[1]).sampled)
    fitted = {
        dim: _with_fit_columns(
            table, factors[dim_slice], sampled[dim_slice], quotas[dim_slice]
        )
        for (dim, table), dim_slice in zip(narrow_tables.items(), dim_slices)
    }
    return fitted, exponents


def _with_fit_columns(
    values: pa.Table, log_factors: np.ndarray, sampled: np.ndarray, quotas: np.ndarray
) -> pa.Table:
    fallback = np.where(values["share"].to_numpy() > 0, 0.0, -np.inf)
    log_factors = np.where(quotas > 0, log_factors, fallback)
    for name, column in {
        "log_factor": log_factors,
        "sampled": sampled,
        "quota": quotas,
    }.items():
        values = values.append_column(name, pa.array(column, pa.float64()))
    return values


def _rake_by_joins(
    cells: DataFrame, tables: list[DataFrame], budget: float
) -> list[DataFrame]:
    """Rake multiple wide dimensions using plain sweeps that join and aggregate per dimension."""
    initial = when(col("share") > 0, 0.0).otherwise(-np.inf)
    tables = [table.withColumn("log_factor", initial) for table in tables]

    def with_sampled(dim: int) -> DataFrame:
        scored = _with_probability(cells, tables, [-np.inf] * len(tables))
        tokens = F.sum(col("n_tokens") * col("probability")).alias("sampled")
        marginals = scored.groupBy(col(f"key_{dim}").alias("key")).agg(tokens)
        return tables[dim].join(marginals, "key", "left").fillna(0.0, "sampled")

    for dim in range(len(tables)):
        supplies = materialize_table(
            with_sampled(dim).withColumnRenamed("sampled", "supply"), "supplies"
        )
        tables[dim] = supplies.withColumn(
            "quota", _quota_column(supplies, budget)
        ).drop("supply")

    has_quota = col("quota") > 0
    limit = lit(LOG_FACTOR_LIMIT)
    step = when(has_quota, F.log(col("quota") / col("sampled"))).otherwise(0.0)
    clipped = greatest(-limit, least(limit, col("log_factor") + step))
    updated = when(has_quota, clipped).otherwise(col("log_factor"))
    states = [IterationState(cells.sparkSession, "sweep") for _ in tables]
    errors: list[float] = []
    while len(errors) < MAX_SWEEPS and not has_stalled(errors):
        num_unconverged = 0
        errors.append(0.0)
        for dim, state in enumerate(states):
            observation = Observation()
            next_table = with_sampled(dim).withColumn("log_factor", updated)
            next_table = next_table.observe(
                observation, _total_quota_error().alias("tokens")
            )
            table, count = state.store(next_table, F.abs(step) >= TOLERANCE)
            tables[dim] = table.drop("sampled")
            num_unconverged += count
            errors[-1] += observation.get["tokens"]
        if not num_unconverged:
            break
    return [with_sampled(dim) for dim in range(len(tables))]


def _quota_column(values: DataFrame, budget: float) -> Column:
    """Build the column equivalent of `_allocate_quotas` for a DataFrame of `share` and `supply`."""
    share, supply = col("share"), col("supply")
    scale, prev_count = 0.0, None
    while True:
        is_capped = (supply == 0) | (share * scale > supply)
        count, allocated, weight = values.agg(
            count_if(is_capped),
            F.sum(when(is_capped, supply)),
            F.sum(when(~is_capped, share)),
        ).first()
        if count == prev_count or not weight:
            return when(is_capped, supply).otherwise(share * scale)
        scale = max(scale, (budget - (allocated or 0)) / weight)
        prev_count = count


def _normalize_shares(amounts: np.ndarray) -> np.ndarray:
    return amounts / (amounts.sum() or 1)


def _allocate_quotas(
    shares: np.ndarray, supplies: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget in proportion to `shares`, capping each quota at the available supply."""
    is_capped = supplies == 0
    while True:
        quotas = _normalize_shares(np.where(is_capped, 0, shares)) * (
            budget - supplies[is_capped].sum()
        )
        if (quotas <= supplies).all():
            return np.where(is_capped, supplies, quotas)
        is_capped |= quotas > supplies


def _profile_texts(texts: pa.Array, topics: Topics) -> pa.Array:
    counts, topic_ids = np.zeros((2, len(texts)), np.int64)
    for chunk in iter_chunks(texts):
        words = hash_words(as_bytes(texts[chunk]))
        counts[chunk], topic_ids[chunk] = words.counts, topics.nearest(Terms.of(words))
    columns = [pa.array(counts), pa.array(topic_ids, pa.int32(), mask=topic_ids < 0)]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "topic"])
