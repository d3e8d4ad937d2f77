"""Resample sources to target mixture weights using only built-in Spark functions.

Each source gets a target word count, which determines the sampling rate of its documents. The integer part of the
rate gives the guaranteed copies. The fractional part is resolved by pivotal rounding, which keeps every source within
half a document of its target, whereas independent sampling would miss it by a random amount.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from daycast.llm.corpus import DOC_ID, TEXT, WORD_PATTERN, sanitize_text
from daycast.llm.pivotal import FAN_IN, sample_units_in_two_tiers
from daycast.operators.joins import join_null_safe
from daycast.operators.ordering import with_running_sums_and_lags, with_row_number
from daycast.operators.rows import constant_table
from daycast.session import shuffle_partitions
from daycast.storage import scratch_tables, stored

SOURCE = "source"
WEIGHT_CYCLE = (5, 2, 1)
MAX_REPEATS = 3

# A document is large if it exceeds both this fraction of its source's words and twice the source's mean document size.
_LARGE_UNIT_FRACTION = 0.01
_COPIES_PER_CHUNK = 1024

# Either a mapping from source name to weight, where unlisted sources default to 0, or a sequence of weights
# cycled over the sources in code point order, with the null source last.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights = WEIGHT_CYCLE,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The word budget is ``share`` of the total word count. Each source is capped at ``max_repeats`` times its size, and
    the excess is redistributed to the others by weight. The result has ``doc_id``, ``source``, ``size`` (in words),
    ``source_size``, ``target``, ``copies`` and ``taken`` (words sampled). Rows with the same id, source and text are
    deduplicated into one sampling ``unit``, with their count in ``rows``. A null source is treated as its own source.
    Null texts and texts without words are never sampled. Ids may be null, other columns are ignored, and the result
    is deterministic.
    """
    word_count = F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = docs.select(
        _unit_key().alias("unit"), DOC_ID, SOURCE, word_count.alias("size")
    )
    with scratch_tables(docs.sparkSession) as store:
        units = store(
            doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
        )
        sources = units.groupBy(SOURCE).agg(
            F.sum(F.col("size") * F.col("rows")).alias("source_size"),
            F.count("*").alias("group_units"),
        )
        targets = store(
            _with_targets(store(_with_weights(sources, weights)), share, max_repeats)
        )

        sampling_rate = F.least(
            F.try_divide("target", "source_size"), F.lit(float(max_repeats))
        )
        expected_copies = F.when(
            F.col("size") > 0, sampling_rate * F.col("rows")
        ).otherwise(0.0)
        sampling_cols = {
            "certain": F.floor(expected_copies),
            "mass": (expected_copies - F.floor(expected_copies)) * F.col("size"),
        }
        weighted_units = join_null_safe(units, targets, [SOURCE]).withColumns(
            sampling_cols
        )
        is_large = F.col("size") > F.col("source_size") * F.greatest(
            F.lit(_LARGE_UNIT_FRACTION), 2 / F.col("group_units")
        )
        sampled_units = sample_units_in_two_tiers(
            weighted_units.filter("mass > 0"), is_large, store, seed, fan_in
        )

        copies = F.col("certain") + F.zeroifnull("extra")
        flagged_units = weighted_units.join(
            sampled_units.withColumn("extra", F.lit(1)), "unit", "left"
        )
        plan = flagged_units.withColumns(
            {"copies": copies, "taken": copies * F.col("size")}
        )
        return stored(
            plan.select(
                DOC_ID,
                "size",
                "source_size",
                "target",
                "taken",
                "copies",
                SOURCE,
                "rows",
                "unit",
            )
        )


def expand_plan_to_rows(plan: DataFrame) -> DataFrame:
    """Expand a plan to one row per input row, splitting copies evenly among duplicates. Drops ``unit`` and ``rows``."""
    extra_copy = (F.col("number") < F.col("copies") % F.col("rows")).cast("bigint")
    copies = F.expr("copies div rows") + extra_copy
    expanded = _replicate_rows(plan, "rows", _get_max_counts(plan).rows)
    return expanded.withColumns(
        {"copies": copies, "taken": copies * F.col("size")}
    ).drop("unit", "rows", "number")


def apply_mix(
    docs: DataFrame, plan: DataFrame, copy_column: str | None = None
) -> DataFrame:
    """Replicate the rows of ``docs``, unchanged, according to the copy counts in ``plan``.

    Each unit is represented by a single row. Replication of rows with high copy counts is spread across tasks.
    If set, ``copy_column`` holds the zero-based copy index within each unit, replacing any column of that name.
    """
    max_counts = _get_max_counts(plan)
    keyed_rows = docs.select(_unit_key().alias("unit"), F.struct("*").alias("row"))
    if max_counts.rows > 1:
        keyed_rows = keyed_rows.groupBy("unit").agg(
            F.min_by("row", F.to_json("row")).alias("row")
        )
    sampled_rows = keyed_rows.join(
        plan.filter("copies > 0").select("unit", "copies"), "unit"
    )
    row = (
        F.col("row").withField(copy_column, F.col("number"))
        if copy_column
        else F.col("row")
    )
    return (
        _replicate_rows(sampled_rows, "copies", max_counts.copies)
        .select(row.alias("row"))
        .select("row.*")
    )


def _get_max_counts(plan: DataFrame) -> Row:
    return plan.agg(
        *(F.zeroifnull(F.max(name)).alias(name) for name in ("rows", "copies"))
    ).first()


def _replicate_rows(units: DataFrame, count_column: str, max_count: int) -> DataFrame:
    """Replicate each row by its ``count_column`` value (1 to ``max_count``), adding a zero-based index as ``number``.

    Large counts are split into chunks and repartitioned across all tasks. Other rows are not shuffled.
    """
    count = F.col(count_column)
    chunk_size = _COPIES_PER_CHUNK
    chunks = units.filter(count <= chunk_size).withColumn("portion", F.lit(0))
    if max_count > chunk_size:
        n_partitions = shuffle_partitions(units.sparkSession)
        chunk_index = F.explode(F.sequence(F.lit(0), F.ceil(count / chunk_size) - 1))
        partition_id = F.pmod(
            F.hash("unit") + F.col("portion"), F.lit(n_partitions)
        ).cast("int")
        skewed_chunks = units.filter(count > chunk_size).withColumn(
            "portion", chunk_index
        )
        chunks = chunks.unionByName(
            skewed_chunks.repartitionById(n_partitions, partition_id)
        )
    chunk_start = F.col("portion") * chunk_size
    copy_index = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + chunk_size, count) - 1)
    )
    return chunks.withColumn("number", copy_index).drop("portion")


def _unit_key() -> Column:
    return F.md5(F.to_json(F.struct(DOC_ID, SOURCE, F.xxhash64(TEXT).alias(TEXT))))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's row number, as ``group``, and its ``weight``."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("There must be weights, and none may be negative.")
    numbered_sources = with_row_number(sources, "group", [F.asc_nulls_last(SOURCE)])
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weight_lookup = constant_table(
            sources.sparkSession, weight_rows, f"{SOURCE} string, weight double"
        )
        return join_null_safe(numbered_sources, weight_lookup, [SOURCE], "left").fillna(
            {"weight": 0.0}
        )
    weight_cycle = F.array(*(F.lit(float(weight)) for weight in values))
    return numbered_sources.withColumn(
        "weight", weight_cycle[((F.col("group") - 1) % len(values)).cast("int")]
    )


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` by water-filling: each source's weight times a common scale factor, capped at its limit.

    Sources saturate in ascending order of limit / weight. Assuming that all earlier sources are saturated gives a
    candidate scale factor for the rest. A wrong assumption overestimates some source's contribution, so the true
    factor is the largest candidate and the excess does not need to be redistributed iteratively.
    """
    sources = sources.withColumn("limit", F.col("source_size") * max_repeats)
    budget = share * sources.agg(F.zeroifnull(F.sum("source_size"))).first()[0]
    sort_keys = [F.col("limit") / F.col("weight"), "group"]
    running_totals = with_running_sums_and_lags(
        sources.filter("weight > 0"), sort_keys, sums=["limit", "weight"]
    )
    remaining_budget = budget - (F.col("running_limit") - F.col("limit"))
    remaining_weight = F.col("total_weight") - F.col("running_weight") + F.col("weight")
    scale_factor = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn(
        "target", F.least(F.col("limit").cast("double"), F.col("weight") * scale_factor)
    )
