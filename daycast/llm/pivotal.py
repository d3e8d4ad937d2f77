"""Pivotal dependent rounding (Deville and Tillé, 1998) as a tree reduction using built-in Spark functions.

Each unit has a target inclusion probability of ``mass / size``. A pivotal step randomly transfers mass between two
undecided units until one is selected (mass equals size) or rejected (mass is zero). This preserves their total mass
and each unit's expected mass. Every tree node reduces a bounded number of units and passes the remaining undecided
unit to its parent.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycast.storage import Materializer

FAN_IN = 256


def sample_units(
    units: DataFrame, materialize: Materializer, seed: int = 0, fan_in: int = FAN_IN
) -> DataFrame:
    """Return the ``unit`` of each sampled row. Per ``group``, sampled sizes sum to the total mass within half a unit.

    ``units`` must have ``group``, ``group_units`` (an upper bound on the group's row count), a unique string ``unit``,
    ``size`` and ``mass`` (between 0 and ``size``). The undecided unit at the root is rounded to the nearer bound.
    Random draws are hashes of the unit and ``seed``, so the result is independent of order, partitioning and retries.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    n_leaves = F.ceil(F.col("group_units") / fan_in)
    n_nodes = units.agg(F.max(n_leaves)).first()[0] or 1
    undecided = units.select(
        "group",
        F.pmod(F.xxhash64("unit"), n_leaves).alias("node"),
        "unit",
        "size",
        "mass",
    )

    selected, level = units.select("unit").limit(0), 0
    while n_nodes:
        reduced = materialize(_reduce_tree_level(undecided, seed, level))
        selected = selected.union(reduced.select(F.explode("chosen")))
        undecided = reduced.select(
            "group", F.expr(f"node div {fan_in}").alias("node"), "pivot.*"
        )
        n_nodes = 0 if n_nodes == 1 else math.ceil(n_nodes / fan_in)
        level = level + 1
    return selected.union(
        undecided.filter(2 * F.col("mass") >= F.col("size")).select("unit")
    )


def sample_units_in_two_tiers(
    units: DataFrame,
    is_large: Column,
    materialize: Materializer,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Run ``sample_units`` in two passes, for skewed sizes where a large unit would likely be undecided at the root.

    Large units are sampled first. Their rounding residual is redistributed over the small units as far as their bounds
    allow: in proportion to spare capacity when adding mass, and to current mass when removing it.
    """
    large = materialize(units.filter(is_large))
    small = units.filter(~is_large)
    large_sample = sample_units(large, materialize, seed, fan_in)
    flagged = large.join(large_sample.withColumn("full", F.lit(1)), "unit", "left")
    residuals = flagged.select(
        "group", (F.col("mass") - F.zeroifnull("full") * F.col("size")).alias("owed")
    )
    capacity = F.col("size") - F.col("mass")
    combined = residuals.unionByName(
        small.select("group", "mass", capacity.alias("room")), allowMissingColumns=True
    )
    ratio = F.try_divide(
        F.sum("owed"), F.when(F.sum("owed") > 0, F.sum("room")).otherwise(F.sum("mass"))
    )
    ratios = combined.groupBy("group").agg(
        F.greatest(F.least(F.zeroifnull(ratio), F.lit(1)), F.lit(-1)).alias("share")
    )

    mass_delta = F.col("share") * F.when(F.col("share") > 0, capacity).otherwise(
        F.col("mass")
    )
    adjusted_small = small.join(materialize(ratios), "group").withColumn(
        "mass", F.col("mass") + mass_delta
    )
    return large_sample.union(sample_units(adjusted_small, materialize, seed, fan_in))


def _reduce_tree_level(units: DataFrame, seed: int, level: int) -> DataFrame:
    """Reduce each node's units in descending size order, so that the undecided unit tends to be small."""
    draw = F.shiftrightunsigned(
        F.xxhash64("unit", F.lit(seed), F.lit(level)), 11
    ) / float(1 << 53)
    candidate = F.struct("size", "unit", "mass", draw.alias("draw"))
    nodes = units.groupBy("group", "node").agg(
        F.sort_array(F.collect_list(candidate), asc=False).alias("entrants")
    )
    first = F.col("entrants")[0]
    rest = F.slice("entrants", 2, F.array_size("entrants"))
    state = F.aggregate(
        rest,
        _state(first, first["mass"], F.array().cast("array<string>")),
        _pivotal_step,
    )
    return nodes.select("group", "node", F.inline(F.array(state)))


def _state(pivot: Column, mass: Column, selected: Column) -> Column:
    undecided = F.struct(
        pivot["unit"].alias("unit"), pivot["size"].alias("size"), mass.alias("mass")
    )
    return F.struct(undecided.alias("pivot"), selected.alias("chosen"))


def _pivotal_step(state: Column, challenger: Column) -> Column:
    pivot, selected = state["pivot"], state["chosen"]
    mass = pivot["mass"] + challenger["mass"]

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        """Move mass to ``recipient`` until it reaches its size or ``donor`` has none left."""
        saturated_state = _state(
            donor,
            mass - recipient["size"],
            F.concat(selected, F.array(recipient["unit"])),
        )
        return F.when(mass >= recipient["size"], saturated_state).otherwise(
            _state(recipient, mass, selected)
        )

    max_mass = F.least(mass, pivot["size"])
    min_mass = F.greatest(mass - challenger["size"], F.lit(0.0))
    pivot_is_recipient = (
        challenger["draw"] * (max_mass - min_mass) < pivot["mass"] - min_mass
    )
    return F.when(pivot_is_recipient, transfer_mass(pivot, challenger)).otherwise(
        transfer_mass(challenger, pivot)
    )
