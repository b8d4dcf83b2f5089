"""Mixing sources to target weights by pivotal dependent rounding, with built-in functions only.

A source's target gives each of its documents an expected number of copies, say 1.4. The whole part
is certain, and the fraction is a chance of one more copy. Two such fractions duel: words move
from one to the other at random, without bias, until one is 0 or 1 (Deville and Tillé, 1998). The
one left over meets the next, up a reduction tree. No duel changes the total, so a source misses its
target by less than one document, where independent draws would miss it by many.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.llm.columns import (
    integer_divide,
    row_hash,
    unique_column_name,
    text_or_empty,
    join_lookup,
    words_of,
)
from tillmark.llm.numbering import with_row_numbers
from tillmark.operators.joins import join_dimension, with_group_values
from tillmark.workspace import materialize


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Decide how many `copies` of each row the mix takes. `repeat_copies` then makes them.

    The sources share `budget` times the corpus's words by their `weights` (source, weight). No
    target exceeds `max_copies` times its source, and the excess is shared again by weight. A task
    holds about `fan_in` documents of a source at once, however large the source is.

    Also adds the row's `size` in words, its `source_size` and its source's `target`. The result
    does not depend on how the input is partitioned.

    A null source is a source like any other, and one without a weight gets nothing. A null or
    empty text has size 0 and is not taken, and a very long one is taken whole or not at all. Rows
    alike in source, doc_id and text, null or not, all count and share their copies evenly.
    """
    if budget < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "budget must be at least 0, max_copies at least 1 and fan_in at least 2"
        )
    text = text_or_empty()
    unit = F.struct("source", "doc_id", F.xxhash64(text).alias("text_hash"))
    sized = docs.select(
        unit.alias("unit"), F.size(words_of(text)).cast("long").alias("size")
    )
    units = materialize(sized.groupBy("unit", "size").agg(F.count("*").alias("rows")))
    units = units.withColumn("source", F.col("unit.source"))
    targets = _source_targets(units, weights, budget, max_copies)

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    expected = with_group_values(units, targets, ["source"]).withColumn(
        "due", rate * F.col("rows")
    )
    winners = _round_fractions(expected, seed, fan_in).withColumn("extra", F.lit(1))
    total = F.floor("due") + F.coalesce("extra", F.lit(0))
    decided = expected.join(winners, "unit", "left").withColumn("total", total)
    has_repeats = not units.filter(F.col("rows") > 1).isEmpty()
    return _distribute_copies(docs, unit, decided, has_repeats)


def replicate_rows(mixed: DataFrame) -> DataFrame:
    """Each row as often as its `copies` say."""
    copy = unique_column_name(mixed, "copy")
    repeats = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
    return mixed.withColumn(copy, F.explode(repeats)).drop(copy)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Weights that repeat `cycle` over the sources in code point order, with null last."""
    source = F.col("source")
    ranked = with_row_numbers(
        docs.select(source).distinct(), [source.isNull(), source], "rank"
    )
    weight = F.lit([float(value) for value in cycle])[
        (F.col("rank") % len(cycle)).cast("int")
    ]
    return ranked.select(source, weight.alias("weight"))


def _source_targets(
    units: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Raise the words per unit of weight until the sources below their caps take up the rest."""
    sizes = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.count("*").alias("units"),
    )
    summed = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(join_lookup(sizes, summed, source=F.col("source")))
    weight = F.greatest("weight", F.lit(0.0))
    cap = max_copies * F.col("source_size")
    level, capped_before = 0.0, -1
    while True:
        capped = cap <= level * weight
        n_capped, words_left, weight_left = sources.agg(
            F.count_if(capped),
            budget * F.sum("source_size") - F.sum(F.when(capped, cap).otherwise(0)),
            # Decimal sums are the same in any order, which keeps reruns alike.
            F.sum(F.when(~capped, weight.cast("decimal(38,18)"))).cast("double"),
        ).first()
        if n_capped == capped_before or not weight_left:
            return sources.withColumn("target", F.least(cap, level * weight)).drop(
                "weight"
            )
        level = max(level, words_left / weight_left)
        capped_before = n_capped


def _round_fractions(expected: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """The units whose fraction of a copy becomes a whole one."""
    leaves = F.ceil(F.col("units") / fan_in)
    nodes = expected.agg(F.max(leaves)).first()[0] or 1
    undecided = expected.select(
        F.pmod(F.xxhash64("unit", F.lit(seed)), leaves).alias("node"),
        "unit",
        "size",
        (F.col("due") % 1 * F.col("size")).alias("words"),
    ).filter(F.col("words") > 0)
    winners = []
    while True:
        draw = _uniform(seed, len(winners)).alias("draw")
        entrants = F.sort_array(F.collect_list(F.struct("unit", "size", "words", draw)))
        met = undecided.groupBy("unit.source", "node").agg(entrants.alias("entrants"))
        played = materialize(
            met.select("node", F.inline(F.array(_pivotal_sample(F.col("entrants")))))
        )
        winners.append(played.select(F.explode("winners").alias("unit")))
        undecided = played.select(
            integer_divide(F.col("node"), fan_in).alias("node"), "holder.*"
        )
        if nodes == 1:
            last = undecided.filter(
                _uniform(seed, len(winners)) * F.col("size") < F.col("words")
            )
            return reduce(DataFrame.union, winners, last.select("unit"))
        nodes = -(-nodes // fan_in)


def _pivotal_sample(entrants: Column) -> Column:
    """Let a node's entrants duel in turn. Gives the `winners`, and the `holder` of what is left.

    An entrant holds `words` out of its `size`, and wins its copy when it holds them all.
    """

    def duel(state: Column, challenger: Column) -> Column:
        holder = state["holder"]
        pool = holder["words"] + challenger["words"]
        most = F.least(pool, holder["size"])
        least = F.greatest(pool - challenger["size"], F.lit(0))

        def transfer(gainer: Column, loser: Column) -> Column:
            winners = F.array_append(state["winners"], gainer["unit"])
            filled = _sampling_state(
                loser.withField("words", pool - gainer["size"]), winners
            )
            emptied = _sampling_state(gainer.withField("words", pool), state["winners"])
            return F.when(pool >= gainer["size"], filled).otherwise(emptied)

        # These odds leave the expected words of both unchanged.
        holder_gains = challenger["draw"] * (most - least) < holder["words"] - least
        return F.when(holder_gains, transfer(holder, challenger)).otherwise(
            transfer(challenger, holder)
        )

    nobody = F.slice(entrants["unit"], 1, 0)
    return F.aggregate(
        F.slice(entrants, 2, F.size(entrants)),
        _sampling_state(entrants[0], nobody),
        duel,
    )


def _sampling_state(holder: Column, winners: Column) -> Column:
    return F.struct(holder.alias("holder"), winners.alias("winners"))


def _uniform(seed: int, height: int) -> Column:
    """A unit's draw from [0, 1) at one height of the tree. A task that is run again repeats it."""
    return (
        F.shiftrightunsigned(F.xxhash64("unit", F.lit(seed), F.lit(height)), 11)
        / 2.0**53
    )


def _distribute_copies(
    docs: DataFrame, unit: Column, decided: DataFrame, has_repeats: bool
) -> DataFrame:
    """Deal each unit's `total` to its rows in turn, without bringing them to one task."""
    key, facts, turn = (
        unique_column_name(docs, stem) for stem in ("unit", "facts", "turn")
    )
    values = F.struct("size", "source_size", "target", "rows", "total")
    packed = decided.select(F.col("unit").alias(key), values.alias(facts))
    keyed = docs.withColumn(key, unit.cast(packed.schema[key].dataType))
    if has_repeats:
        # A unit's n rows get consecutive numbers, which leave each remainder by n exactly once.
        numbered = with_row_numbers(
            keyed, [F.col(key), row_hash(docs.drop("text"))], turn
        )
        boxed = numbered.select(key, F.struct("*").alias("row"))
        joined = join_dimension(boxed, packed, key, "inner").select("row.*", facts)
    else:
        joined = keyed.withColumn(turn, F.lit(0)).join(packed, key)
    fact = F.col(facts)
    copies = F.floor((fact["total"] + F.col(turn) % fact["rows"]) / fact["rows"])
    results = {name: fact[name] for name in ("size", "source_size", "target")}
    return joined.withColumns({**results, "copies": copies}).drop(key, facts, turn)
