"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how often the mix repeats it.  Among all rates
between 0 and ``max_repeats`` that give each source its target number of words,
entropy balancing takes those nearest to one copy each in relative entropy.  The
solution is an exponential tilt in the document's size,

    rate = max_repeats / (1 + (max_repeats - 1) * exp(-tilt * size)),

with one multiplier (``tilt``) per source, which Newton's method finds on the
convex dual.  Rates depend on source and size only, so each iteration reads a
table of counts per source and size instead of the documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airweave.llm.tables import n_words, stored

MAX_REPEATS = 3
CYCLE = (1, 2, 3)
TOLERANCE = 1e-7
MAX_ITERATIONS = 60
ROWS_PER_PART = 1_000_000


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    max_repeats: int = MAX_REPEATS,
    cycle: tuple[int, ...] = CYCLE,
) -> DataFrame:
    """One row per input row: key, ``row_hash``, ``size``, ``source_size``, ``target``, ``copies``.

    Sources ordered by code point, null last, weigh ``cycle`` in turn.  Their
    targets share the corpus's words by weight; none exceeds ``max_repeats``
    times its source's words, and what is cut goes to the others by weight.  A
    null text or one without words has size 0 and one copy.  Copies are whole
    numbers that meet each target to within about the source's smallest document.
    They depend on the rows alone, so reruns agree.  An empty table gives no rows.
    """
    sized = stored(
        docs.select(
            F.col(key).alias("key"),
            F.col(source).alias("source"),
            n_words(text).alias("size"),
            F.xxhash64(key, text).alias("row_hash"),
        ),
        "mix-sizes",
    )
    parts = 1 + sized.count() // ROWS_PER_PART
    sized = sized.withColumn("part", F.pmod("row_hash", F.lit(parts)))
    targets = stored(source_targets(sized, max_repeats, cycle), "mix-targets")
    by_source = F.col("source").eqNullSafe(F.col("name"))
    counts = sized.groupBy("source", "size", "part").agg(F.count("*").alias("n"))
    cells = stored(counts.join(targets, by_source).select("source_no", "size", "part", "n"), "mix-cells")
    sizes = stored(cells.groupBy("source_no", "size").agg(F.sum("n").alias("n")), "mix-counts")
    tilts = _solve(sizes, targets, max_repeats)
    copies = sizes.join(tilts, "source_no").groupBy("source_no").applyInPandas(
        lambda own: _round(own, max_repeats), "source_no long, size long, documents long, copies long"
    )
    copies = _dealt(cells, copies)
    cell = ["source_no", "size", "part"]
    nth = F.row_number().over(Window.partitionBy(*cell).orderBy("row_hash", "key"))
    return (
        sized.join(targets, by_source)
        .select("key", "row_hash", "size", "part", "source_no", "source_size", "target")
        .join(copies.withColumnRenamed("copies", "cell_copies"), cell)
        .withColumn("copies", F.expr("cell_copies div n") + (nth <= F.col("cell_copies") % F.col("n")).cast("long"))
        .select(F.col("key").alias(key), "row_hash", "size", "source_size", "target", "copies")
    )


def source_targets(sized: DataFrame, max_repeats: int, cycle: tuple[int, ...]) -> DataFrame:
    """``name, source_no, source_size, target``: one row per source.

    Sources are filled together in proportion to their weights; those that reach
    their cap first stop there.  In order of cap over weight, the first source
    that does not reach its cap tells the common level.
    """
    weight = F.element_at(F.array(*map(F.lit, cycle)), (F.pmod(F.col("source_no") - 1, F.lit(len(cycle))) + 1).cast("int"))
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("cap") / F.col("weight"), "source_no")
    all_rows = Window.partitionBy(F.lit(0))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(rest)
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())).cast("long"))
        .withColumn("weight", weight)
        .withColumn("cap", max_repeats * F.col("source_size"))
        .withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "source_no", "level"))).over(all_rows)["level"])
        .withColumn("target", F.least(F.col("cap").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap").cast("double"))))
        .select(F.col("source").alias("name"), "source_no", "source_size", "target")
    )


def _rate(tilt: Column, size: Column, max_repeats: int) -> Column:
    return max_repeats / (1 + (max_repeats - 1) * F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), -tilt * size))))


def _solve(cells: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """``source_no, target, tilt``: Newton steps on all sources at once.

    A source's words grow with its tilt, so every step also narrows an interval
    around the solution; a Newton step that leaves it is replaced by its middle.
    Sources at their cap need no tilt: all their documents repeat to the limit.
    """
    mean = F.sum(F.col("n") * F.col("size")) / F.sum("n")
    cells = cells.join(cells.groupBy("source_no").agg(F.greatest(mean, F.lit(1.0)).alias("mean")), "source_no")
    state = targets.select(
        "source_no", "target", F.lit(0.0).alias("tilt"), F.lit(None).cast("double").alias("low"),
        F.lit(None).cast("double").alias("high"),
        ((F.col("source_size") == 0) | (F.col("target") >= max_repeats * F.col("source_size") * (1 - 1e-12))).alias("done"),
    )
    state = stored(state.join(cells.select("source_no", "mean").distinct(), "source_no"), "mix-tilts")
    size = F.col("size") / F.col("mean")
    for _ in range(MAX_ITERATIONS):
        if state.filter("not done").isEmpty():
            break
        rate = _rate(F.col("tilt"), size, max_repeats)
        words = F.col("n") * F.col("size") * rate
        slopes = cells.drop("mean").join(state.filter("not done"), "source_no").groupBy("source_no").agg(
            F.sum(words).alias("words"), F.sum(words * size * (1 - rate / max_repeats)).alias("slope")
        )
        gap = F.col("target") - F.col("words")
        low = F.when(gap > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("high"))
        reach = 2 * F.abs(F.col("tilt")) + 1
        newton = F.col("tilt") + F.greatest(-reach, F.least(reach, F.coalesce(F.try_divide(gap, F.col("slope")), gap)))
        inside = F.coalesce(newton > F.col("low"), F.lit(True)) & F.coalesce(newton < F.col("high"), F.lit(True))
        state = stored(
            state.join(slopes, "source_no", "left")
            .withColumn("near", F.coalesce(F.abs(gap) <= TOLERANCE * F.col("target"), F.lit(True)))
            .withColumn("low", low).withColumn("high", high)
            .withColumn("tilt", F.when(F.col("near"), F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2))
            .select("source_no", "target", "tilt", "low", "high", (F.col("done") | F.col("near")).alias("done"), "mean"),
            "mix-tilts",
        )
    return state.select("source_no", "target", "tilt", "mean")


def _dealt(cells: DataFrame, copies: DataFrame) -> DataFrame:
    """The copies of each source and size dealt to its parts in proportion to their documents."""
    upto = F.sum("n").over(Window.partitionBy("source_no", "size").orderBy("part"))
    # Products of two counts can exceed a long.
    share = lambda first: f"cast(copies as decimal(19)) * cast({first} as decimal(19)) div documents"
    dealt = cells.withColumn("upto", upto).join(copies, ["source_no", "size"])
    return dealt.select("source_no", "size", "part", "n", F.expr(f"{share('upto')} - {share('upto - n')}").alias("copies"))


def _round(own: pd.DataFrame, max_repeats: int) -> pd.DataFrame:
    """Whole copies for one source's counts per size, largest documents first.

    Each size takes the copies that bring the running total nearest to the
    rates' running total, so what one size misses the next ones make up for.
    """
    own = own.sort_values("size", ascending=False, ignore_index=True)
    size, n, target = own["size"].to_numpy(float), own["n"].to_numpy(), float(own["target"].iloc[0])
    capped = target >= max_repeats * (size * n).sum() * (1 - 1e-12)
    tilt = own["tilt"].to_numpy() * size / own["mean"].to_numpy()
    rate = np.full(len(own), float(max_repeats)) if capped else max_repeats / (1 + (max_repeats - 1) * np.exp(np.clip(-tilt, -700, 700)))
    rate[size == 0] = 1
    wanted = np.cumsum(rate * size * n)
    copies, taken = np.zeros(len(own), np.int64), 0.0
    for i, (s, most) in enumerate(zip(size, n * max_repeats, strict=True)):
        copies[i] = n[i] if s == 0 else min(most, max(0, round((wanted[i] - taken) / s)))
        taken += copies[i] * s
    return own[["source_no", "size"]].assign(documents=n, copies=copies)


def apply_mix(docs: DataFrame, mix: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with each row repeated as often as ``mix`` says.

    Rows equal in key and text take the highest of their numbers of copies.
    """
    copies = mix.groupBy("row_hash").agg(F.max("copies").alias("copies")).filter("copies > 0")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(key, text).alias("row_hash"))
    times = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return rows.join(copies, "row_hash").select("row", times.alias("copy")).select("row.*")
