"""Mix sources to target weights by repeating or thinning their documents.

Every source gets a share of the mix by its weight, but at most ``most`` times
its own size; what a capped source leaves goes to the others by weight.  A
source's rate is its target over its size.  Each document is taken
``floor(rate)`` times, and once more when a draw seeded by its id and text
falls below the rate's fraction, so reruns agree and no row needs to know
another.

NULL texts have size 0.  NULL is a source like any other and sorts last.  A
source without words has the target 0 and is left out.  Rows that share id and
text share their draw.  An empty table gives an empty mix.  Extra columns stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.scratch import saved

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets of ``sizes(source, source_size)``, one row for each source.

    ``weights`` repeat over the sources in code-point order.  A source is
    capped when its cap over its weight is below the level that the remaining
    words and weights give; ordered by that quotient the capped ones come
    first, and the final level is the highest that any prefix gives.  Both
    windows run over one row per source.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    spent = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    used = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    words = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (words - spent) / (F.sum("weight").over(everything) - used)
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
        .withColumn(
            "rate",
            F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(
                F.lit(0.0)
            ),
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` as the struct column ``doc``, with ``size``, ``source_size``, ``target`` and ``copies``.

    The table of sources is written first, so Spark broadcasts it only while
    it is small.
    """
    sized = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    sized = sized.withColumn("size", word_count(F.col(f"doc.`{text_col}`")))
    sources = sized.groupBy(F.col(f"doc.`{source_col}`").alias("source")).agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sources, weights, share, most), "mix-targets")
    draw = F.xxhash64(F.lit(seed), F.col(f"doc.`{id_col}`"), F.col(f"doc.`{text_col}`"))
    chance = F.shiftrightunsigned(draw, 11) / F.lit(float(1 << 53))
    whole = F.floor("rate")
    return (
        sized.join(targets, F.col(f"doc.`{source_col}`").eqNullSafe(F.col("source")))
        .withColumn("copies", (whole + (chance < F.col("rate") - whole).cast("int")).cast("int"))
        .select("doc", "size", "source_size", "target", "copies")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as :func:`plan_mix` takes it."""
    taken = plan_mix(docs, **options).filter("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
