"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a share of the whole corpus by its weight. A source may be
repeated up to ``MOST_REPEATS`` times; what it cannot fill is shared among
the others by weight. A source is taken whole as often as its target allows;
the rest of the target is a sample in which good documents come first: each
document has an exponential key divided by its quality (Efraimidis and
Spirakis), and the smallest keys are taken until their sizes fill the target.

Where a source's sample ends is found without sorting the source: sizes are
summed in slices of the key, and only the slice in which the target is
reached is sorted. Decisions need one row per source, so a source that holds
most of the corpus costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatgrid.llm.tables import stored, unused

MOST_REPEATS = 3
SLICES = 4096
#: With at most so many sources, their decisions are sent to every task instead of shuffling the documents.
SENT_SOURCES = 100_000

_SPACE = r"[\x20\x09-\x0D]+"


def with_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``size`` and ``sample_key`` that mixing needs; existing ones are replaced.

    ``size`` counts the words of a text, runs of characters other than white
    space (null: 0). The quality behind ``sample_key`` is the share of
    different words, so that texts that repeat themselves come late. Rows
    with the same id and text have the same key.
    """
    words = F.filter(F.split(F.coalesce(text_col, F.lit("")), _SPACE), lambda w: w != "")
    size = F.size(words)
    quality = F.when(size > 0, F.size(F.array_distinct(words)) / size).otherwise(F.lit(1.0))
    return docs.withColumns({"size": size.cast("long"), "sample_key": sample_key(quality, id_col, text_col)})


def sample_key(quality: Column, *columns: str) -> Column:
    """Exponential key of a row, smaller for higher ``quality`` (from 0 to 1); the columns decide the draw."""
    draw = (F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) + 0.5) / (1 << 52)
    return -F.ln(draw) / F.greatest(quality, F.lit(0.001))


def alternating_weights(sized: DataFrame, weights: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """One row (source, weight) per source in code point order, null last; the weights repeat."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (sized.select(F.col(source_col).alias("source")).distinct().select(
        "source", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1).alias("weight")))


def source_targets(sized: DataFrame, weights: DataFrame, source_col: str = "source",
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """One row (source, source_size, target) per source: its part of all sizes by weight, at most ``most_repeats`` times its own.

    Sources are filled like vessels to a common level: in order of the level
    that fills them, each is full or ends the search. This orders one row per
    source in one task.
    """
    sizes = sized.groupBy(F.col(source_col).alias("source")).agg(F.sum("size").alias("source_size"))
    full = (sizes.join(weights.withColumnRenamed("source", "weighted"), F.col("source").eqNullSafe(F.col("weighted")))
            .withColumn("most", F.col("source_size") * float(most_repeats))
            .withColumn("full_at", F.col("most") / F.col("weight")))
    everything = Window.partitionBy()
    fuller = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(fuller), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    levels = full.withColumn("level", left / open_weight)
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return levels.withColumn("common", level).select(
        "source", "source_size",
        F.when(F.col("common") * F.col("weight") < F.col("most"), F.col("common") * F.col("weight"))
        .otherwise(F.col("most")).alias("target"))


def _slice(key: Column) -> Column:
    return F.least(F.floor((1 - F.exp(-key)) * SLICES), F.lit(SLICES - 1))


def source_cuts(sized: DataFrame, targets: DataFrame, source_col: str = "source") -> DataFrame:
    """Where each source's sample ends: targets with repeats, last_key and closing_key.

    ``repeats`` times the whole source is taken, then every document whose
    key is at most ``last_key``, then the one other document (``closing_key``)
    that brings the source nearest to its target, if any does. Of ``alike``
    rows that repeat this document, the source takes ``closing``. Reads
    ``sized`` three times: give it a narrow, stored table.
    """
    keys = sized.select(F.col(source_col).alias("source"), "size", F.col("sample_key").alias("key"),
                        _slice(F.col("sample_key")).alias("slice"))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    wanted = (targets.withColumn("repeats", repeats)
              .withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size"))
              .withColumnRenamed("source", "wanted"))
    same = F.col("source").eqNullSafe(F.col("wanted"))

    running = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice"))
    slices = (keys.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
              .withColumn("upto", running).withColumn("before", F.col("upto") - F.col("slice_size")))
    last = (slices.join(wanted, same).where("upto > rest and before <= rest")
            .select("wanted", "rest", F.col("slice").alias("last_slice"), "before"))
    # Ties share one running sum, so rows with one key are taken together or not at all.
    taken = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    ends = (keys.join(last, same & (F.col("slice") == F.col("last_slice"))).withColumn("taken", taken)
            .where("taken <= rest").groupBy("source").agg(F.max("key").alias("last_key"), F.max("taken").alias("taken")))
    cuts = (last.join(ends, same, "left").select(
        "wanted", "last_slice", F.coalesce("last_key", F.lit(-1.0)).alias("last_key"),
        (F.col("rest") - F.coalesce("taken", "before")).alias("missing")))
    others = keys.join(cuts, same).where(~_sampled("slice", "key")).where("size > 0").groupBy("source", "key").agg(
        F.count("*").alias("alike"), F.max("size").alias("size"), F.max("missing").alias("missing"))
    closing = F.least("alike", F.round(F.col("missing") / F.col("size"))).cast("long")
    gap = F.abs(F.col("missing") - F.col("closing") * F.col("size"))
    closing = (others.withColumn("closing", closing).where(gap < F.col("missing")).groupBy("source")
               .agg(F.min(F.struct(gap.alias("gap"), F.col("key").alias("closing_key"), "closing", "alike")).alias("last"))
               .select("source", "last.closing_key", "last.closing", "last.alike"))
    return (wanted.join(cuts.withColumnRenamed("wanted", "cut"), F.col("wanted").eqNullSafe(F.col("cut")), "left")
            .join(closing, same, "left")
            .select(F.col("wanted").alias("mixed_source"), "source_size", "target", "repeats", "rest", "last_slice",
                    "last_key", "closing_key", "closing", "alike"))


def _sampled(slice_col: str, key_col: str, cut: str = "") -> Column:
    return (F.col(slice_col) < F.col(f"{cut}last_slice")) | (
        (F.col(slice_col) == F.col(f"{cut}last_slice")) & (F.col(key_col) <= F.col(f"{cut}last_key")))


def with_copies(sized: DataFrame, cuts: DataFrame, source_col: str = "source") -> DataFrame:
    """``sized`` with source_size, target and ``copies``: how often the mix takes each document."""
    cuts = stored(cuts, "mixing")
    some_repeat = not cuts.where("closing < alike").isEmpty()
    few = cuts.count() <= SENT_SOURCES
    cut, source, part, place = (unused(sized, name) for name in ("cut", "mixed_source", "slice", "place"))
    cuts = cuts.select(F.col("mixed_source").alias(source), F.struct(*cuts.columns[1:]).alias(cut))
    kept = [c for c in sized.columns if c not in ("source_size", "target", "copies")]
    rows = (sized.select(*kept, _slice(F.col("sample_key")).alias(part))
            .join(F.broadcast(cuts) if few else cuts, F.col(source_col).eqNullSafe(F.col(source))))
    closes = F.coalesce(F.col("sample_key") == F.col(f"{cut}.closing_key"), F.lit(False))
    taken = closes
    if some_repeat:  # only rows that repeat a closing document are numbered
        alike = closes & (F.col(f"{cut}.closing") < F.col(f"{cut}.alike"))
        numbered = F.row_number().over(Window.partitionBy(source, "sample_key").orderBy(F.lit(0)))
        rows = rows.where(~alike).withColumn(place, F.lit(0)).unionByName(rows.where(alike).withColumn(place, numbered))
        taken = closes & (F.col(place) <= F.col(f"{cut}.closing"))
    chosen = (F.col(f"{cut}.rest") > 0) & (_sampled(part, "sample_key", f"{cut}.") | taken)
    return rows.select(*kept, f"{cut}.source_size", f"{cut}.target",
                       (F.col(f"{cut}.repeats") + F.coalesce(chosen, F.lit(False)).cast("long")).alias("copies"))


def mix(sized: DataFrame, weights: DataFrame, narrow: DataFrame | None = None, source_col: str = "source",
        most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sized`` (see ``with_sizes``) with source_size, target and copies per row; no row is dropped.

    ``weights`` has one row (source, weight) per source; a source without one
    does not take part. ``narrow`` may hold the stored source, size and
    sample_key columns of the same rows, so that texts are not read again.
    Rows that repeat a document count one by one. Other columns stay,
    whatever their names, but for the three that are added.
    A null source is a source of its own. A source without words has target
    0 and no copies, and an empty table gives an empty one.
    """
    narrow = sized if narrow is None else narrow
    targets = source_targets(narrow, weights, source_col, most_repeats)
    return with_copies(sized, source_cuts(narrow, targets, source_col), source_col)
