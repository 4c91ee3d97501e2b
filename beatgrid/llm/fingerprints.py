"""Document fingerprints whose difference can be recovered.

A text is the set of its paragraphs' digests; long paragraphs are hashed in
stretches, so that a change in one leaves the stretches before it alone. The
fingerprint is an invertible Bloom lookup sketch: three tables of cells, each
digest in one cell of each table, a cell holding the number of its digests,
their exclusive or, and that of a check value. Two sketches of one size
subtract cell by cell, which leaves the digests that only one text has.
Cells with a single digest give it away; taking it out of the other tables
opens further cells (peeling). If cells stay closed, the sketch was too small
and the pair is tried again with a larger one.

Peeling runs for all pairs at once, as aggregates over (pair, cell) rows that
share one shuffle of the digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatgrid.llm.tables import stored

STRETCH = 200
TABLES = 3
#: Cells per table of a published fingerprint, a power of two.
PUBLISHED_CELLS = 4
SWEEPS = 2

_CHECK = 7919  # any constant that sets the check hash apart from the cell hashes


def paragraph_digests(text: Column) -> Column:
    """Different 64-bit digests of a text's paragraphs; none for an empty or null text."""
    def stretches(paragraph: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.length(paragraph) - 1) / STRETCH).cast("int"))
        return F.transform(starts, lambda i: F.xxhash64(F.substring(paragraph, i * STRETCH + 1, F.lit(STRETCH))))

    paragraphs = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: p != "")
    return F.array_distinct(F.flatten(F.transform(paragraphs, stretches)))


def _cell(digest: Column, table: int, cells: Column) -> Column:
    """Number of the cell for a digest in a table; tables follow each other."""
    return F.pmod(F.xxhash64(digest, F.lit(table)), cells) + cells * table


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(_CHECK))


def fingerprint(digests: Column) -> Column:
    """Small sketch of a set of digests as text: count, digests and checks of each cell in hexadecimal.

    Cells are picked by bits of the digests, so a fingerprint costs no further hashing of them.
    """
    nothing = F.struct(F.lit(0).cast("long").alias("d"), F.lit(0).cast("long").alias("c"))

    def cell(table: int, number: int) -> Column:
        own = F.filter(digests, lambda d: F.shiftright(d, 8 * table).bitwiseAND(PUBLISHED_CELLS - 1) == number)
        total = F.aggregate(own, nothing, lambda a, d: F.struct(
            a["d"].bitwiseXOR(d).alias("d"), a["c"].bitwiseXOR(_check(d)).alias("c")))
        return F.concat_ws(".", F.hex(F.size(own)), F.hex(total["d"]), F.hex(total["c"]))

    return F.concat_ws("-", *[cell(t, n) for t in range(TABLES) for n in range(PUBLISHED_CELLS)])


# Peeling ----------------------------------------------------------------------

def _summed(cells: DataFrame) -> DataFrame:
    return (cells.groupBy("pair", "side", "cells", "cell")
            .agg(F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check"))
            .where("n <> 0 or digest <> 0 or check <> 0"))


def _opened(cells: DataFrame, table: int) -> DataFrame:
    """``cells`` after the single digests of one table moved to cell -1, which counts them."""
    single = ((F.abs("n") == 1) & (F.col("check") == _check(F.col("digest")))
              & (F.col("cell") >= F.col("cells") * table) & (F.col("cell") < F.col("cells") * (table + 1)))
    row = lambda cell, n, digest, check: F.struct(
        cell.cast("long").alias("cell"), n.cast("long").alias("n"), digest.alias("digest"), check.alias("check"))
    found = [row(F.lit(-1), F.lit(1), F.lit(0).cast("long"), F.lit(0).cast("long"))]
    found += [row(_cell(F.col("digest"), t, F.col("cells")), -F.col("n"), F.col("digest"), F.col("check"))
              for t in range(TABLES) if t != table]
    same = row(F.col("cell"), F.col("n"), F.col("digest"), F.col("check"))
    rows = F.when(single, F.array(*found)).otherwise(F.array(same))
    return _summed(cells.select("pair", "side", "cells", F.explode(rows).alias("r")).select(
        "pair", "side", "cells", "r.*"))


def differences(pairs: DataFrame) -> DataFrame:
    """Number of digests that only one set of a pair has: rows (pair, side, differing).

    ``pairs`` has a key (pair, side) and two arrays of digests, ``left`` and
    ``right``. Pairs whose sets are equal give no row.
    """
    found = None
    # Each pair stays in one partition, so the aggregates below need no further shuffle.
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.repartition(parts, "pair").withColumn("cells", F.floor((F.size("left") + F.size("right")) / 2).cast("long") + 4)
    while True:
        both = F.posexplode(F.concat("left", "right")).alias("place", "digest")
        digests = pairs.select("pair", "side", "cells", F.size("left").alias("lefts"), both)
        number = F.explode(F.array(*[_cell(F.col("digest"), t, F.col("cells")) for t in range(TABLES)])).alias("cell")
        cells = _summed(digests.select(
            "pair", "side", "cells", number, F.when(F.col("place") < F.col("lefts"), 1).otherwise(-1).alias("n"),
            "digest", _check(F.col("digest")).alias("check")))
        left = None
        while True:
            for _ in range(SWEEPS):
                for table in range(TABLES):
                    cells = _opened(cells, table)
            cells = stored(cells, "fingerprints")
            closed = cells.where("cell >= 0")
            before, left = left, closed.count()
            if left in (0, before):
                break
        failed = stored(closed.select("pair", "side").distinct(), "fingerprints")
        done = cells.where("cell = -1").select("pair", "side", F.col("n").alias("differing")).join(
            failed, ["pair", "side"], "left_anti")
        found = done if found is None else found.unionByName(done)
        if not left:
            return found
        pairs = pairs.join(failed, ["pair", "side"], "left_semi").withColumn("cells", F.col("cells") * 2 + 1)


def with_likeness(rows: DataFrame, digests: str, others: list[str]) -> DataFrame:
    """``rows`` with a column ``near_<other>`` for each of ``others``: how alike its set is to that of ``digests``.

    All these columns hold digests as ``paragraph_digests`` makes them.
    Likeness is the share of digests that two sets have in common, from 0 to
    1, counted by peeling the difference of their sketches. Two empty sets
    are alike, and a null set has a null likeness. Rows are stored once, so
    that they are the same in every step.
    """
    kept = [c for c in rows.columns if c not in {f"near_{o}" for o in others} | {"_pair"}]
    made = stored(rows.select(*kept, F.expr("uuid()").alias("_pair")), "fingerprints")
    sides = F.explode(F.array(*[
        F.struct(F.lit(i).alias("side"), F.col(o).alias("right")) for i, o in enumerate(others)])).alias("r")
    pairs = made.select(F.col("_pair").alias("pair"), F.col(digests).alias("left"), sides).select("pair", "left", "r.*")
    found = differences(pairs.where("left is not null and right is not null"))
    found = found.groupBy(F.col("pair").alias("_pair")).agg(*[
        F.max(F.when(F.col("side") == i, F.col("differing"))).alias(f"_apart{i}") for i in range(len(others))])

    def likeness(i: int, other: str) -> Column:
        total, apart = F.size(digests) + F.size(other), F.coalesce(f"_apart{i}", F.lit(0))
        return (F.when(F.col(digests).isNull() | F.col(other).isNull(), None).when(total == 0, 1.0)
                .otherwise((total - apart) / (total + apart)).alias(f"near_{other}"))

    return made.join(found, "_pair", "left").select(*kept, *[likeness(i, o) for i, o in enumerate(others)])
