"""Fingerprints that tell in which passages two versions of a text differ.

A text is the set of its paragraphs and sentences, each known by a 64-bit
digest. All texts are cut alike, so what two versions share is found whatever
their sizes. An invertible Bloom lookup table adds every digest to one cell in each of three groups of cells; a
cell keeps the count of its digests, their exclusive or, and that of their check
values. Subtracting the cells of two texts leaves only what differs. A cell with
one digest left gives it away; taking it out of its other cells uncovers more,
until all are empty. Texts whose cells don't get empty are compared again with
twice as many.

Cells are rows, so a text of any length costs as much as its passages, and
everything here is made of Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import stored

#: Where sentences end.
SENTENCE_ENDS = r"\n|(?<=[.!?]) "
#: Each digest has one cell in each of so many groups.
GROUPS = 3
#: A group has as many cells as both texts have digests, and so many more.
SPARE_CELLS = 16
#: Cells are taken apart in at most so many rounds, each going through all groups.
ROUNDS = 2
#: Cells in each group of a fingerprint.
FINGERPRINT_CELLS = 8

#: Where digests that cells have given away are kept, beside the groups from 0 on.
_FOUND = GROUPS
_CELL = ["row", "pair", "cells", "group", "place"]


def passages(text: Column) -> Column:
    """The distinct digests of a text's passages. A null or empty text has none."""
    text = F.coalesce(text, F.lit(""))
    parts = F.concat(F.split(text, "\n"), F.split(text, SENTENCE_ENDS))
    return F.array_distinct(F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.xxhash64(p)))


def _place(digest: Column, group: Column, cells: Column) -> Column:
    return F.pmod(F.xxhash64(digest, group), cells)


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check"))


def fingerprint(digests: Column) -> Column:
    """A text's fingerprint: count and key of each cell of a small table, in hexadecimal digits."""

    def cell(group: int, place: int) -> Column:
        own = F.filter(digests, lambda d: _place(d, F.lit(group), F.lit(FINGERPRINT_CELLS)) == place)
        key = F.aggregate(own, F.lit(0).cast("long"), lambda key, d: key.bitwiseXOR(d))
        return F.concat(F.lpad(F.hex(F.size(own)), 4, "0"), F.lpad(F.hex(key), 16, "0"))

    return F.concat(*(cell(g, p) for g in range(GROUPS) for p in range(FINGERPRINT_CELLS)))


def _added(cells: DataFrame) -> DataFrame:
    """Add up the rows of each cell and leave out empty cells."""
    sums = cells.groupBy(*_CELL).agg(F.sum("count").alias("count"), F.bit_xor("key").alias("key"), F.bit_xor("check").alias("check"))
    return sums.where("count != 0 OR key != 0 OR check != 0")


def _subtracted(pairs: DataFrame) -> DataFrame:
    """The cells of ``a`` less those of ``b``; both are columns of digests."""
    sides = F.array(F.struct(F.lit(1).alias("count"), F.col("a").alias("keys")), F.struct(F.lit(-1).alias("count"), F.col("b").alias("keys")))
    texts = pairs.select("row", "pair", "cells", F.inline(sides))
    digests = texts.select("row", "pair", "cells", "count", F.explode("keys").alias("key"))
    digests = digests.withColumn("group", F.explode(F.array(*map(F.lit, range(GROUPS)))))
    return _added(digests.withColumns({"place": _place(F.col("key"), F.col("group"), F.col("cells")), "check": _check(F.col("key"))}))


def _taken_from(cells: DataFrame, group: int) -> DataFrame:
    """Take the digests that cells of one group give away out of all groups.

    No digest is in two cells of a group, so none is taken out twice.
    """
    single = (F.col("group") == group) & (F.abs("count") == 1) & (F.col("check") == _check(F.col("key")))
    groups = F.when(F.col("single"), F.array(*map(F.lit, range(GROUPS)))).otherwise(F.array("group"))
    rows = cells.withColumn("single", single).withColumn("to", F.explode(groups))
    found, removed = F.col("single") & (F.col("to") == group), F.col("single") & (F.col("to") != group)
    return _added(
        rows.select(
            "row",
            "pair",
            "cells",
            F.when(found, _FOUND).otherwise(F.col("to")).alias("group"),
            F.when(found, F.col("key")).when(removed, _place(F.col("key"), F.col("to"), F.col("cells"))).otherwise(F.col("place")).alias("place"),
            F.when(removed, -F.col("count")).otherwise(F.col("count")).alias("count"),
            "key",
            "check",
        )
    )


def differences(pairs: DataFrame) -> DataFrame:
    """The digests that only one text of a pair has.

    ``pairs`` has row and pair (which name it), a and b (digests) and cells (in
    each group). Returns row, pair, digest and count: 1 if ``a`` has it, -1 if
    ``b`` has. A pair whose cells can't be taken apart has a row with a null
    digest for each cell that is left.
    """
    cells = _subtracted(pairs)
    for _ in range(ROUNDS):
        for group in range(GROUPS):
            cells = _taken_from(cells, group)
    return cells.select("row", "pair", F.when(F.col("group") == _FOUND, F.col("key")).alias("digest"), "count")


def likeness(versions: DataFrame, own: str, others: dict[str, str], made: dict[str, Column] | None = None) -> DataFrame:
    """Compare a column of digests with others; ``others`` names the result for each of them.

    A result is the share of all passages that both texts have, from 0 to 1;
    two texts without passages are alike. Pairs whose cells can't be taken
    apart are compared again with twice as many. ``made`` names further columns
    to make of the digests, which are not returned themselves.

    A row's digests are stored side by side, where what its texts share takes
    little room, and a second time only if the row has to be compared again.
    """
    sides, results, made = [own, *others], list(others.values()), made or {}
    kept = [c for c in versions.columns if c not in (*sides, *results, *made)]
    row = F.monotonically_increasing_id().alias("__row")
    todo = stored(versions.select(*kept, F.array(*sides).alias("__sides"), row, F.lit(1).alias("__scale")), "versions", "zstd")
    done = []
    while True:
        todo = todo.repartition("__row").withColumns({c: F.col("__sides")[i] for i, c in enumerate(sides)})
        sizes = {c: F.size(own) + F.size(c) for c in others}
        pairs = [
            F.struct(F.lit(i).alias("pair"), F.col(own).alias("a"), F.col(c).alias("b"), ((sizes[c] + SPARE_CELLS) * F.col("__scale")).alias("cells"))
            for i, c in enumerate(others)
        ]
        found = differences(todo.select(F.col("__row").alias("row"), F.inline(F.array(*pairs))))
        counts = [F.count_if((F.col("pair") == i) & F.col("digest").isNotNull()).alias(f"__{c}") for i, c in enumerate(others)]
        counts = found.groupBy(F.col("row").alias("__row")).agg(*counts, F.count_if(F.col("digest").isNull()).alias("__left"))
        differing = {c: F.coalesce(f"__{c}", F.lit(0)) for c in others}
        alike = [
            F.when(sizes[c] == 0, 1.0).otherwise((sizes[c] - differing[c]) / (sizes[c] + differing[c])).alias(name)
            for c, name in others.items()
        ]
        again = F.when(F.col("__left") > 0, F.col("__sides")).alias("__sides")
        new = [column.alias(name) for name, column in made.items()]
        tried = stored(todo.join(counts, "__row", "left").select(*kept, *new, *alike, "__row", "__scale", again), "likeness", "zstd")
        kept, made = [*kept, *made], {}
        done.append(tried.where("__sides IS NULL").select(*kept, *results))
        todo = tried.where("__sides IS NOT NULL").select(*kept, "__sides", "__row", (F.col("__scale") * 2).alias("__scale"))
        if todo.isEmpty():
            return reduce(DataFrame.unionAll, done)
