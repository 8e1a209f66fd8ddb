"""Spelling variants: words that differ from a far more frequent word by one letter.

Near words are found through a variable-length gram index. Every word is
written between ``^`` and ``$``, and a gram starts at each of its characters.
A gram has two characters, and grows by one for as long as more than
``FREQUENT`` places have it, up to five. Whether it grows depends on its own
characters alone, so one edit changes only the grams that cover it. If an edit
can change at most ``b`` grams of a word, then one of any ``b + 1`` is left in
the other word: each word is looked up by its ``b + 1`` rarest grams. With five
characters or more, a word always has more than ``b``. Words that share such a
gram, at about the same place, are compared letter by letter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import stored

#: Shortest and longest gram.
SHORTEST, LONGEST = 2, 5
#: Places that a gram may have before it grows.
FREQUENT = 100
#: Words have at least so many characters; with fewer, one edit may change every gram.
LEAST_LETTERS = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame) -> DataFrame:
    """Each longest run of letters (A-Z, a-z, U+00C0 to U+00FF) of each text, with A-Z as a-z: doc_id and word.

    ``docs`` has doc_id and text. A null or empty text has no runs.
    """
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit("[a-zÀ-ÿ]+"), 0)
    return docs.select("doc_id", F.explode(runs).alias("word"))


def frequent_words(words: DataFrame, least_count: int = 3) -> DataFrame:
    """Words of ``LEAST_LETTERS`` characters or more that occur at least ``least_count`` times, and how often: word and n."""
    counts = words.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least_count)


def word_grams(words: DataFrame) -> DataFrame:
    """The variable-length grams of each word: id, at (place of the first character), gram and places (how many have it)."""
    framed = F.concat(F.lit("^"), "word", F.lit("$"))
    pieces = F.transform(F.sequence(F.lit(0), F.char_length("word")), lambda at: F.substr(framed, at + 1, F.lit(LONGEST)))
    longest = stored(words.select("id", F.posexplode(pieces).alias("at", "piece")), "gram-places")
    pieces = longest.groupBy("piece").agg(F.count(F.lit(1)).alias("places"))
    sizes = F.sequence(F.lit(SHORTEST), F.char_length("piece"))
    starts = pieces.select("piece", "places", F.explode(sizes).alias("size"))
    starts = stored(starts.withColumn("gram", F.substr("piece", F.lit(1), F.col("size"))), "gram-starts")
    grams = starts.groupBy("gram").agg(F.sum("places").alias("all_places"))
    rated = starts.select("piece", "size", "gram").join(grams, "gram")
    # A piece's grams get rarer as they grow, so the first rare one is where growth ends.
    rare = F.when(F.col("all_places") <= FREQUENT, F.struct("size", "gram", "all_places"))
    ended = F.coalesce(F.min(rare), F.max(F.struct("size", "gram", "all_places")))
    chosen = rated.groupBy("piece").agg(ended.alias("end"))
    return longest.join(chosen, "piece").select("id", "at", F.col("end.gram").alias("gram"), F.col("end.all_places").alias("places"))


def rarest_grams(lists: pa.Array) -> pa.Array:
    """For each word's list of (places, gram, at, size), those of its rarest grams of which an edit must leave one."""
    lists = lists.cast(pa.large_list(lists.type.value_type))
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    places, gram, at, size = (pa.array(lists.flatten().field(i)).to_numpy(zero_copy_only=False) for i in range(4))
    count = np.diff(bounds)
    owner = np.repeat(np.arange(len(count)), count)
    # How many grams cover each character. Word i has count[i] + 1 characters with its frame, from bounds[i] + i on.
    first = bounds[:-1] + np.arange(len(count))
    total = int(bounds[-1]) + len(count) + 1
    change = np.bincount(first[owner] + at, minlength=total) - np.bincount(first[owner] + at + size, minlength=total)
    covered = np.cumsum(change)
    covered[first] = 0
    most = np.maximum.reduceat(covered, first) if len(first) else covered[:0]
    order = np.lexsort((at, gram, places, owner))
    rank = np.arange(len(order)) - bounds[:-1][owner[order]]
    kept = np.sort(order[rank <= most[owner[order]]])
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[kept], minlength=len(count)))])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(gram[kept]), pa.array(at[kept])], names=["gram", "at"])
    )


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced character, each pair once: a and b.

    ``words`` has a distinct id and a distinct word of ``LEAST_LETTERS`` characters or more.
    """

    @F.arrow_udf("array<struct<gram:bigint,at:int>>")
    def rarest(lists: pa.Array) -> pa.Array:
        return rarest_grams(lists)

    gram = F.struct("places", F.xxhash64("gram").alias("gram"), "at", F.char_length("gram").alias("size"))
    lists = word_grams(words).groupBy("id").agg(F.collect_list(gram).alias("grams"))
    chosen = lists.select("id", F.inline(rarest("grams"))).join(words.select("id", "word"), "id")
    chosen = stored(chosen.select("id", "word", "gram", "at", F.char_length("word").alias("size")), "rare-grams")

    left = chosen.select(F.xxhash64("gram", "at", "size").alias("key"), F.col("id").alias("left_id"), F.col("word").alias("a"))
    # A longer word has the gram at the same place as the shorter one, or one later.
    same, before, after = ((F.col("at"), F.col("size")), (F.col("at"), F.col("size") - 1), (F.col("at") - 1, F.col("size") - 1))
    keys = F.array(*(F.struct(F.xxhash64("gram", at, size).alias("key"), F.lit(i).alias("shape")) for i, (at, size) in enumerate((same, before, after))))
    right = chosen.select(F.inline(keys), F.col("id").alias("right_id"), F.col("word").alias("b"))
    once = (F.col("shape") > 0) | (F.col("left_id") < F.col("right_id"))
    found = left.join(right, "key").where(once & (F.levenshtein("a", "b", 1) == 1))
    return found.select("a", "b").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """The end of each chain of forms: word and root. ``forms`` has word and form, without cycles."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), "onward"), "roots")
        if moved.where("onward IS NOT NULL").isEmpty():
            return moved.select("word", "root")
        roots = moved.drop("onward")


def spelling_variants(words: DataFrame, least_count: int = 3, least_ratio: int = 2) -> DataFrame:
    """The likely right spelling of every frequent word.

    ``words`` has a column ``word`` with one row for each occurrence; other
    columns are left out, and so are null words, words of fewer than
    ``LEAST_LETTERS`` characters and those with fewer than ``least_count``
    rows. Returned are word, n (its occurrences), n_near (other words one edit
    away), form (the most frequent of those, the first in code-point order on a
    tie, if it occurs at least ``least_ratio`` times as often, else null),
    form_n, and root (where following the forms ends; the word itself if it has
    none). An empty table gives an empty table.
    """
    found = frequent_words(words, least_count).select(F.monotonically_increasing_id().alias("id"), "word", "n")
    found = stored(found, "words")
    pairs = stored(near_words(found), "near-words")
    both = pairs.union(pairs.select("b", "a"))
    counts = found.select(F.col("word").alias("b"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("b").alias("word")))
    near = both.join(counts, "b").groupBy("a").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    rated = found.join(near.withColumnRenamed("a", "word"), "word", "left")
    is_form = -F.col("best.order") >= least_ratio * F.col("n")
    rated = rated.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.order")).alias("form_n"),
    )
    rated = stored(rated, "forms")
    roots = last_forms(rated.where("form IS NOT NULL"))
    return rated.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
