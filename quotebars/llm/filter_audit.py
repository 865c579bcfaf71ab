"""How a chain of filters shares its work: what each step removes under every order of the filters.

Each document is reduced to the set of filters it fails, and the documents are
counted by that set.  From those counts follows how many each coalition of
filters removes together.  What a step removes is then the difference of two
coalitions, whatever the order, and the Shapley values are a fixed linear
function of the coalitions: the solution of a constrained least-squares
problem, found once in rational numbers.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, functions as F

from quotebars.llm.tables import written

#: The filters of :func:`tally_text_filters`, by letter.
TEXT_FILTERS = {"A": "few words", "B": "few different words", "C": "many capitals", "D": "symbols", "E": "repeats an earlier text"}


def shapley_weights(n: int) -> list[list[int]]:
    """For each of ``n`` filters the weight of every coalition's removals in its Shapley value, times ``n``!.

    The additive game that fits all coalitions best, when a coalition of s
    filters has the kernel weight (n - 1) / (C(n, s) s (n - s)) and the full
    one is met exactly, has the Shapley values as its parts.  Its normal
    equations, with one row for that constraint, are solved in rationals for
    all coalitions at once.
    """
    full = (1 << n) - 1
    kernel = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in range(1, full)}
    has = lambda s, i: s >> i & 1
    rows = []
    for i in range(n):
        left = [sum(w for s, w in kernel.items() if has(s, i) and has(s, j)) for j in range(n)]
        rows.append([*left, Fraction(1), *(kernel.get(s, Fraction(0)) * has(s, i) for s in range(full + 1))])
    rows.append([*[Fraction(1)] * n, Fraction(0), *(Fraction(s == full) for s in range(full + 1))])
    for k in range(n + 1):  # Gauss-Jordan elimination
        pivot = next(r for r in range(k, n + 1) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(n + 1):
            if r != k and rows[r][k]:
                rows[r] = [x - rows[r][k] * y for x, y in zip(rows[r], rows[k])]
    return [[int(x * factorial(n)) for x in row[n + 1 :]] for row in rows[:n]]


def audit_filters(tally: DataFrame, filters: str, measures: dict[str, str]) -> DataFrame:
    """Every step of every order of ``filters``, for each ``part`` of the documents.

    ``filters`` names each filter by one letter.  ``tally`` counts documents:
    ``part``, ``fails`` (bit k is set if they fail filter k), ``n`` and the
    columns of ``measures``; rows may repeat a set, and their numbers add up.

    A row tells of one step how many documents it leaves (``kept``), removes
    (``removed``), would have removed had no earlier step done so
    (``redundant``), and removes whatever the order (``unique_fails``).  For
    each item of ``measures`` the column it names gives what the step removes
    of that column.  ``shapley`` is what the filter removes in all orders
    together.  A part whose documents pass all filters has zeros; an empty
    tally gives no rows.
    """
    size, full = len(filters), (1 << len(filters)) - 1
    counted = ["n", *dict.fromkeys(measures.values())]
    sets = tally.groupBy("part", "fails").agg(*(F.sum(c).alias(c) for c in counted))
    coalitions = sets.select("part", "fails", *counted, F.explode(F.sequence(F.lit(0), F.lit(full))).alias("coalition"))
    hit = F.col("fails").bitwiseAND(F.col("coalition")) != 0
    removals = coalitions.groupBy("part", "coalition").agg(
        F.sum("n").alias("total"), *(F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in counted)
    )

    def weighted(weights: list[int]) -> Column:
        table = F.array(*map(F.lit, weights))
        return F.sum(F.col("n") * F.get(table, F.col("coalition")))

    listed = F.array_sort(F.collect_list(F.struct("coalition", *counted)))
    parts = removals.groupBy("part").agg(
        F.max("total").alias("total"), listed.alias("gone"), F.array(*map(weighted, shapley_weights(size))).alias("shares")
    )
    orders = F.array(*(F.lit("".join(p)) for p in permutations(filters)))
    steps = parts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(size))))

    place = lambda letter: F.instr(F.lit(filters), letter) - 1
    bit = lambda letter: F.call_function("shiftleft", F.lit(1), place(letter))
    earlier = F.filter(F.split("filter_order", ""), lambda letter: F.instr(F.col("filter_order"), letter) < F.col("step"))
    steps = steps.withColumn("letter", F.substring("filter_order", F.col("step"), F.lit(1))).withColumn("own", bit(F.col("letter")))
    steps = steps.withColumn("before", F.aggregate(earlier, F.lit(0), lambda found, letter: found.bitwiseOR(bit(letter))))

    gone = lambda coalition, c="n": F.get("gone", coalition)[c]
    after, others = F.col("before").bitwiseOR(F.col("own")), F.lit(full).bitwiseXOR(F.col("own"))
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - gone(after)).alias("kept"),
        (gone(after) - gone(F.col("before"))).alias("removed"),
        (gone(F.col("own")) - gone(after) + gone(F.col("before"))).alias("redundant"),
        (gone(F.lit(full)) - gone(others)).alias("unique_fails"),
        *((gone(after, c) - gone(F.col("before"), c)).alias(name) for name, c in measures.items()),
        F.get("shares", place(F.col("letter"))).alias("shapley"),
    )


def tally_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count documents by the :data:`TEXT_FILTERS` they fail, as :func:`audit_filters` takes them.

    ``docs`` has ``doc_id``, ``text`` and ``lang`` (``part`` of the result);
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``, and ``good`` and
    ``toxic`` count the documents labelled 1.  A text fails

    * A with fewer than 200 words,
    * B if fewer than half of its words are different,
    * C if over 3 % of its characters are A-Z,
    * D if it holds one of ``#$%&*|``,
    * E if a document of smaller id has the same text.

    A null text is empty, a null language the empty part.  Among rows of the
    same id and text all but one fail E, and a row without id precedes all
    others.  Of several labels of one document the largest counts.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    texts = texts.withColumn("words", F.array_remove(F.split("text", r"[ \t-\r]+", -1), ""))
    n_words = F.size("words")
    fails = [
        n_words < 200,
        100 * F.size(F.array_distinct("words")) < 50 * n_words,
        100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 3 * F.length("text"),
        F.col("text").rlike(r"[#$%&*|]"),
    ]
    repeats = 1 << len(fails)
    mask = sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(fails)), F.lit(0))
    reduced = texts.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("print"), mask.alias("fails"))
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("long")).alias(name) for c, name in [("quality", "good"), ("toxic", "toxic")]))
    marked = reduced.join(marks, "doc_id", "left").select(*reduced.columns, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")))
    marked = written(marked, "failed-filters")

    # All count as repeats at first; the first of each text then moves to those that are none.
    row = ("part", "fails", "good", "toxic")
    firsts = marked.groupBy("print").agg(F.min(F.struct("doc_id", *row)).alias("first")).select("first.*")
    counts = lambda rows, sign: rows.groupBy("part", "fails").agg(
        (sign * F.count("*")).alias("n"), *((sign * F.coalesce(F.sum(c), F.lit(0))).alias(c) for c in ("good", "toxic"))
    )
    as_repeats = lambda rows: rows.withColumn("fails", F.col("fails").bitwiseOR(repeats))
    moved = counts(firsts, 1)
    back = moved.select("part", "fails", *((-F.col(c)).alias(c) for c in ("n", "good", "toxic")))
    return as_repeats(counts(marked, 1)).unionByName(as_repeats(back)).unionByName(moved)
