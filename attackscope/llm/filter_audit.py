"""How quality filters interact: what each removes alone, after others, and in every order.

One table of row ids is stored per filter: the rows that fail it. What is left
after some filters is then an anti-join with their tables, and does not depend
on the order in which they ran. So the survivors of every *set* of filters (32
for five filters) are enough for all steps of all orders: what a step removes is
what survives before it and not after it.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attackscope.llm.storage import stored

_WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
#: Label populations whose losses are reported, as a condition on the labels table.
LABELS = {"good": "quality = 1", "toxic": "toxic = 1"}


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text alone, each true where it fails.

    A: too few words. B: too few of them distinct. C: too many capital letters.
    D: holds a symbol that prose rarely has.
    """
    words = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals > MAX_CAPITAL_PERCENT * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failing_ids(docs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """``row, doc_id, part`` of every row of ``docs``, and per filter the ``row`` of those that fail it.

    ``docs`` needs ``doc_id, text, lang``. Filter E fails texts that a smaller
    ``doc_id`` has as well, filtered out or not; it looks for the rows that are
    *not* the first of their text, so a text that a third of all rows share is
    one row when it is looked up. Rows without an id never fail E.
    """
    text = F.coalesce("text", F.lit(""))
    listed = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.coalesce("lang", F.lit("")).alias("part"),
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
            *(F.coalesce(failed, F.lit(False)).alias(name) for name, failed in text_failures(text).items()),
        ),
        "audited-documents",
    )
    failing = {name: listed.where(name).select("row") for name in "ABCD"}
    first = listed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    failing["E"] = listed.where("doc_id is not null").join(first, ["digest", "doc_id"], "left_anti").select("row")
    return listed.select("row", "doc_id", "part"), {name: stored(rows, f"failing-{name}") for name, rows in failing.items()}


def survivors(members: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """``filters, part, population, n``: what is left of each part and population after each set of filters.

    ``members`` has a row for each ``row, part, population``. All sets join the
    same rows with the same few tables, so each is shuffled once for all.
    """
    left = []
    for size in range(len(failing) + 1):
        for chosen in combinations(sorted(failing), size):
            rows = reduce(lambda kept, name: kept.join(failing[name], "row", "left_anti"), chosen, members)
            left.append(rows.groupBy("part", "population").agg(F.count("*").alias("n")).withColumn("filters", F.lit("".join(chosen))))
    return reduce(DataFrame.unionByName, left)


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part`` (language), ``filter_order`` and ``step``: what the step's filter does there.

    ``kept`` and ``removed`` by the step; ``redundant``, failing its filter but
    removed earlier; ``unique_fails``, failing no other filter; ``good_lost`` and
    ``toxic_lost``, removed here although or because so labelled; ``shapley``, the
    filter's ``removed`` summed over all orders.

    Null texts count as empty, null languages as ``''``. Repeated rows count each
    time; labels may repeat, too. An empty table gives an empty result.
    """
    rows, failing = failing_ids(docs)
    populations = [rows.select("row", "part", F.lit("all").alias("population"))]
    for name, condition in LABELS.items():
        labelled = rows.join(labels.where(condition), "doc_id", "left_semi")
        populations.append(labelled.select("row", "part", F.lit(name).alias("population")))
    counts = stored(survivors(stored(reduce(DataFrame.unionByName, populations), "audited-members"), failing), "survivors")

    after = F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "population", "filters"), "n")))
    orders = F.array(*(F.lit(list(order)) for order in permutations(sorted(failing))))
    steps = (
        counts.groupBy("part")
        .agg(after.alias("left"))  # a few dozen counts
        .select("part", "left", F.explode(orders).alias("order"))
        .select("part", "left", "order", F.posexplode("order").alias("at", "filter"))
    )

    def left(filters: Column, population: str = "all") -> Column:
        return F.coalesce(F.try_element_at("left", F.concat(F.lit(f"{population}:"), F.array_join(F.array_sort(filters), ""))), F.lit(0))

    own, earlier, upto = F.array("filter"), F.slice("order", 1, F.col("at")), F.slice("order", 1, F.col("at") + 1)
    others, none = F.array_except("order", own), F.array().cast("array<string>")
    removed = left(earlier) - left(upto)
    return steps.select(
        "part",
        F.array_join("order", "").alias("filter_order"),
        (F.col("at") + 1).alias("step"),
        left(upto).alias("kept"),
        removed.alias("removed"),
        (left(none) - left(own) - removed).alias("redundant"),
        (left(others) - left(F.col("order"))).alias("unique_fails"),
        *((left(earlier, name) - left(upto, name)).alias(f"{name}_lost") for name in LABELS),
        F.sum(removed).over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
