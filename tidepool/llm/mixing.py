"""Mixing sources to target weights by hierarchical budgets.

A token budget is handed down a tree, such as domain, language and source, by
the weights of the children.  What a child cannot use, because it has too few
tokens even when repeated, goes to its siblings first and only then back to the
level above.  Each leaf fills its budget from seeded epochs: every epoch is the
leaf in a new random order, the last one ends with the row that fills the budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.common import saved

BINS = 4096


def words(text: str = "text") -> Column:
    """Size of a text where no tokenizer's count is at hand: its words."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S++")), F.lit(0))


def budgets(tokens: Mapping[tuple, int], total: float, weights: Mapping[tuple, float], epochs: int) -> dict[tuple, float]:
    """Tokens to take from each leaf.

    tokens: what each leaf (a path from the root) holds; weights: of any path or
    part of one, 1 where it is not named; epochs: how often a leaf may be used.
    """
    if not tokens:
        return {}
    depth = len(next(iter(tokens)))
    holds: dict[tuple, float] = {}
    for leaf, n in tokens.items():
        wanted = all(weights.get(leaf[:level], 1) > 0 for level in range(1, depth + 1))
        for level in range(depth + 1):
            holds[leaf[:level]] = holds.get(leaf[:level], 0) + n * epochs * wanted
    children: dict[tuple, list[tuple]] = {}
    for node in holds:
        if node:
            children.setdefault(node[:-1], []).append(node)
    given = {(): min(total, holds[()])}
    for level in range(depth):
        for node in [n for n in given if len(n) == level]:
            left, hungry = given[node], {c: weights.get(c, 1.0) for c in children[node] if holds[c]}
            given.update(dict.fromkeys(children[node], 0.0))
            while hungry and left > 0:
                whole = sum(hungry.values())
                full = [c for c, w in hungry.items() if holds[c] <= left * w / whole]
                if not full:
                    given.update({c: left * w / whole for c, w in hungry.items()})
                    break
                for c in full:
                    given[c] = holds[c]
                    del hungry[c]
                left -= sum(holds[c] for c in full)
    return {leaf: given[leaf] for leaf in tokens}


def mix(documents: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float], *, share: float = 0.5, size: Column | None = None, key: str = "doc_id", epochs: int = 1, seed: int = 0) -> DataFrame:
    """``documents`` in the mixture, with the column ``epoch`` (from 0).

    levels: the tree's levels from the top, as name and column; a null is a
    child of its own.  share: the budget, as a share of all tokens.  size: the
    tokens of a row, by default its words; a leaf without any is kept once.
    epochs: how often a row may come at most.  A leaf is taken up to the row
    that fills its budget, so that a long row never leaves it short; rows that
    share key and leaf are taken together.  An ``epoch`` column that
    ``documents`` has already is replaced.
    """
    size = words() if size is None else size
    names = [f"__{i}" for i in range(len(levels))]
    tree = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values())]
    sized = saved(documents.select(*tree, F.col(key).alias("__key"), size.cast("long").alias("__tokens")), "sizes")
    held = {tuple(r[:-1]): r[-1] for r in sized.groupBy(*names).agg(F.sum("__tokens")).collect()}
    given = budgets(held, share * sum(held.values()), weights, epochs)
    spark = documents.sparkSession
    rows = [(*leaf, *(divmod(round(given[leaf]), n) if n else (1, 0))) for leaf, n in held.items()]
    schema = ", ".join(f"{n} string" for n in names) + ", __whole int, __rest long"
    plan = spark.createDataFrame(rows, schema)

    # Find the order value at which each leaf's last epoch ends: first the bin
    # of values in which it lies, by sums, and then the place inside that bin.
    order = F.xxhash64(F.lit(seed), F.col("__whole"), F.col("__key"))
    drawn = sized.join(F.broadcast(plan), names).withColumn("__order", order).withColumn("__bin", F.shiftright("__order", 52))
    bins = drawn.groupBy(*names, "__rest", "__bin").agg(F.sum("__tokens").alias("n"))
    before = F.sum("n").over(Window.partitionBy(*names).orderBy("__bin")) - F.col("n")
    last = bins.withColumn("before", before).where("before < __rest and before + n >= __rest").select(*names, "__bin", "before")
    inside = drawn.join(F.broadcast(last), [*names, "__bin"]).groupBy(*names, "__bin", "before", "__rest", "__order").agg(F.sum("__tokens").alias("n"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*names).orderBy("__order"))
    ends = inside.withColumn("upto", upto).where("upto >= __rest").groupBy(*names).agg(F.min("__order").alias("__end"))
    cuts = plan.join(ends, names, "left").select(*names, "__whole", F.coalesce("__end", F.lit(-(2**63)))).collect()
    cuts = spark.createDataFrame(cuts, ", ".join(f"{n} string" for n in names) + ", __whole int, __end long")

    joined = documents.select(*[c for c in documents.columns if c != "epoch"], *tree, F.col(key).alias("__key")).join(F.broadcast(cuts), names)
    times = F.col("__whole") + (order <= F.col("__end")).cast("int")
    taken = joined.withColumn("__times", times).where("__times > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("__times") - 1)))
    return taken.drop(*names, "__key", "__whole", "__end", "__times")
