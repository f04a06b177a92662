"""Allow and block rules for URLs, applied by a sort-merge range join.

A host written backwards (``com.example.www``) and followed by the path makes
every rule the start of the keys that it covers: an interval of the sorted
keys.  URLs and intervals are range-partitioned together; one sweep over each
sorted partition keeps the rules that are open at the current key on a stack.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import map_arrow, parts

# Sorts before every character of a host or path that is printable.
END = "\x01"


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; '' for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_key(host: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(END), path)


def judge(pages: DataFrame, rules: DataFrame, *, url: str = "url", keep: Sequence[str] = ("page_id",), default: str = "allow", keys_each: int = 500_000) -> DataFrame:
    """``keep``, ``host``, ``path``, ``rule`` and ``verdict`` for each page.

    rules: host, path, verdict.  A rule fits its host and all subdomains where
    the URL's path starts with the rule's; the longest host and path together
    wins, then the longer host, then ``block``.  Without a fitting rule, which
    includes null and malformed URLs, ``rule`` is null and the verdict is
    ``default``.  Repeated pages are judged each; null rules are left out.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null").select("host", "path", "verdict").distinct()
    seen = pages.select(F.monotonically_increasing_id().alias("__row"), *keep, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    # A URL is looked up under its host and each parent domain that a rule can name.
    labels = F.split("host", r"\.")
    deepest = rules.agg(F.max(F.size(labels))).first()[0] or 1
    parents = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - deepest + 1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lookups = seen.withColumn("__domain", F.explode(parents)).withColumn("__key", reversed_key(F.col("__domain"), F.col("path")))
    # The row number spreads equal keys over neighbouring partitions.
    lookups = lookups.withColumn("__sort", F.concat("__key", F.lit(END), F.lpad(F.hex("__row"), 16, "0")))
    total = lookups.count()
    count = parts(pages.sparkSession, total, keys_each)
    share = min(1.0, 60 * count / max(total, 1))
    drawn = sorted(r[0] for r in lookups.select("__sort").where(F.pmod(F.xxhash64("__sort"), F.lit(1_000_000)) < share * 1_000_000).collect())
    cuts = sorted({drawn[len(drawn) * i // count] for i in range(1, count)}) if drawn else []

    fields = [f for f in lookups.schema.fields if f.name not in ("__domain", "__key", "__sort")]
    typed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    names = [f.name for f in fields]

    def place_lookups(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            at = [bisect_right(cuts, k) for k in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), *batch.columns], ["__part", *batch.schema.names])

    def place_rules(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """An interval goes to every partition that it touches."""
        for batch in source:
            rows = batch.to_pylist()
            spans = [range(bisect_right(cuts, r["__sort"]), bisect_right(cuts, r["__sort"] + "\U0010ffff") + 1) for r in rows]
            which = [i for i, s in enumerate(spans) for _ in s]
            yield pa.RecordBatch.from_arrays([pa.array([p for s in spans for p in s], pa.int32()), *batch.take(pa.array(which, pa.int64())).columns], ["__part", *batch.schema.names])

    def sweep(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, stack = None, []
        for batch in source:
            best: list[tuple[str | None, str | None]] = []
            at, keys, texts, verdicts = (batch.column(c).to_pylist() for c in ("__part", "__sort", "__rule", "__verdict"))
            for p, key, text, verdict in zip(at, keys, texts, verdicts):
                if p != part:
                    part, stack = p, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if text is not None:
                    stack.append((key, text, verdict))
                    best.append((None, None))
                else:
                    best.append(stack[-1][1:] if stack else (None, None))
            own = pa.array([t is None for t in texts])
            out = [batch.column(n) for n in names] + [pa.array([b[i] for b in best], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(out, [*names, "rule", "__verdict"]).filter(own)

    # An open rule's interval starts at its own key, before every key inside.
    # A rule for a host covers subdomains through the lookups of the parents.
    intervals = rules.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields], reversed_key(F.col("host"), F.col("path")).alias("__sort"), F.concat("host", "path").alias("__rule"), F.col("verdict").alias("__verdict"))
    lookups = lookups.select(*names, F.lit(None).cast("string").alias("__rule"), F.lit(None).cast("string").alias("__verdict"), "__sort")
    placed = f"__part int, {typed}, __rule string, __verdict string, __sort string"
    both = map_arrow(lookups, place_lookups, placed).unionByName(map_arrow(intervals.select(*names, "__rule", "__verdict", "__sort"), place_rules, placed))
    # On equal keys, "allow" comes first, so that "block" lies on top.
    sorted_parts = both.repartition(count, "__part").sortWithinPartitions("__part", "__sort", F.col("__rule").isNull(), "__verdict")
    found = map_arrow(sorted_parts, sweep, f"{typed}, rule string, __verdict string")
    order = F.struct(F.length("rule"), F.length(F.regexp_extract("rule", "^[^/]*", 0)), F.col("__verdict"))
    best = F.max_by(F.struct("rule", F.col("__verdict").alias("verdict")), F.when(F.col("rule").isNotNull(), order))
    return found.groupBy(*names).agg(best.alias("__best")).select(*keep, "host", "path", "__best.rule", F.coalesce("__best.verdict", F.lit(default)).alias("verdict"))
