"""Credentials in texts, told apart by how many owners hold them.

Example keys from manuals are copied everywhere; a live key sits with one
owner.  Every candidate's hash is therefore counted over the whole corpus by
distinct owners.  Only built-in SQL functions run here: texts are scanned in
place, and one short row per candidate is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.groups import join_groups
from pitwall.session import materialize

#: Kinds in the order in which equal starts are listed: pattern, the group that holds the value, its least length.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "issued": (r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_|sk-|AIza)[A-Za-z0-9_-]{16,}", 0, 20),
    "signed": (r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 30),
}
#: Found by the pattern alone; the other kinds count only while few owners hold the value.
BASE = ("assign", "access", "hex")


def _candidates(text: Column, number: int, kind: str) -> Column:
    """Matches of one kind in order, each with the length of the text between it and the one before."""
    pattern, group, _ = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = (lambda x: x) if not group else (lambda x: F.regexp_extract(x, pattern, group))

    def row(x: Column, at: Column) -> Column:
        return F.struct(
            F.lit(number).alias("kind"),
            at.alias("nth"),
            F.length(x).alias("size"),
            F.length(value(x)).alias("value_size"),
            F.sha2(value(x).cast("binary"), 256).alias("value"),
        )

    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    both = F.zip_with(F.transform(found, row), F.slice(gaps, 1, F.size(found)), lambda x, gap: F.struct(x.alias("match"), gap.alias("gap")))
    return F.when(F.size(found) > 0, both)


def find_secrets(
    docs: DataFrame, owner: str = "source", repository: str = "doc_id", most_owners: int = 3, most_repositories: int = 10
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``secrets``, its candidates in order.

    ``secrets`` is an array of structs: ``start`` and ``end`` in characters,
    ``kind`` (its number in ``KINDS``), ``owners`` and ``repositories``
    (distinct values of those columns that hold the same value anywhere) and
    ``live`` (neither is above its limit).  Where a table names no repositories,
    each document counts as one.  A null text is empty; a null owner or
    repository is one like any other.  Repeated rows are rows of their own, but
    count once in their repository.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    named = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.coalesce(F.col(f"`{owner}`").cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(f"`{repository}`").cast("string"), F.lit("")).alias("repository"),
        text.alias("text"),
    )
    none = F.array().cast("array<struct<match:struct<kind:int,nth:int,size:int,value_size:int,value:string>,gap:int>>")
    every = F.concat(*[F.coalesce(_candidates(F.col("text"), i, kind), none) for i, kind in enumerate(KINDS)])
    found = named.select("row", "doc_id", "owner", "repository", F.explode_outer(every).alias("x"))
    each = materialize(found.select("row", "doc_id", "owner", "repository", "x.match.*", "x.gap"))  # texts are scanned once
    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.array(*[F.lit(n) for _, _, n in KINDS.values()]), F.col("kind") + 1)
    # documents without a candidate take no part in what follows
    placed = each.where("value IS NOT NULL").withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
    placed = materialize(placed.where(F.col("value_size") >= least).drop("gap", "nth", "value_size"))
    held = placed.groupBy("value", "owner", "repository").agg(F.count("*").alias("rows"))
    counts = [F.count_distinct(c).alias(name) for c, name in (("owner", "owners"), ("repository", "repositories"))]
    spread = materialize(held.groupBy("value").agg(F.sum("rows").alias("rows"), *counts))
    counted = join_groups(placed, spread, ["value"], "rows")
    secret = F.struct(
        (F.col("end") - F.col("size")).alias("start"),
        F.col("kind"),
        F.col("end"),
        F.col("owners"),
        ((F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)).alias("live"),
        F.col("repositories"),
    )
    none = F.lit(None).cast("struct<start:int,kind:int,end:int,owners:bigint,live:boolean,repositories:bigint>")
    rows = counted.select("row", "doc_id", secret.alias("secret")).unionByName(
        each.where("coalesce(nth, 0) = 0").select("row", "doc_id", none.alias("secret"))
    )
    return rows.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list("secret")).alias("secrets")).drop("row")
