"""Secrets in texts, told from copied examples by who else has them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.scratch import stored

#: Kinds of secrets in order: pattern, group that holds the value, least length of the value.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}+", 0, 24),
    # Long mixed strings without a telling name; kept only if no two owners have them.
    "token": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{24,}+", 0, 24),
}
NAMED = ("assign", "access", "hex")


def scan_secrets(docs: DataFrame, *, owner: str, repository: str, example_owners: int = 3,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find secrets in every whole text and how widely each one is copied.

    One row per document: ``key`` and ``secrets``, an array ordered by ``start`` and then kind,
    of ``start``, ``kind``, ``end`` (in characters, end exclusive), ``digest`` of the value, the
    numbers of distinct ``owners`` and ``repositories`` that have it, and ``example``, true if at
    least ``example_owners`` owners do. Other secrets look live: they belong to few.

    Named kinds are always reported. A string of the kind ``token`` has upper- and lower-case
    letters and digits but no name beside it; it is reported only if no two owners have it
    and it doesn't overlap a named secret. Null texts count as empty; null owners and
    repositories aren't counted. Only positions and digests are shuffled, never texts.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
        *(_matches(whole, pattern).alias(kind) for kind, (pattern, _, _) in KINDS.items())), "secrets")
    each = F.array(*(F.struct(F.lit(i).alias("rank"), F.lit(kind).alias("kind"), F.col(kind).alias("found"))
                     for i, kind in enumerate(KINDS)))
    hits = (found.where(" or ".join(f"{kind} is not null" for kind in KINDS))
            .select("row", "owner", "repository", F.inline(each))
            .select("row", "owner", "repository", "rank", "kind", F.posexplode("found").alias("i", "hit"))
            .where("hit.match is not null"))
    before = Window.partitionBy("row", "rank").orderBy("i")
    value = F.col("hit.match")
    for kind, (pattern, group, _) in KINDS.items():
        if group:
            value = F.when(F.col("kind") == kind,
                           F.regexp_extract("hit.match", pattern, group)).otherwise(value)
    least = F.create_map(*(F.lit(x) for kind, (_, _, n) in KINDS.items() for x in (kind, n)))
    mixed = F.col("value").rlike("[A-Z]") & F.col("value").rlike("[a-z]") & F.col("value").rlike("[0-9]")
    spans = (hits.withColumn("end", F.sum(F.col("hit.gap") + F.length("hit.match")).over(before))
             .withColumn("value", value)
             .where((F.length("value") >= least[F.col("kind")]) & ((F.col("kind") != "token") | mixed))
             .select("row", "owner", "repository", "rank", "kind", "end",
                     (F.col("end") - F.length("hit.match")).alias("start"),
                     F.sha2(F.col("value").cast("binary"), 256).alias("digest")))
    named = F.col("kind").isin(*NAMED)
    in_order = Window.partitionBy("row").orderBy("start", "rank")
    ended = F.max(F.when(named, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    follows = F.min(F.when(named, F.col("start"))).over(in_order.rowsBetween(1, Window.unboundedFollowing))
    spans = (spans.withColumns({"ended": ended, "follows": follows})
             .where(named | ((F.coalesce("ended", F.lit(0)) <= F.col("start"))
                             & (F.coalesce("follows", F.col("end")) >= F.col("end")))))
    spread = spans.groupBy("digest").agg(F.countDistinct("owner").alias("owners"),
                                         F.countDistinct("repository").alias("repositories"))
    secrets = (spans.join(spread, "digest").where(named | (F.col("owners") <= 1))
               .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                   "start", "rank", "kind", "end", "digest", "owners", "repositories",
                   (F.col("owners") >= example_owners).alias("example")))).alias("secrets")))
    empty = F.array().cast(secrets.schema["secrets"].dataType)
    return (found.select("row", F.col("key").alias(key)).join(secrets, "row", "left")
            .select(key, F.coalesce("secrets", empty).alias("secrets")))


def _matches(text: Column, pattern: str) -> Column:
    """All matches with the length of the text between each and the one before; null if none.

    The last element has no match, only the length of what follows.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), F.arrays_zip(hits.alias("match"), gaps.alias("gap")))
