"""Bulk-index payloads, request bodies, loading, and parsing of bulk replies.

Payloads keep the action line and the source line in one row, so no shuffle can
separate them. Reply bodies are parsed as VARIANT on the executors; unreadable
bodies (NULL, HTML error pages, cut-off JSON) are kept apart instead of failing the job.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from docweave.functions import jsonv
from docweave.functions.document import bulk_action, document_json
from docweave.operators.partitioning import spread
from docweave.session import ship_library


def document_json_rows(docs: DataFrame) -> DataFrame:
    """``(id, json)``: each document as one JSON text with explicit nulls."""
    return docs.select("id", document_json().alias("json"))


def bulk_payloads(docs: DataFrame, index_name: str = "movies") -> DataFrame:
    """``(id, payload)``: the index action line, a newline, and the document JSON."""
    return docs.select("id", index_payload(index_name, document_json()).alias("payload"))


def index_payload(index_name: str, json_text: Column) -> Column:
    """The index action line, a newline, and the document's JSON text."""
    return F.concat_ws("\n", bulk_action(index_name, "id"), json_text)


def delete_payload(index_name: str, id_col: str = "id"):
    """The single line of a bulk delete action."""
    return bulk_action(index_name, id_col, action="delete")


def bulk_bodies(payloads: DataFrame, chunk_size: int = 100, max_bytes: int = 10_000_000,
                buckets: int | None = None) -> DataFrame:
    """``(body_no, n_docs, body)``: payloads grouped into bodies of limited size.

    A body has at most ``chunk_size`` documents and at most ``max_bytes`` bytes, unless a single
    document is longer. Documents are spread over hash buckets of their id and numbered by id
    inside each bucket, so the assignment depends only on the ids and lengths: a recomputed
    task (after a lost executor) rebuilds exactly the same bodies. Running sums of bytes cut a
    bucket into steps of half the limit; a document longer than that has a body of its own, and
    the others that start within one step fit a body.
    """
    n = buckets or int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = Window.partitionBy("_bucket").orderBy("id")
    size, half = F.octet_length("payload") + 1, max(1, max_bytes // 2)
    keyed = (payloads.withColumn("_bucket", F.pmod(F.xxhash64("id"), F.lit(n)))
             .withColumns({"_rank": F.row_number().over(in_order) - 1,
                           "_before": F.sum(size).over(in_order) - size})
             .select("_bucket", "payload", "_rank", F.floor(F.col("_rank") / chunk_size).alias("_chunk"),
                     F.floor(F.col("_before") / half).alias("_step"),
                     F.when(size > half, F.col("_rank")).alias("_alone")))
    # Grouped within the bucket, the rows stay where the numbering put them.
    return (keyed.groupBy("_bucket", "_chunk", "_step", "_alone")
            .agg(F.count(F.lit(1)).cast("int").alias("n_docs"), F.min("_rank").alias("_first"),
                 F.concat(F.concat_ws("\n", F.collect_list("payload")), F.lit("\n")).alias("body"))
            .select((F.shiftleft(F.col("_bucket"), 33) + F.col("_first")).cast(LongType()).alias("body_no"),
                    "n_docs", "body"))


def write_payload_text(payloads: DataFrame, path: str) -> None:
    """Write payloads as newline-delimited text files ready for a bulk endpoint."""
    payloads.select("payload").write.mode("errorifexists").text(path)


# ---------------------------------------------------------------------------
# Loading: each partition posts its bodies through an injected transport.

REPLY_SCHEMA = StructType([
    StructField("body_no", LongType()),
    StructField("attempts", LongType()),
    StructField("reply", StringType()),
])


def http_transport(url: str, timeout: float = 60.0) -> Callable[[bytes], str]:
    """A transport posting an NDJSON body to ``<url>/_bulk`` and returning the reply text."""
    import urllib.request

    def post(body: bytes) -> str:
        req = urllib.request.Request(url.rstrip("/") + "/_bulk", data=body, method="POST",
                                     headers={"Content-Type": "application/x-ndjson"})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.read().decode("utf-8")
    return post


def post_with_retries(post: Callable[[bytes], str], body: bytes, max_attempts: int = 5,
                      base_delay: float = 0.1, max_delay: float = 10.0,
                      sleep: Callable[[float], None] = time.sleep) -> tuple[str, int]:
    """Post one materialised body, retrying with capped exponential backoff.

    The same bytes are sent on every attempt. After ``max_attempts`` failures the
    last error is raised, which fails the task and lets Spark retry it.
    """
    delay = base_delay
    for attempt in range(1, max_attempts + 1):
        try:
            return post(body), attempt
        except Exception:
            if attempt == max_attempts:
                raise
            sleep(delay)
            delay = min(delay * 2, max_delay)
    raise AssertionError("unreachable")


# Statuses with which the index asks for the same document again later.
BUSY = (429, 503)


def body_items(body: str) -> list[str]:
    """The lines of each action of a request body: two for ``index``, one for ``delete``."""
    out, lines = [], iter(body.split("\n"))
    for line in lines:
        if line:
            out.append(f"{line}\n" if "delete" in json.loads(line) else f"{line}\n{next(lines)}\n")
    return out


def reply_results(reply: str) -> list[dict] | None:
    """The items of a reply, or None if it isn't one."""
    try:
        items = json.loads(reply)["items"]
    except (ValueError, TypeError, KeyError):
        return None
    return items if isinstance(items, list) else None


def _busy(item: dict) -> bool:
    return any(isinstance(r, dict) and r.get("status") in BUSY for r in item.values())


def load_body(post: Callable[[bytes], str], body: str, max_attempts: int = 5, base_delay: float = 0.1,
              max_delay: float = 10.0, sleep: Callable[[float], None] = time.sleep) -> tuple[str, int]:
    """Post a body, then again only the documents that the index was too busy for.

    Returns one reply with the last result of every document, in request order, and the number
    of requests. Documents refused for another reason are never sent again, and those still
    waiting after ``max_attempts`` requests keep their failure. A reply without a result per
    document is returned as it is, for the quarantine.
    """
    reply, attempts = post_with_retries(post, body.encode(), max_attempts, base_delay, max_delay, sleep)
    results = reply_results(reply)
    if results is None or not any(map(_busy, results)):
        return reply, attempts
    items, delay = body_items(body), base_delay
    while len(results) == len(items) and attempts < max_attempts:
        waiting = [i for i, result in enumerate(results) if _busy(result)]
        if not waiting:
            break
        sleep(delay)
        delay = min(delay * 2, max_delay)
        again, more = post_with_retries(post, "".join(items[i] for i in waiting).encode(),
                                        max_attempts - attempts, delay, max_delay, sleep)
        attempts += more
        later = reply_results(again)
        if later is None or len(later) != len(waiting):
            continue
        for i, result in zip(waiting, later, strict=True):
            results[i] = result
    return reply_body(results), attempts


def bulk_load(bodies: DataFrame, transport_factory: Callable[[], Callable[[bytes], str]],
              max_attempts: int = 5) -> DataFrame:
    """``(body_no, attempts, reply)``: post every body and keep the reply text; see :func:`load_body`.

    The transport is created once per partition on the executor. The result is lazy:
    trigger it with exactly one action (for example writing the replies), because a
    re-evaluated plan posts again.
    """
    ship_library(bodies.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        post = transport_factory()
        for batch in batches:
            out = []
            for body_no, body in zip(batch["body_no"], batch["body"], strict=True):
                reply, attempts = load_body(post, body, max_attempts)
                out.append((int(body_no), attempts, reply))
            yield pd.DataFrame(out, columns=["body_no", "attempts", "reply"])
    return bodies.select("body_no", "body").mapInPandas(run, REPLY_SCHEMA)


# ---------------------------------------------------------------------------
# Parsing stored replies.

def parse_replies(replies: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``v`` (the parsed reply), ``items`` and ``readable``.

    A reply is readable when it parses to an object with an ``items`` array (a
    ``$.items`` path exists only in objects, and the array cast fails otherwise).
    """
    return (spread(replies).withColumn("v", jsonv.parse(F.col(body_col)))
            .withColumn("items", jsonv.elements(jsonv.field(F.col("v"), "items")))
            .withColumn("readable", F.col("items").isNotNull()))


def reply_items(parsed: DataFrame, keep=("reply_id", "run_id", "sent_at")) -> DataFrame:
    """One row per item of a readable reply: ``item_no`` (0-based), ``_id``, status, error."""
    items = parsed.where("readable").select(
        *keep, F.posexplode("items").alias("item_no", "item"))
    idx = F.variant_get(F.col("item"), "$.index", "variant")
    err = F.try_variant_get(idx, "$.error", "variant")
    return items.select(
        *keep, F.col("item_no").cast("int").alias("item_no"),
        F.try_variant_get(idx, "$._id", "string").alias("doc_id"),
        F.try_variant_get(idx, "$.status", "int").alias("status"),
        F.coalesce(err.isNotNull() & ~F.is_variant_null(err), F.lit(False)).alias("failed"),
        F.try_variant_get(err, "$.type", "string").alias("error_type"),
        F.try_variant_get(err, "$.reason", "string").alias("reason"))


def bulk_rejects(replies: DataFrame) -> DataFrame:
    """Every failed item of readable replies, one row each."""
    items = reply_items(parse_replies(replies))
    return items.where("failed").select("reply_id", "run_id", "item_no", "doc_id", "status",
                                        "error_type", "reason")


def unreadable_replies(replies: DataFrame) -> DataFrame:
    """Replies whose body is not a JSON object with an items array: the quarantine."""
    return parse_replies(replies).where(~F.col("readable")).select("reply_id", "run_id")


def bulk_run_stats(replies: DataFrame) -> DataFrame:
    """Per run: replies, unreadable, flagged, items, failed, documents, took_ms."""
    parsed = parse_replies(replies)
    per_reply = parsed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_if(~F.col("readable")).alias("unreadable"),
        F.count_if(F.col("readable") & F.coalesce(
            F.try_variant_get(F.col("v"), "$.errors", "boolean"), F.lit(False))).alias("flagged"),
        F.sum(F.when(F.col("readable"), F.try_variant_get(F.col("v"), "$.took", "bigint")))
        .alias("took_ms"))
    per_item = reply_items(parsed, keep=("run_id",)).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("failed")).alias("failed"),
        F.count_distinct("doc_id").alias("documents"))
    return (per_reply.join(per_item, "run_id", "left")
            .select("run_id", "replies", "unreadable", "flagged",
                    F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                    F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
                    F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
                    F.coalesce("took_ms", F.lit(0)).cast("bigint").alias("took_ms")))


def retry_queue(replies: DataFrame, filmwork: DataFrame) -> DataFrame:
    """Existing films whose latest bulk attempt failed.

    The latest attempt per id is the greatest ``(sent_at, reply_id, item_no)``, taken
    with one ``max`` over a struct, so the aggregate is partial on the map side.
    """
    items = reply_items(parse_replies(replies)).where(F.col("doc_id").isNotNull())
    last = (items.groupBy("doc_id")
            .agg(F.max(F.struct("sent_at", "reply_id", "item_no", "failed", "status",
                                "error_type", "run_id")).alias("a"))
            .where("a.failed"))
    return (last.join(filmwork.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
            .select("doc_id", F.col("a.status").alias("last_status"),
                    F.col("a.error_type").alias("last_error_type"),
                    F.col("a.sent_at").alias("last_sent_at"),
                    F.col("a.run_id").alias("last_run_id"),
                    F.coalesce(F.col("a.status").isin(429, 503), F.lit(False)).alias("retryable")))


def reply_body(items: list[dict]) -> str:
    """A bulk reply that holds the given results."""
    return json.dumps({"took": 1, "errors": any("error" in r for i in items for r in i.values()),
                       "items": items})


def payload_size_stats(payloads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sizes of bulk payloads in UTF-8 bytes: count, total, approximate percentiles, maximum.

    Used to choose how many documents fit in one bulk request body. Percentiles are
    approximate (``percentile_approx`` sketches merge across partitions).
    """
    size = F.octet_length("payload")
    return payloads.agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(size).cast(LongType()).alias("total_bytes"),
        F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy).alias("_p"),
        F.max(size).alias("max_bytes")).select(
        "documents", "total_bytes", F.col("_p")[0].alias("p50_bytes"),
        F.col("_p")[1].alias("p90_bytes"), F.col("_p")[2].alias("p99_bytes"), "max_bytes")
