"""Reconcile an exported search index with the catalogue.

Stored bodies are raw JSON text of uneven quality. They are parsed once into
VARIANT on the executors and compared field by field against freshly built
documents, with JSON semantics: key order and escaping never matter, numbers
compare by value, and an absent key differs from an explicit null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from docweave.functions import jsonv
from docweave.operators.bulk import (
    delete_payload, document_json_rows, index_payload, parse_replies, reply_items,
)
from docweave.operators.partitioning import spread
from docweave.schemas import DOCUMENT_FIELDS

PEOPLE_FIELDS = ("actors", "writers", "directors")
LIST_FIELDS = ("genres", "actors_names", "writers_names", "directors_names")
TEXT_FIELDS = ("id", "title", "description")
PERSON_KEYS = ("id", "full_name")


def index_snapshot(index_docs: DataFrame) -> DataFrame:
    """The current stored version per id: latest ``indexed_at`` (NULL oldest), then greatest body.

    Spark orders NULL below any value inside a struct, so one ``max`` over
    ``(indexed_at, body)`` picks exactly that version, aggregated partially on the map side.
    """
    return (index_docs.groupBy("doc_id")
            .agg(F.max(F.struct("indexed_at", "body")).alias("v"))
            .select("doc_id", F.col("v.indexed_at").alias("indexed_at"),
                    F.col("v.body").alias("body")))


def orphan_documents(index_docs: DataFrame, filmwork: DataFrame) -> DataFrame:
    """Stored ids with no film: versions stored and the last time one was indexed."""
    per_id = index_docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("versions"),
                                              F.max("indexed_at").alias("last_indexed_at"))
    return (per_id.join(filmwork.select(F.col("id").alias("doc_id")), "doc_id", "left_anti")
            .select("doc_id", F.col("versions").cast(LongType()), "last_indexed_at"))


def compare_bodies(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Full outer join of ``stored (id, body, body_present)`` and ``fresh (id, json)``.

    Adds ``status`` (missing, orphan, current, stale), ``is_object`` (the stored body
    parses to a JSON object) and ``diff_fields`` (the document fields that differ; an
    absent stored key differs from everything, explicit null included). Each side is
    parsed once; fresh documents hold numbers only in ``rating``, so only that field
    needs comparing by numeric value.
    """
    j = (stored.join(fresh, "id", "full_outer")
         .withColumn("_s", jsonv.parse(F.col("body")))
         .withColumn("_f", jsonv.parse(F.col("json"))))
    fields = [jsonv.field(F.col("_s"), f).alias(f"_s_{f}") for f in DOCUMENT_FIELDS] + \
             [jsonv.field(F.col("_f"), f).alias(f"_f_{f}") for f in DOCUMENT_FIELDS]
    j = j.select("*", jsonv.type_name(F.col("_s")).alias("_t"),
                 jsonv.keys(F.col("_s")).alias("_keys"), *fields)
    j = j.withColumn("_ts_rating", jsonv.type_name(F.col("_s_rating"))) \
         .withColumn("_tf_rating", jsonv.type_name(F.col("_f_rating")))

    def equal(f: str) -> Column:
        s, fr = F.col(f"_s_{f}"), F.col(f"_f_{f}")
        if f == "rating":
            same = jsonv.canonical(s, F.col("_ts_rating")) == \
                jsonv.canonical(fr, F.col("_tf_rating"))
        else:
            same = F.to_json(s) == F.to_json(fr)
        return F.coalesce(same, F.lit(False))

    is_object = F.coalesce(jsonv.is_object(F.col("_t")), F.lit(False))
    extra = F.coalesce(F.size(F.array_except(
        F.col("_keys"), F.array(*[F.lit(f) for f in DOCUMENT_FIELDS]))) > 0, F.lit(False))
    diffs = F.filter(F.array(*[F.when(~equal(f), F.lit(f)) for f in DOCUMENT_FIELDS]),
                     lambda x: x.isNotNull())
    j = j.withColumn("is_object", is_object).withColumn("diff_fields", diffs)
    status = (F.when(F.col("body_present").isNull(), "missing")
              .when(F.col("json").isNull(), "orphan")
              .when(F.col("is_object") & ~extra & (F.size("diff_fields") == 0), "current")
              .otherwise("stale"))
    return j.select("id", "body", "json", "is_object", "diff_fields", status.alias("status"))


def index_drift(index_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """``(id, status, ...)`` of the stored snapshot against freshly built documents."""
    stored = index_snapshot(index_docs).select(F.col("doc_id").alias("id"), "body",
                                               F.lit(True).alias("body_present"))
    return compare_bodies(stored, document_json_rows(docs))


def field_drift(drift: DataFrame) -> DataFrame:
    """``(id, field)`` for each differing field of stale documents that parse to objects."""
    return (drift.where((F.col("status") == "stale") & F.col("is_object"))
            .select("id", F.explode("diff_fields").alias("field")))


def repair_actions(drift: DataFrame, index_name: str = "movies") -> DataFrame:
    """Bulk actions restoring the index: index missing and stale films, delete orphans.

    The documents are those the drift was found with, so they are built once.
    """
    orphan = F.col("status") == "orphan"
    return (drift.where(F.col("status").isin("missing", "stale", "orphan"))
            .select("id", F.when(orphan, "delete").otherwise("index").alias("action"),
                    F.when(orphan, delete_payload(index_name))
                    .otherwise(index_payload(index_name, F.col("json"))).alias("payload")))


def index_upsert(snapshot: DataFrame, rebuilt_docs: DataFrame) -> DataFrame:
    """Stored snapshot with rebuilt documents replacing stored ones by id.

    Stored rows whose id was rebuilt are removed with an anti-join (a broadcast when
    the rebuilt set is small, so the stored index is not shuffled); all other stored
    rows are kept unchanged.
    """
    rebuilt = document_json_rows(rebuilt_docs)
    kept = (snapshot.select(F.col("doc_id").alias("id"), "indexed_at", "body")
            .join(rebuilt.select("id"), "id", "left_anti")
            .select("id", F.lit("kept").alias("origin"), "indexed_at", "body"))
    return kept.unionByName(rebuilt.select(
        "id", F.lit("rebuilt").alias("origin"),
        F.lit(None).cast("timestamp_ntz").alias("indexed_at"), F.col("json").alias("body")))


# ---------------------------------------------------------------------------
# Strict mapping validation.

# Type strings of a valid person object: keys limited to id and full_name (checked
# first), each a string or null.
_PERSON_TYPES = tuple(
    "OBJECT<" + ", ".join(parts) + ">"
    for parts in ([], ["id: STRING"], ["id: VOID"], ["full_name: STRING"], ["full_name: VOID"],
                  ["full_name: STRING", "id: STRING"], ["full_name: STRING", "id: VOID"],
                  ["full_name: VOID", "id: STRING"], ["full_name: VOID", "id: VOID"]))
_LIST_TYPES = ("STRING", "VOID", "ARRAY<STRING>", "ARRAY<VOID>")
_TEXT_TYPES = ("STRING", "VOID")


def _person_keys_ok(v: Column) -> Column:
    return F.forall(F.coalesce(jsonv.keys(v), F.array()), lambda k: k.isin(*PERSON_KEYS))


def strict_validate(index_docs: DataFrame) -> DataFrame:
    """``(doc_id, indexed_at, valid, reason)`` for every stored row, repeats included.

    Rules, first failing wins: null_body; not_json (unparsable, or not an object);
    unknown_field (a top-level key outside the document fields, or a person key other
    than id and full_name); bad_type (a field whose JSON type the mapping rejects).
    Each field's type string is computed once and compared with the accepted ones.
    """
    d = spread(index_docs).select("doc_id", "indexed_at", "body",
                          jsonv.parse(F.col("body")).alias("_v"))
    d = d.select("*", jsonv.type_name(F.col("_v")).alias("_t"),
                 jsonv.keys(F.col("_v")).alias("_keys"),
                 *[jsonv.field(F.col("_v"), f).alias(f"_x_{f}") for f in DOCUMENT_FIELDS])
    d = d.select("*", *[jsonv.type_name(F.col(f"_x_{f}")).alias(f"_t_{f}")
                        for f in DOCUMENT_FIELDS])

    def t(f: str) -> Column:
        return F.col(f"_t_{f}")

    unknown = F.size(F.array_except(F.coalesce(F.col("_keys"), F.array()),
                                    F.array(*[F.lit(f) for f in DOCUMENT_FIELDS]))) > 0
    for f in PEOPLE_FIELDS:
        x = F.col(f"_x_{f}")
        nested = (F.when(jsonv.is_object(t(f)), ~_person_keys_ok(x))
                  .when(jsonv.is_array(t(f)),
                        F.exists(F.coalesce(jsonv.elements(x), F.array()),
                                 lambda e: ~_person_keys_ok(e)))
                  .otherwise(F.lit(False)))
        unknown = unknown | F.coalesce(nested, F.lit(False))

    ok = [t(f).isNull() | t(f).isin(*_TEXT_TYPES) for f in TEXT_FIELDS]
    ok.append(t("rating").isNull() | (t("rating") == "VOID") | jsonv.is_number(t("rating")))
    ok += [t(f).isNull() | t(f).isin(*_LIST_TYPES) for f in LIST_FIELDS]
    for f in PEOPLE_FIELDS:
        each_person = F.forall(F.coalesce(jsonv.elements(F.col(f"_x_{f}")), F.array()),
                               lambda e: jsonv.type_name(e).isin(*_PERSON_TYPES))
        ok.append(t(f).isNull() | (t(f) == "VOID") | t(f).isin(*_PERSON_TYPES)
                  | (jsonv.is_array(t(f)) & each_person))
    all_ok = F.lit(True)
    for c in ok:
        all_ok = all_ok & F.coalesce(c, F.lit(False))
    reason = (F.when(F.col("body").isNull(), "null_body")
              .when(~F.coalesce(jsonv.is_object(F.col("_t")), F.lit(False)), "not_json")
              .when(unknown, "unknown_field")
              .when(~all_ok, "bad_type"))
    return d.select("doc_id", "indexed_at", reason.isNull().alias("valid"),
                    reason.alias("reason"))


def index_lag(index_docs: DataFrame, filmwork: DataFrame) -> DataFrame:
    """Stored documents indexed before their film's last change, and by how much.

    ``(doc_id, indexed_at, updated_at, lag_us)`` over the current stored version of
    each id that is an existing film with a known change time. A NULL ``indexed_at``
    counts as never indexed and is reported with a NULL lag.
    """
    snap = index_snapshot(index_docs)
    films = filmwork.where(F.col("updated_at").isNotNull()).select(
        F.col("id").alias("doc_id"), "updated_at")
    joined = snap.join(films, "doc_id")
    return (joined.where(F.col("indexed_at").isNull()
                         | (F.col("indexed_at") < F.col("updated_at")))
            .select("doc_id", "indexed_at", "updated_at",
                    F.expr("timestampdiff(MICROSECOND, indexed_at, updated_at)")
                    .cast(LongType()).alias("lag_us")))


def write_audit(replies: DataFrame, index_docs: DataFrame) -> DataFrame:
    """Whether each document that the index confirmed as written is in it.

    One row per id, with its latest confirmed write: ``missing`` from the index, ``older``
    there than that write, or ``held``. Stored bodies are never read.
    """
    confirmed = (reply_items(parse_replies(replies)).where(F.col("doc_id").isNotNull() & ~F.col("failed"))
                 .groupBy("doc_id").agg(F.max(F.struct("sent_at", "reply_id", "run_id")).alias("w")))
    held = index_docs.groupBy("doc_id").agg(F.max("indexed_at").alias("indexed_at"),
                                            F.lit(True).alias("found"))
    return confirmed.join(held, "doc_id", "left").select(
        "doc_id", F.col("w.sent_at").alias("confirmed_at"), F.col("w.run_id").alias("run_id"), "indexed_at",
        F.when(F.col("found").isNull(), "missing")
        .when(F.col("indexed_at") >= F.col("w.sent_at"), "held").otherwise("older").alias("status"))
