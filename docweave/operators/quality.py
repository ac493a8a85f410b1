"""Data-quality audits of the catalogue and the saved sync state.

Each audit is one aggregation; bridge rows are pre-aggregated by their full key
before any join, so repeated links and hot keys ship one row per distinct link.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from docweave.operators.documents import DOCUMENT_ROLES
from docweave.operators.partitioning import small_dimension
from docweave.sources.state import SOURCES


def _exists(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(F.col("id").alias(key)).distinct().withColumn(flag, F.lit(True))


def dangling_links(filmwork: DataFrame, person: DataFrame, genre: DataFrame, career: DataFrame,
                   persons_filmworks: DataFrame, genres_filmworks: DataFrame) -> DataFrame:
    """Bridge rows pointing at missing films, people, genres or roles, counted per distinct row."""
    pf = (persons_filmworks.groupBy("filmwork_id", "person_id", "role_id")
          .agg(F.count(F.lit(1)).alias("links"))
          .join(_exists(filmwork, "filmwork_id", "f_ok"), "filmwork_id", "left")
          .join(_exists(person, "person_id", "p_ok"), "person_id", "left")
          .join(small_dimension(_exists(career, "role_id", "r_ok")), "role_id", "left"))
    pf_problems = F.array(
        F.when(F.col("f_ok").isNull(), F.lit("missing_film")),
        F.when(F.col("p_ok").isNull(), F.lit("missing_person")),
        F.when(F.col("role_id").isNotNull() & F.col("r_ok").isNull(), F.lit("missing_role")),
        F.when(F.col("role_id").isNull(), F.lit("null_role")))
    pf_out = pf.select(F.lit("persons_filmworks").alias("bridge"), "filmwork_id",
                       F.col("person_id").alias("other_id"), "role_id", "links",
                       F.explode(pf_problems).alias("problem"))
    gf = (genres_filmworks.groupBy("filmwork_id", "genre_id")
          .agg(F.count(F.lit(1)).alias("links"))
          .join(_exists(filmwork, "filmwork_id", "f_ok"), "filmwork_id", "left")
          .join(small_dimension(_exists(genre, "genre_id", "g_ok")), "genre_id", "left"))
    gf_problems = F.array(
        F.when(F.col("f_ok").isNull(), F.lit("missing_film")),
        F.when(F.col("g_ok").isNull(), F.lit("missing_genre")))
    gf_out = gf.select(F.lit("genres_filmworks").alias("bridge"), "filmwork_id",
                       F.col("genre_id").alias("other_id"),
                       F.lit(None).cast(StringType()).alias("role_id"), "links",
                       F.explode(gf_problems).alias("problem"))
    return (pf_out.unionByName(gf_out).where(F.col("problem").isNotNull())
            .select("bridge", "filmwork_id", "other_id", "role_id", "problem",
                    F.col("links").cast(LongType()).alias("links")))


def duplicate_links(persons_filmworks: DataFrame, genres_filmworks: DataFrame) -> DataFrame:
    """Bridge rows stored more than once, with their number of copies."""
    pf = (persons_filmworks.groupBy("filmwork_id", "person_id", "role_id")
          .agg(F.count(F.lit(1)).alias("copies"))
          .select(F.lit("persons_filmworks").alias("bridge"), "filmwork_id",
                  F.col("person_id").alias("other_id"), "role_id", "copies"))
    gf = (genres_filmworks.groupBy("filmwork_id", "genre_id")
          .agg(F.count(F.lit(1)).alias("copies"))
          .select(F.lit("genres_filmworks").alias("bridge"), "filmwork_id",
                  F.col("genre_id").alias("other_id"),
                  F.lit(None).cast(StringType()).alias("role_id"), "copies"))
    return pf.unionByName(gf).where(F.col("copies") >= 2)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")


def squeeze_space(c: Column) -> Column:
    """Make every run of Unicode white space one space, then strip the ends."""
    return strip_space(F.regexp_replace(c, r"\p{IsWhite_Space}+", " "))


def genre_name_variants(genre: DataFrame, genres_filmworks: DataFrame) -> DataFrame:
    """Genre names equal after trimming and lower-casing, shared by two or more ids."""
    g = genre.where(F.col("name").isNotNull()).select(
        "id", "name", F.lower(strip_space(F.col("name"))).alias("norm_name"))
    groups = (g.groupBy("norm_name")
              .agg(F.array_sort(F.collect_set("id")).alias("genre_ids"),
                   F.array_sort(F.collect_set("name")).alias("names"))
              .where(F.size("genre_ids") >= 2))
    links = (genres_filmworks.groupBy("genre_id").agg(F.count(F.lit(1)).alias("n"))
             .join(g.select(F.col("id").alias("genre_id"), "norm_name"), "genre_id")
             .groupBy("norm_name").agg(F.sum("n").alias("links")))
    return (groups.join(links, "norm_name", "left")
            .select("norm_name", "genre_ids", "names",
                    F.coalesce("links", F.lit(0)).cast(LongType()).alias("links")))


def namesakes(person: DataFrame, persons_filmworks: DataFrame) -> DataFrame:
    """People whose names match after normalising case and white space."""
    p = (person.select("id", F.lower(squeeze_space(F.col("full_name"))).alias("norm_name"))
         .where(F.col("norm_name").isNotNull() & (F.col("norm_name") != "")))
    groups = (p.groupBy("norm_name")
              .agg(F.count(F.lit(1)).alias("persons"),
                   F.array_sort(F.collect_list("id")).alias("person_ids"))
              .where(F.col("persons") >= 2))
    members = p.join(groups.select("norm_name"), "norm_name", "left_semi")
    # Credits are counted per person first (partial aggregation on the map side), so
    # a person holding a large share of all credits sends one row, not all of them.
    credits = (persons_filmworks.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
               .join(members.select(F.col("id").alias("person_id"), "norm_name"), "person_id")
               .groupBy("norm_name").agg(F.sum("n").alias("credits")))
    return (groups.join(credits, "norm_name", "left")
            .select("norm_name", F.col("persons").cast(LongType()), "person_ids",
                    F.coalesce("credits", F.lit(0)).cast(LongType()).alias("credits")))


def credits_by_role(career: DataFrame, persons_filmworks: DataFrame,
                    roles: tuple[str, ...] = DOCUMENT_ROLES) -> DataFrame:
    """Credit volume per role id and whether the role reaches documents."""
    used = persons_filmworks.groupBy("role_id").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_distinct("filmwork_id").alias("films"),
        F.count_distinct("person_id").alias("people"))
    roles_df = career.select(F.col("id").alias("cid"), F.col("name").alias("role_name"))
    joined = used.join(roles_df, used["role_id"] == roles_df["cid"], "full_outer")
    return joined.select(
        F.coalesce("role_id", "cid").alias("role_id"), "role_name",
        F.coalesce("links", F.lit(0)).cast(LongType()).alias("links"),
        F.coalesce("films", F.lit(0)).cast(LongType()).alias("films"),
        F.coalesce("people", F.lit(0)).cast(LongType()).alias("people"),
        F.coalesce(F.col("role_name").isin(*roles), F.lit(False)).alias("in_document"))


def duplicate_titles(filmwork: DataFrame) -> DataFrame:
    """Exact titles held by two or more films."""
    return (filmwork.where(F.col("title").isNotNull())
            .groupBy("title")
            .agg(F.count(F.lit(1)).alias("films"), F.array_sort(F.collect_list("id"))
                 .alias("film_ids"))
            .where(F.col("films") >= 2))


def state_audit(sync_state: DataFrame, sources=SOURCES) -> DataFrame:
    """Problems in the saved sync state, one row per (run_id, source, problem)."""
    null_wm = (sync_state.where(F.col("watermark").isNull())
               .groupBy("run_id", "source").agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("problem", F.lit("null_watermark")))
    repeated = (sync_state.groupBy("run_id", "source", "watermark", "committed_at")
                .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                .groupBy("run_id", "source").agg(F.sum("n").alias("rows"))
                .withColumn("problem", F.lit("repeated_row")))
    # Greatest earlier watermark per source: aggregate per (source, run_id,
    # committed_at) first, so rows sharing that key are not "earlier" than each other.
    keyed = (sync_state.where(F.col("watermark").isNotNull())
             .groupBy("source", "run_id", "committed_at")
             .agg(F.max("watermark").alias("kmax")))
    earlier = Window.partitionBy("source").orderBy("run_id", "committed_at").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = keyed.select("source", "run_id", "committed_at",
                         F.max("kmax").over(earlier).alias("prior_max"))
    regression = (sync_state.where(F.col("watermark").isNotNull())
                  .join(prior, ["source", "run_id", "committed_at"])
                  .where(F.col("watermark") < F.col("prior_max"))
                  .groupBy("run_id", "source").agg(F.count(F.lit(1)).alias("rows"))
                  .withColumn("problem", F.lit("regression")))
    runs = sync_state.select("run_id").distinct()
    expected = runs.select("run_id", F.explode(F.array(*[F.lit(s) for s in sources]))
                           .alias("source"))
    skipped = (expected.join(sync_state.select("run_id", "source"), ["run_id", "source"],
                             "left_anti")
               .select("run_id", "source", F.lit(0).cast(LongType()).alias("rows"),
                       F.lit("skipped_source").alias("problem")))
    unknown = (sync_state.where(~F.coalesce(F.col("source").isin(*sources), F.lit(False)))
               .groupBy("run_id", "source").agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("problem", F.lit("unknown_source")))
    out = null_wm.unionByName(repeated).unionByName(regression).unionByName(skipped) \
        .unionByName(unknown)
    return out.select("run_id", "source", "problem", F.col("rows").cast(LongType()))


def document_quality_report(docs: DataFrame, filmwork: DataFrame, person: DataFrame,
                            genre: DataFrame, persons_filmworks: DataFrame,
                            genres_filmworks: DataFrame) -> DataFrame:
    """Counts of the cases the sync treats specially, one row per check."""
    people = F.concat(F.coalesce("actors", F.array()), F.coalesce("writers", F.array()),
                      F.coalesce("directors", F.array()))
    d = docs.agg(
        F.count(F.lit(1)).alias("films"),
        F.count_if(F.col("genres").isNull()).alias("no_genre"),
        F.count_if(F.col("rating").isNull()).alias("rating_null"),
        F.count_if(F.col("actors").isNull()).alias("no_actors"),
        F.count_if(F.col("writers").isNull()).alias("no_writers"),
        F.count_if(F.col("directors").isNull()).alias("no_directors"),
        F.sum(F.size(F.filter(people, lambda p: p["full_name"].isNull()))).alias(
            "nameless_people"),
        F.count_if(F.size(F.array_distinct("genres")) < F.size("genres")).alias(
            "repeated_genre"))
    f = filmwork.agg(F.count_if(F.col("rating") == 0).alias("rating_zero"),
                     F.count_if(F.col("updated_at").isNull()).alias("untracked_films"))
    p = person.agg(F.count_if(F.col("updated_at").isNull()).alias("untracked_people"))
    g = genre.agg(F.count_if(F.col("updated_at").isNull()).alias("untracked_genres"))
    film_ids = _exists(filmwork, "filmwork_id", "f_ok")
    pf = (persons_filmworks.groupBy("filmwork_id", "person_id").agg(F.count(F.lit(1)).alias("n"))
          .join(film_ids, "filmwork_id", "left")
          .join(_exists(person, "person_id", "p_ok"), "person_id", "left")
          .agg(F.sum(F.when(F.col("f_ok").isNull() | F.col("p_ok").isNull(), F.col("n")))
               .alias("dangling_credits")))
    gf = (genres_filmworks.groupBy("filmwork_id", "genre_id").agg(F.count(F.lit(1)).alias("n"))
          .join(film_ids, "filmwork_id", "left")
          .join(small_dimension(_exists(genre, "genre_id", "g_ok")), "genre_id", "left")
          .agg(F.sum(F.when(F.col("f_ok").isNull() | F.col("g_ok").isNull(), F.col("n")))
               .alias("dangling_genre_links")))
    # Each aggregate is unpacked once, so that its tables are not read again per check.
    return reduce(DataFrame.unionByName, map(_check_rows, (d, f, p, g, pf, gf)))


def _check_rows(one_row: DataFrame) -> DataFrame:
    """Turn the columns of a one-row aggregate into ``(check, count)`` rows."""
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"),
                 F.coalesce(F.col(c), F.lit(0)).cast(LongType()).alias("count"))
        for c in one_row.columns])).alias("r")).select("r.*")


# Bridge columns whose values can concentrate links: (bridge, key column).
SKEW_KEYS = (("persons_filmworks", "person_id"), ("persons_filmworks", "filmwork_id"),
             ("genres_filmworks", "genre_id"), ("genres_filmworks", "filmwork_id"))


def link_skew(persons_filmworks: DataFrame, genres_filmworks: DataFrame, k: int = 10,
              salt_buckets: int = 64) -> DataFrame:
    """The ``k`` heaviest values of each bridge key column and their share of its rows.

    Shows which people, genres or films concentrate links (and so tasks) before a
    join on that column. Counts are partial aggregates; the ranking is salted in two
    stages so no task ranks every value of a column; ties go to the lower value.
    """
    tables = {"persons_filmworks": persons_filmworks, "genres_filmworks": genres_filmworks}
    counts, totals = [], []
    for bridge, key in SKEW_KEYS:
        per_value = (tables[bridge].groupBy(F.col(key).alias("value"))
                     .agg(F.count(F.lit(1)).alias("links"))
                     .select(F.lit(bridge).alias("bridge"), F.lit(key).alias("key"),
                             "value", "links"))
        counts.append(per_value)
        totals.append(tables[bridge].agg(F.count(F.lit(1)).alias("total"))
                      .select(F.lit(bridge).alias("bridge"), F.lit(key).alias("key"), "total"))
    all_counts = counts[0]
    for c in counts[1:]:
        all_counts = all_counts.unionByName(c)
    all_totals = totals[0]
    for t in totals[1:]:
        all_totals = all_totals.unionByName(t)
    order = [F.col("links").desc(), F.col("value").asc()]
    local = (all_counts.withColumn("_b", F.pmod(F.xxhash64("value"), F.lit(salt_buckets)))
             .withColumn("_r", F.row_number().over(
                 Window.partitionBy("bridge", "key", "_b").orderBy(*order)))
             .where(F.col("_r") <= k))
    top = (local.withColumn("rank", F.row_number().over(
               Window.partitionBy("bridge", "key").orderBy(*order)))
           .where(F.col("rank") <= k))
    return (top.join(all_totals, ["bridge", "key"])
            .select("bridge", "key", F.col("rank").cast("int"), "value",
                    F.col("links").cast(LongType()),
                    (F.col("links") / F.col("total")).alias("share")))
