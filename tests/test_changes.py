"""Change detection checked against brute force on the driver over small tables."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import data_dir
from docweave.operators.changes import ordered_sequence
from docweave.plans import changes


def _brute_late(path):
    rows = pq.read_table(path, columns=["id", "updated_at"]).to_pylist()
    out, best = {}, None
    for r in rows:
        ts = r["updated_at"]
        if ts is None:
            continue
        if best is not None and ts < best:
            out[r["id"]] = (ts, int((best - ts) / dt.timedelta(microseconds=1)))
        best = ts if best is None else max(best, ts)
    return out


def test_late_changes_match_brute_force(spark):
    base = data_dir("sf0.01")
    got = {(r["source"], r["id"]): (r["updated_at"], r["lag_us"])
           for r in changes.late_changes(spark, base).collect()}
    want = {}
    for s in ("filmwork", "person"):
        for k, v in _brute_late(f"{base}/{s}.parquet").items():
            want[(s, k)] = v
    assert got == want and want


def test_late_changes_across_chunks(spark):
    from docweave.operators.changes import late_rows
    from docweave.sources import Catalog
    base = data_dir("sf0.01")
    small = late_rows(Catalog(spark, base).table("filmwork"), chunk_rows=37)
    big = late_rows(Catalog(spark, base).table("filmwork"))
    assert sorted(small.collect()) == sorted(big.collect())


def test_ordered_sequence_with_ties(spark):
    # Made-up changes where many rows share one stamp; numbering must still follow
    # (updated_at, id) exactly.
    stamp = dt.datetime(2026, 1, 1)
    rows = [("a", f"{i:05d}", stamp if i % 3 else stamp + dt.timedelta(seconds=i % 7))
            for i in range(3000)] + [("b", f"{i:05d}", stamp) for i in range(50)]
    df = spark.createDataFrame(rows, "source string, id string, updated_at timestamp_ntz")
    got = {(r["source"], r["id"]): r["seq"]
           for r in ordered_sequence(df, "source", ["updated_at", "id"], 13).collect()}
    for src in ("a", "b"):
        ordered = sorted((r for r in rows if r[0] == src), key=lambda r: (r[2], r[1]))
        assert [got[(src, r[1])] for r in ordered] == list(range(1, len(ordered) + 1))


def test_approx_affected_within_five_percent(spark):
    base = data_dir("sf0.01")
    exact = changes.affected_films(spark, base)
    counts = exact.agg(F.count_if("by_film").alias("filmwork"),
                       F.count_if("by_person").alias("person"),
                       F.count_if("by_genre").alias("genre"),
                       F.count(F.lit(1)).alias("all")).first().asDict()
    for r in changes.approx_affected_films(spark, base).collect():
        want = counts[r["source"]]
        assert abs(r["films"] - want) <= 0.05 * want


def test_changed_rows_filter_reaches_the_scan(spark):
    plan = changes.changed_films(spark, data_dir("sf0.01"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at," in plan



def test_ordered_sequence_with_sampled_bounds(spark):
    # Enough rows per partition that range bounds come from a sample, not every row;
    # only 1,000 distinct stamps, so ties are split by id across partitions.
    from pyspark.sql import Window
    df = spark.range(0, 400_000, numPartitions=8).select(
        F.lit("s").alias("source"), F.format_string("%07d", "id").alias("id"),
        F.expr("timestamp_ntz'2026-01-01 00:00:00' + "
               "make_interval(0, 0, 0, 0, 0, 0, cast(id % 1000 as decimal(18, 6)))")
        .alias("updated_at"))
    seq = ordered_sequence(df, "source", ["updated_at", "id"], 16)
    want = F.row_number().over(Window.partitionBy("source").orderBy("updated_at", "id"))
    assert seq.withColumn("want", want).where(F.col("seq") != F.col("want")).count() == 0
    assert seq.count() == 400_000


def test_late_changes_need_a_file_source(spark):
    import pytest
    from docweave.operators.changes import late_rows
    df = spark.createDataFrame([("a", dt.datetime(2026, 1, 1))], "id string, updated_at timestamp_ntz")
    with pytest.raises(ValueError):
        late_rows(df)
