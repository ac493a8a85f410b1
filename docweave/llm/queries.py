"""The operators over the tables of one folder, each as ``query(spark, base) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm import (
    decontamination,
    divergence,
    line_dedup,
    nearest,
    packing,
    phrases,
    quality,
    secret_scan,
    simhash,
    token_files,
    toxicity,
    url_filter,
)
from docweave.llm.scratch import new_folder

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces with their place in 4,096-token sequences, and a checksum."""
    pieces = packing.token_pieces(_table(spark, base, "documents"), tokenizer_path(), end_id=2)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def training_sequences(docs: DataFrame) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a 4,096-token sequence."""
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_path(), end_id=2))


def token_id_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as flat token files, read them back, and give a checksum of each."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, base, "documents"), folder, tokenizer_path(), end_id=1)
    return token_files.read_token_files(spark, folder).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(_table(spark, base, "documents"), words=3, radius=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """The chance that each document is toxic, learnt from two thirds of the labelled ones."""
    scored = toxicity.score(_table(spark, base, "documents").select("doc_id", "text"),
                            toxicity_model(spark, base))
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


#: Texts with at least this chance of being toxic are rejected.
TOXIC = 0.7


def _held_out(key: str) -> Column:
    """Documents whose labels are kept for measuring, never for training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, base: str) -> toxicity.ToxicityModel:
    labels = _table(spark, base, "labels").where(~_held_out("doc_id")).select("doc_id", "toxic")
    return toxicity.train(_table(spark, base, "documents"), labels)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """The benchmark items that each document contains."""
    found = decontamination.find_items(_table(spark, base, "documents").select("doc_id", "text"),
                                       _table(spark, base, "benchmark"))
    return found.select("doc_id", F.explode("items").alias("found")).select(
        "doc_id", F.col("found.item").alias("item_id"), "found.containment")


def line_deduplication(spark: SparkSession, base: str) -> DataFrame:
    """All documents without later copies of passages that stand elsewhere."""
    return line_dedup.drop_repeated_lines(_table(spark, base, "documents"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest.nearest_neighbours(_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


#: Host, path and verdict of the rules for crawled pages.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each crawled page's url is blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, base, "pages").select("page_id", "url"), rules).drop("url")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """The secrets in each document; a document is a repository, and its source the owner."""
    found = secret_scan.scan_secrets(_table(spark, base, "documents"), owner="source", repository="doc_id")

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.NAMED),
        F.sha2(listed(of(*secret_scan.NAMED)).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["example"])).cast("long").alias("n_examples"))


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """Per source, how far its language differs from that of others, and its ten most typical terms."""
    return divergence.source_divergence(_table(spark, base, "documents"))


def text_quality(spark: SparkSession, base: str) -> DataFrame:
    """Which documents to keep: not too short, too repetitive or incompressible."""
    found = quality.compression_quality(_table(spark, base, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & F.col("verdict").isin("good", "short")).alias("kept"),
                        "ratio", "verdict")


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """Each language's 2,000 phrases whose words are most often found together."""
    return phrases.collocations(_table(spark, base, "documents"))
