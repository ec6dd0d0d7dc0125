"""One runnable query per corpus operator, each over a whole table of a data folder.

Every function takes (spark, folder) and returns a DataFrame; the operators in this package
do the work, and the queries reduce texts, spans and id lists to digests where those would
repeat the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.llm.byte_bpe import load_codec, load_ranks, round_trip
from starmart.llm.decontamination import contaminated_words
from starmart.llm.hard_negatives import hard_negatives
from starmart.llm.language import language_of, learn_profiles
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.page_text import page_texts
from starmart.llm.quality import learn_quality, quality_score, text_statistics
from starmart.llm.secrets import secret_spans
from starmart.llm.storage import saved
from starmart.llm.top_products import top_products
from starmart.llm.toxicity import learn_toxicity, toxic_passages
from starmart.llm.training_shards import write_shards
from starmart.llm.web_archive import archive_pages
from starmart.llm.whitening import whitened
from starmart.session import new_run_dir

RANKS_FILE = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(number: Column, folds: int) -> Column:
    """A stable fold of a row: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(number.cast("string").cast("binary")) % folds


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over three-word shingles at a similarity of 0.85."""
    return near_duplicates(table(spark, folder, "documents"), width=3, percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fifth of the labels stays out of the training."""
    measured = saved(table(spark, folder, "documents").select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        text_statistics(F.col("text")).alias("statistics")), "text-statistics")
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    forest = learn_quality(measured.where("NOT held_out").join(labels, "doc_id"))
    scored = measured.select("doc_id", "held_out", quality_score(F.col("statistics"), forest).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one quarter of the labels stays out of the training."""
    docs = table(spark, folder, "documents").withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    profiles = learn_profiles(docs.where("NOT held_out"))
    found = docs.select("doc_id", "held_out", language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, with the items that occur as one digest."""
    found = contaminated_words(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, all spans, and a digest of the three basic kinds."""
    basic = ("assign", "access", "hex")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds: str):
        return lambda span: span["kind"].isin(*kinds)

    spans = F.col("found")
    found = table(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    return found.select(
        "doc_id", *[F.size(F.filter(spans, of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in basic],
        F.sha2(written(F.filter(spans, of_kind(*basic))), 256).alias("base_sha256"),
        written(spans).alias("spans"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to token ids and back; ids and decoded bytes are returned as digests.

    ``tokenizer_dir`` holds the rank file and defaults to the environment's TOKENIZER_DIR.
    """
    codec = load_codec(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    coded = table(spark, folder, "documents").select("doc_id", round_trip(F.col("text"), codec).alias("coded"))
    return coded.select("doc_id", "coded.*")


def training_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as shards in training order; one row per token sequence with its slot."""
    ranks = load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return write_shards(table(spark, folder, "documents"), new_run_dir(spark, "training-shards"), ranks)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    return page_texts(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as WARC records and list what the archives hold."""
    return archive_pages(table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the four leading components, with unit variance.

    ``deviation`` is null where it passes 64 bits; ``deviation_exact`` always holds it.
    """
    found = whitened(table(spark, folder, "embeddings"), components=4)
    return found.withColumnRenamed("deviation", "deviation_exact").select(
        "vec_id", "component", "n", F.col("deviation_exact").try_cast("long").alias("deviation"), "whitened",
        "explained", "identity_error", "deviation_exact")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and passages of every document; one fifth of the labels stays out of the training."""
    docs = table(spark, folder, "documents").select("doc_id", "text", (fold(F.col("doc_id"), 5) == 0).alias("held_out"))
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    tagger = learn_toxicity(docs.where("NOT held_out").join(labels, "doc_id"))
    scored = docs.select("doc_id", "held_out", toxic_passages(F.col("text"), tagger).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", F.when(F.col("found.score") >= 0.5, 1).otherwise(0).alias("predicted"),
                         "found.passages")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh label is shifted, as a share of wrong labels."""
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, shifted)
