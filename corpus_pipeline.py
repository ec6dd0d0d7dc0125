"""Clean a corpus for language-model training: five stages, each written before the next starts.

Each stage takes (spark, docs, data_folder) and returns documents with the columns it was
given; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.byte_bpe import checked_ids, load_codec
from starmart.llm.decontamination import contaminated_words
from starmart.llm.language import UNDETERMINED, language_of, learn_profiles
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.queries import RANKS_FILE, table
from starmart.llm.secrets import masked, secret_spans
from starmart.llm.storage import saved


LEAST_LANGUAGE_SCORE = 0.3


def keep_identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set every document's language from its text, and drop documents whose text fits no language.

    Those are texts without any letter, and fragments or endless repeats that score less than
    ``LEAST_LANGUAGE_SCORE``.  Languages are learnt from the documents that name theirs; if
    none does, every document with letters stays, without a language.
    """
    profiles = learn_profiles(docs)
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    if not profiles.names:
        return lettered
    scanned = lettered.withColumn("lang", language_of(F.col("text"), profiles))
    return scanned.where((F.col("lang.lang") != UNDETERMINED) & (F.col("lang.score") >= LEAST_LANGUAGE_SCORE)).withColumn(
        "lang", F.col("lang.lang"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Ids are meant to be unique: rows that repeat one stay or go together.
    """
    dropped = near_duplicates(docs, width=5, percent=80).where("NOT kept").select("doc_id")
    return docs.join(saved(dropped, "near-dropped"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; the text decides, so ids may be null or repeated."""
    known = docs.withColumn("text_digest", F.sha2("text", 256))
    found = contaminated_words(known, table(spark, folder, "benchmark"), id_col="text_digest").where("n_hit > 0")
    return known.join(saved(found.select("text_digest"), "contaminated"), "text_digest", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret by a mask; all documents stay, and ``n_chars`` follows the new text."""
    scanned = docs.withColumn("text", F.struct("text", secret_spans(F.col("text")).alias("spans")))
    clean = scanned.withColumn("text", masked(F.col("text.text"), F.col("text.spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, with whether they decode to exactly that text."""
    codec = load_codec(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    coded = docs.select("doc_id", "lang", "source", checked_ids(F.col("text"), codec).alias("coded"))
    return coded.select("doc_id", "lang", "source", F.size("coded.token_ids").cast("long").alias("n_tokens"),
                        "coded.token_ids", "coded.decodes_exactly")


STAGES = [
    ("language identification", keep_identified_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret masking", mask_secrets),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the folder's documents; each result is written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
