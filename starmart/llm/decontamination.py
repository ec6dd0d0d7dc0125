"""Benchmark passages in training texts, found through a positional inverted index.

The index holds, for each term, the documents and word positions where it stands.  A phrase
is looked up by its rarest terms: each list is shifted by the term's place in the phrase, so
that equal entries of all lists are places where the phrase may begin.  Everything here is
DataFrame functions; the planner broadcasts the benchmark side only while it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from starmart.llm.storage import saved

WINDOW = 10
ANCHORS = 2
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII characters other than digits and lower-case letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, A-Z as a-z."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), _BETWEEN), lambda word: word != "")


def build_index(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Postings (term, doc_id, positions) of ``docs`` (doc_id, text), written to the shared folder.

    ``terms`` (term) limits the index to those terms; positions count words from 0.  Rows that
    repeat an id share one posting per term, with each position once.
    """
    places = docs.select("doc_id", F.posexplode(words_of(F.col("text"))).alias("position", "term"))
    if terms is not None:
        places = places.join(terms.select("term").distinct(), "term")
    return saved(places.groupBy("term", "doc_id").agg(F.array_sort(F.collect_set("position")).alias("positions")),
                 "term-postings")


def _terms(phrases: DataFrame) -> DataFrame:
    return phrases.select("phrase_id", F.size("words").alias("length"), F.posexplode("words").alias("place", "term"))


def rarest_terms(phrases: DataFrame, frequencies: DataFrame, anchors: int = ANCHORS) -> DataFrame:
    """The ``anchors`` places of each phrase (phrase_id, words) whose terms are rarest.

    A phrase with a term that ``frequencies`` (term, n) lacks occurs nowhere and is left out.
    """
    ranked = _terms(phrases).join(frequencies, "term", "left").groupBy("phrase_id").agg(
        F.min(F.coalesce("n", F.lit(0))).alias("least"),
        F.slice(F.array_sort(F.collect_list(F.struct("n", "place", "term"))), 1, anchors).alias("rarest"))
    return ranked.where("least > 0").select("phrase_id", F.size("rarest").alias("needed"),
                                            F.explode("rarest").alias("anchor")).select(
        "phrase_id", "needed", "anchor.place", "anchor.term")


def possible_starts(index: DataFrame, anchors: DataFrame) -> DataFrame:
    """Places (doc_id, phrase_id, start) where all anchor terms of a phrase stand as in the phrase."""
    shifted = index.join(anchors, "term").select(
        "doc_id", "phrase_id", "needed", F.explode("positions").alias("position"), "place").select(
        "doc_id", "phrase_id", "needed", (F.col("position") - F.col("place")).alias("start")).where("start >= 0")
    return shifted.groupBy("doc_id", "phrase_id", "start", "needed").agg(F.count("*").alias("met")).where(
        "met = needed").select("doc_id", "phrase_id", "start")


def phrase_matches(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Exact occurrences (doc_id, phrase_id, start) from an index that holds every phrase term."""
    every = _terms(phrases).withColumn("needed", F.col("length")).drop("length")
    return possible_starts(index, every)


def proximity_matches(index: DataFrame, phrases: DataFrame, within: int) -> DataFrame:
    """Documents (doc_id, phrase_id, start) with all distinct phrase terms inside ``within`` words.

    The order of the terms does not matter.  ``start`` is the first such place: the position
    of a phrase term from which the next ``within`` words hold all of them.
    """
    wanted = _terms(phrases).select("phrase_id", "term").distinct()
    needed = wanted.groupBy("phrase_id").agg(F.count("*").alias("needed"))
    places = index.join(wanted, "term").select("doc_id", "phrase_id", "term", F.explode("positions").alias("position"))
    reached = places.select("doc_id", "phrase_id", "term", "position", F.explode(
        F.sequence(F.greatest(F.lit(0), F.col("position") - (within - 1)), "position")).alias("start"))
    return (reached.groupBy("doc_id", "phrase_id", "start").agg(F.countDistinct("term").alias("met"))
            .join(needed, "phrase_id").where("met = needed")
            .join(places.select("doc_id", "phrase_id", F.col("position").alias("start")).distinct(),
                  ["doc_id", "phrase_id", "start"])
            .groupBy("doc_id", "phrase_id").agg(F.min("start").alias("start")))


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct word windows (phrase_id, words, items) of the benchmark items.

    An item of fewer than ``window`` words, but not none, is one window.  ``items`` are the
    ids that share the window.
    """
    words = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (window - 1)))
    return (words.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), F.lit(window)).alias("words"))
            .groupBy("words").agg(F.collect_set("item_id").alias("items"))
            .select(F.sha2(F.array_join("words", " "), 256).alias("phrase_id"), "words", "items"))


def contaminated_words(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Find benchmark windows in every whole text.

    Returns one row per document: the id column, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window) and ``item_ids`` (sorted as strings) of the items that occur.
    Null, empty and wordless texts have no words and no hits; null and wordless items have
    no windows; items that repeat each other are all reported.  Every row is judged by its own
    text, also if its id is null or repeated.  Other columns are not read, and an empty
    benchmark leaves every document clean.
    """
    # The index knows texts by their hash; should two share one, each is still held against all candidates.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("doc_id"))
    windows = saved(item_windows(benchmark.select(F.col(item_col).cast("string").alias("item_id"),
                                                  F.col(item_text_col).alias("text")), window), "benchmark-windows")
    terms = saved(windows.select(F.explode("words").alias("term")).distinct(), "benchmark-terms")
    frequencies = saved(texts.select(F.explode(words_of(F.col("text"))).alias("term")).join(terms, "term")
                        .groupBy("term").agg(F.count("*").alias("n")), "term-frequencies")
    anchors = saved(rarest_terms(windows, frequencies), "window-anchors")
    index = build_index(texts, anchors.select("term"))
    candidates = (possible_starts(index, anchors).join(windows, "phrase_id")
                  .groupBy("doc_id").agg(F.collect_list(F.struct("start", "words", "items")).alias("candidates")))
    # The one-element array binds the words once, however many candidates are held against them.
    checked = F.transform(F.array(words_of(F.col("text"))), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.filter(F.coalesce("candidates", F.expr("array()")), lambda one: F.slice(
            words, one["start"] + 1, F.size(one["words"])) == one["words"]).alias("found")))[0]
    found = F.col("checked.found")
    places = F.transform(found, lambda one: F.sequence(one["start"], one["start"] + F.size(one["words"]) - 1))
    return texts.join(candidates, "doc_id", "left").select("id", checked.alias("checked")).select(
        F.col("id").alias(id_col), "checked.n_words",
        F.size(F.array_distinct(F.flatten(places))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda one: one["items"])))).alias("item_ids"))
