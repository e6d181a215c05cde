"""Find evaluation passages inside documents.

Every evaluation item is cut into windows of consecutive words. A window can only
occur where its rarest word occurs, so one word per window, chosen by its
frequency in the documents, is all that is joined. Each meeting fixes where the
window would have to start; it is kept if that place lies inside the document
and the words there equal the window's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import BROADCAST_BYTES, broadcast_if_small, cut, read_table, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words are runs of ASCII letters, digits and all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text in their written case; null for a null text."""
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def _word_key(word: Column) -> Column:
    """Equal for words that differ only in case; a few others may collide and are told apart later."""
    return F.xxhash64(F.lower(word))


def item_windows(items: DataFrame, item_key: str, text: str, window: int) -> DataFrame:
    """Every window of every item: ``item``, ``window_text`` and ``words``.

    An item shorter than a window is one window; an item without words has none.
    """
    split = items.select(F.col(item_key).alias("item"), words_of(F.translate(text, UPPER, LOWER)).alias("all_words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all_words") - window + 1, F.lit(1)))
    return (
        split.where(F.size("all_words") > 0)
        .select("item", "all_words", F.explode(starts).alias("start"))
        .select("item", F.slice("all_words", F.col("start"), window).alias("words"))
        .select("item", F.array_join("words", " ").alias("window_text"), "words")
        .distinct()
    )


def _covered(spans: Column) -> Column:
    """Number of words inside any of the spans."""

    def add(state: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        new = F.greatest(end - F.greatest(span["start"], state["end"]), F.lit(0))
        return F.struct((state["words"] + new).alias("words"), F.greatest(end, state["end"]).alias("end"))

    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), add, lambda state: state["words"])


def contamination(
    documents: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = 13,
) -> DataFrame:
    """Count the words of each document that lie inside an occurrence of an item's window.

    Returns ``key``, ``n_words``, ``n_hit`` and ``items`` (keys of the items with an
    occurring window, as sorted strings), one row per input row. Null and empty
    texts have no words. Rows that repeat a key are judged each by its own text.
    Without items nothing is hit; items with a null key count as one item named "null".
    """
    rows = documents.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_print"), words_of(F.col(text)).alias("_words"))
    # The outer form keeps Spark from splitting every text once more just to test for words.
    tokens = rows.select("_key", "_print", "_words", F.posexplode_outer("_words").alias("_at", "_word"))

    windows = stored(item_windows(items, item_key, item_text, window))
    members = windows.select(F.xxhash64("window_text").alias("window"), F.coalesce(F.col("item").cast("string"), F.lit("null")).alias("item"))
    distinct_windows = windows.select("window_text", "words").distinct()
    item_words = distinct_windows.select("window_text", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
    item_words = item_words.withColumn("token", _word_key(F.col("word")))
    vocabulary = stored(item_words.select("token").distinct())
    frequency = tokens.select(_word_key(F.col("_word")).alias("token")).join(broadcast_if_small(vocabulary, 16 * vocabulary.count()), "token").groupBy("token").count()
    index = stored(
        item_words.join(frequency, "token")  # a window with a word that no document has cannot occur
        .groupBy("window_text", "length")
        .agg(F.min(F.struct("count", "token", "offset")).alias("rarest"), F.count("*").alias("found"))
        .where("found = length")
        .select("window_text", "length", "rarest.token", "rarest.offset")
    )
    start = F.col("_at") - F.col("offset")
    passage = F.array_join(F.slice("_words", start + 1, F.col("length")), " ")

    def meetings(part: DataFrame) -> DataFrame:
        same_word = _word_key(F.col("_word")) == F.col("token")
        inside = (start >= 0) & (start + F.col("length") <= F.size("_words"))
        same_text = F.translate(passage, UPPER, LOWER) == F.col("window_text")
        return tokens.join(part, same_word & inside & same_text).select(
            "_key", "_print", start.alias("start"), "length", F.xxhash64("window_text").alias("window")
        )

    # A word meets the index together with its whole text, which must not be shuffled once per word. The
    # index therefore goes to the documents, in as many blocks as its size asks for.
    n_blocks = 1 + 256 * index.count() // BROADCAST_BYTES
    blocks = [index.where(F.pmod(F.xxhash64("window_text"), F.lit(n_blocks)) == block) for block in range(n_blocks)]
    hits = (
        reduce(DataFrame.unionByName, (meetings(F.broadcast(block)) for block in blocks))
        .groupBy("_key", "_print")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("window").alias("windows"))
    )
    hits = cut(hits.select("_key", "_print", _covered(F.col("spans")).alias("n_hit"), "windows"))
    found = (
        hits.select("_key", "_print", "n_hit", F.explode("windows").alias("window"))
        .join(members, "window")
        .groupBy("_key", "_print", "n_hit")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    counted = rows.select("_key", "_print", F.coalesce(F.greatest(F.size("_words"), F.lit(0)), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(found, _same(counted, found), "left").select(
        counted["_key"].alias(key),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _same(left: DataFrame, right: DataFrame) -> Column:
    return left["_key"].eqNullSafe(right["_key"]) & (left["_print"] == right["_print"])


def contaminated() -> Column:
    """A document is contaminated if windows cover at least a twentieth of its words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the documents that no evaluation item contaminates, all columns unchanged.

    Rows that share a key go together if one of them is contaminated.
    """
    found = contamination(documents, items, key, text).where(contaminated()).select(F.col(key).alias("_bad")).distinct()
    return documents.join(found, documents[key].eqNullSafe(found["_bad"]), "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of 13 words in every document, and whether they contaminate it."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
