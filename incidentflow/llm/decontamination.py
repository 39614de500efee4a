"""Benchmark texts inside training documents, found as a prefix-filtered set join.

A benchmark item occurs where all words of one of its windows stand in a document. All of
them must be there, so it is enough to look for the rarest: windows are indexed by the word
that the corpus has least, documents are searched for these words only, and the window's
length and the word's position in it say which words of the document to compare.

Everything is DataFrame functions; texts are read where they lie and never shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
#: Words listed in a filter at most. With more, the join alone finds what matches.
LISTED = 50_000
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of ``text`` with A-Z in lower case: digits, letters and all non-ASCII characters.
    Null has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(plain, NO_WORD), lambda word: word != "")


def one_of(listed: list[str] | None, word: Column) -> Column:
    """Whether ``word`` is listed; always true without a list. Words hold no quotes or backslashes."""
    if listed is None:
        return F.lit(True)
    if not listed:
        return F.lit(False)
    return F.coalesce(word, F.lit("")).isin(listed)


def listed(rows: DataFrame) -> list[str] | None:
    """The distinct words of ``rows`` if there are few enough to list."""
    found = [row.word for row in rows.select("word").distinct().limit(LISTED + 1).collect()]
    return found if len(found) <= LISTED else None


def rarest_words(items: DataFrame, documents: DataFrame, window: int) -> DataFrame:
    """Each window of the items with its rarest word: (item, window, word, offset)."""
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))).alias("start")
    windows = items.where(F.size("words") > 0).select("item", "words", starts)
    windows = windows.select("item", F.slice("words", F.col("start") + 1, F.lit(window)).alias("window")).distinct()
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    known = listed(vocabulary)
    counts = (
        documents.select(F.explode(F.filter("words", lambda word: one_of(known, word))).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    if known is None:
        counts = counts.join(vocabulary, "word", "left_semi")
    positions = windows.select("item", "window", F.posexplode("window").alias("offset", "word")).join(counts, "word", "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("rarest")
    return positions.groupBy("item", "window").agg(rarest).select("item", "window", "rarest.word", "rarest.offset")


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit`` (words inside an occurrence of a window of
    ``window`` consecutive item words, or of a whole shorter item) and ``items`` (sorted ids, as
    text, of the items that occur), which replace columns of those names.

    Null and empty texts have no words and no hits, items without words never occur, and
    repeated rows are judged each. Columns other than the text pass through, the text does not.
    """
    kept = [F.col(name) for name in documents.columns if name not in (text, "n_words", "n_hit", "items")]
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("kept"), words(F.col(text)).alias("words"))
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), words(F.col(item_text)).alias("words"))
    windows = rarest_words(items, rows, window).persist()
    known = listed(windows)
    marked = F.filter(F.transform("words", lambda word, at: F.struct(word.alias("word"), at.alias("at"))), lambda x: one_of(known, x["word"]))
    # Around a rare word lie the words of every window that it can be in.
    around = F.transform(
        marked,
        lambda x: F.struct(
            x["word"].alias("word"),
            x["at"].alias("at"),
            F.slice("words", F.greatest(x["at"] - window + 2, F.lit(1)), F.lit(2 * window - 1)).alias("near"),
        ),
    )
    found = rows.select("row", "kept", F.size("words").cast("long").alias("n_words"), F.explode_outer(around).alias("at"))
    # Documents without such a word match nothing; their own keys spread them over the tasks.
    found = found.withColumn("word", F.coalesce("at.word", F.concat(F.lit(" "), F.col("row").cast("string"))))
    start = F.col("at.at") - F.col("offset")
    skipped = start - F.greatest(F.col("at.at") - window + 1, F.lit(0))
    fits = (start >= 0) & (start + F.size("window") <= F.col("n_words"))
    same = F.when(fits, F.slice("near", F.when(fits, skipped + 1).otherwise(1), F.size("window")) == F.col("window"))
    matches = found.withColumn("near", F.col("at.near")).join(windows, "word", "left").withColumn("same", F.coalesce(same, F.lit(False)))
    hit = F.when(F.col("same"), F.sequence(start, start + F.size("window") - 1))
    return (
        matches.groupBy("row")
        .agg(
            F.first("kept").alias("kept"),
            F.first("n_words").alias("n_words"),
            F.size(F.array_distinct(F.flatten(F.collect_list(hit)))).cast("long").alias("n_hit"),
            F.array_sort(F.collect_set(F.when(F.col("same"), F.col("item")))).alias("items"),
        )
        .select("kept.*", "n_words", "n_hit", "items")
    )
