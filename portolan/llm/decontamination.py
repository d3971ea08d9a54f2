"""Benchmark decontamination with a distributed positional inverted index.

The index lists where each benchmark term stands in the training texts.  A phrase is found from
its two rarest terms: their posting lists, each shifted by the term's offset in the phrase, are
intersected, and what is left is held against the postings of all other terms.  Every step is a
DataFrame join or aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from portolan.llm.tables import free_name, small, text_key
from portolan.session import cut_lineage

PHRASE_WORDS = 10
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END_MARK = ""  # a posting after the last word; its position is the length of the text


def terms(text: str | Column) -> Column:
    """Lower-case words of digits, letters and everything beyond ASCII; none for null."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _NOT_WORD), "")


class PhraseIndex:
    """Postings of the terms of some benchmark items in all training texts.

    ``vocabulary``: term, term_id; ``postings``: key, term_id, position; ``phrases``: phrase_id,
    size, offset, term_id, one row a word; ``phrase_items``: phrase_id, item_id.
    """

    def __init__(self, docs: DataFrame, items: DataFrame, size: int = PHRASE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"):
        words = items.select(F.col(item_col).alias("item_id"), terms(item_text_col).alias("words")).filter(F.size("words") > 0)
        starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
        windows = cut_lineage(words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("words")).distinct())
        distinct = cut_lineage(windows.select("words").distinct().withColumn("phrase_id", F.monotonically_increasing_id()))
        self.phrase_items = cut_lineage(windows.join(distinct, "words").select("phrase_id", "item_id"))
        spelled = distinct.select("phrase_id", F.size("words").alias("size"), F.posexplode("words").alias("offset", "term"))
        self.vocabulary = cut_lineage(
            spelled.select("term").union(items.sparkSession.createDataFrame([(END_MARK,)], "term string"))
            .distinct().withColumn("term_id", F.monotonically_increasing_id()))
        self.phrases = cut_lineage(spelled.join(self.vocabulary, "term").select("phrase_id", "size", "offset", "term_id"))
        listed = docs.select(text_key(id_col, text_col).alias("key"),
                             F.posexplode(F.concat(terms(text_col), F.array(F.lit(END_MARK)))).alias("position", "term"))
        self.postings = cut_lineage(listed.join(small(self.vocabulary), "term").select("key", "term_id", "position"))

    def lengths(self) -> DataFrame:
        """Number of words of every text, one row per distinct key."""
        end = self.vocabulary.filter(F.col("term") == END_MARK)
        return self.postings.join(F.broadcast(end), "term_id").select("key", F.col("position").alias("n_words")).distinct()

    def by_rarity(self) -> DataFrame:
        """The words of each phrase, rarest first; phrases with a term that never occurs are gone."""
        seen = self.postings.groupBy("term_id").agg(F.count("*").alias("postings"))
        every = Window.partitionBy("phrase_id")
        return (self.phrases.join(seen, "term_id").withColumn("found", F.count("*").over(every))
                .filter(F.col("found") == F.col("size"))
                .withColumn("rank", F.row_number().over(every.orderBy("postings", "offset"))))

    def occurrences(self) -> DataFrame:
        """Exact occurrences: key, phrase_id, start (position of the first word) and size."""
        ranked = cut_lineage(self.by_rarity())
        seeds = ranked.filter("rank <= 2").select("phrase_id", "offset", "term_id", "size")
        shifted = (self.postings.join(small(seeds), "term_id")
                   .select("key", "phrase_id", (F.col("position") - F.col("offset")).alias("start"), "size", "offset"))
        # Repeated rows have each posting several times, so different offsets count, not postings.
        both = (shifted.groupBy("key", "phrase_id", "start", "size").agg(F.min("offset").alias("one"), F.max("offset").alias("other"))
                .filter("size = 1 or one < other"))
        candidates = cut_lineage(both.select("key", "phrase_id", "start", "size"))
        rest = ranked.filter("rank > 2").select("phrase_id", "offset", "term_id")
        wanted = cut_lineage(candidates.join(small(rest), "phrase_id").select(
            "key", "term_id", (F.col("start") + F.col("offset")).alias("position"), "phrase_id", "start"))
        # Few texts have candidates; only their postings are dealt out for the last join.
        texts = cut_lineage(candidates.select("key").distinct())
        met = (self.postings.join(small(texts), "key", "left_semi").join(wanted, ["key", "term_id", "position"]).distinct()
               .groupBy("key", "phrase_id", "start").agg(F.count("*").alias("met")))
        return (candidates.join(met, ["key", "phrase_id", "start"], "left")
                .filter(F.coalesce("met", F.lit(0)) == F.greatest(F.col("size") - 2, F.lit(0)))
                .select("key", "phrase_id", "start", "size"))

    def near(self, reach: int) -> DataFrame:
        """Proximity matches: key, phrase_id and position of the rarest term, where all terms of
        the phrase stand within ``reach`` words of it, in any order."""
        ranked = cut_lineage(self.by_rarity())
        centres = (self.postings.join(small(ranked.filter("rank = 1").select("phrase_id", "term_id")), "term_id")
                   .select("key", "phrase_id", F.col("position").alias("centre")))
        kinds = ranked.select("phrase_id", "term_id").distinct()
        needed = kinds.groupBy("phrase_id").agg(F.count("*").alias("kinds"))
        block = F.floor(F.col("centre") / reach)
        around = (centres.withColumn("block", F.explode(F.array(block - 1, block, block + 1))).join(small(kinds), "phrase_id"))
        placed = self.postings.withColumn("block", F.floor(F.col("position") / reach))
        return (around.join(placed, ["key", "block", "term_id"]).filter(F.abs(F.col("position") - F.col("centre")) <= reach)
                .groupBy("key", "phrase_id", "centre").agg(F.count_distinct("term_id").alias("met"))
                .join(needed, "phrase_id").filter("met = kinds").select("key", "phrase_id", "centre"))


def contamination(docs: DataFrame, items: DataFrame, size: int = PHRASE_WORDS, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """For each distinct (id, text): key, n_words, n_hit (words inside an occurrence of a phrase)
    and items (sorted ids, as strings, of the items that phrases belong to).

    Phrases are all runs of ``size`` words of an item, or the whole item if it is shorter.
    Null and empty texts have no words and no hits; items without words are ignored.
    """
    index = PhraseIndex(docs, items, size, id_col, text_col, item_col, item_text_col)
    found = cut_lineage(index.occurrences())
    hit = (found.select("key", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("size") - 1)).alias("position"))
           .distinct().groupBy("key").agg(F.count("*").alias("n_hit")))
    named = (found.select("key", "phrase_id").distinct().join(small(index.phrase_items), "phrase_id")
             .groupBy("key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    return (index.lengths().join(hit.join(named, "key"), "key", "left")
            .select("key", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def clean_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    **options: object) -> DataFrame:
    """The documents without any phrase of the items; columns and row counts stay as they are."""
    dirty = contamination(docs, items, id_col=id_col, text_col=text_col, **options).filter("n_hit > 0")
    key, = free_name(docs, "_key")
    dirty = cut_lineage(dirty.select(F.col("key").alias(key)))
    return docs.join(small(dirty), text_key(id_col, text_col) == F.col(key), "left_anti")
