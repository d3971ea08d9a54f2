"""Personal data: exact identifiers, and the terms that give them away.

Identifiers are found by pattern.  Information-theoretic sanitisation then looks for words that
reveal them: if a word stands next to the same identifier in several different contexts and
hardly anywhere else, reading the word is as good as reading the identifier.  What counts is the
share of the uncertainty about the identifier that the word removes, so neither the number of
documents nor how common the identifier is decides.  Everything runs on built-in SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.tables import WORD, free_name, small, text_key
from portolan.session import cut_lineage

# Possessive quantifiers keep the patterns linear and free of recursion on any text.  A match
# begins where a run of its first characters begins, or where the previous match ended.
_LOCAL = r"A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": ".", "phone": "+"}  # texts without it are not searched
CONTEXT_CHARS = 60
MIN_CONTEXTS = 3
MIN_SHARE = 0.5
MIN_CHANCE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def find(kind: str, text: Column, pattern: Column | None = None) -> Column:
    """All places of a kind, by its own pattern or the given one: an array of (start, end, kind, value), in code points."""
    pattern = F.lit(PATTERNS[kind]) if pattern is None else pattern
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.when(_valid(kind, pair["match"]), F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    return F.aggregate(pairs, start, step, lambda state: state["spans"])


def identifiers(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the column ``spans`` with all identifiers by start; empty for null and empty texts."""
    docs = docs.drop("spans")
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    found = []
    for kind in PATTERNS:
        likely = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else F.regexp_like(text, F.lit(r"[0-9](?:[\x20-]?[0-9]){11}"))
        found.append(F.when(likely, find(kind, text)).otherwise(none))
    return docs.withColumn("spans", F.concat(*found))


def in_order(spans: Column) -> Column:
    """Spans by start, then kind as listed in PATTERNS, terms last."""
    rank = lambda s: reduce(lambda c, k: c.when(s["kind"] == k[1], k[0]), enumerate(PATTERNS), F.when(F.lit(False), -1)).otherwise(len(PATTERNS))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def _words(text_col: str) -> Column:
    """The distinct words of a text."""
    return F.array_distinct(F.split(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+"))


def revealing_terms(found: DataFrame, docs: DataFrame, text_col: str, min_contexts: int = MIN_CONTEXTS,
                    min_share: float = MIN_SHARE, min_chance: float = MIN_CHANCE) -> DataFrame:
    """Pairs of an identifier and a word that discloses it: value, term, share.

    ``found`` has text and spans of the documents with identifiers.  A word needs ``min_contexts``
    different contexts.  ``share`` is 1 if the identifier is certain where the word stands, and 0 if it
    is as likely as anywhere.  Nothing discloses an identifier that all documents have.
    """
    each = found.select("text", F.explode("spans").alias("s"))
    before = F.expr(f"substring(text, greatest(s.start - {CONTEXT_CHARS} + 1, 1), s.start - greatest(s.start - {CONTEXT_CHARS}, 0))")
    after = F.expr(f"substring(text, s.end + 1, {CONTEXT_CHARS})")
    # A context cut in the middle of a word must not make up a new word.
    before = F.when(F.col("s.start") > CONTEXT_CHARS, F.regexp_replace(before, r"^[^\x20\x09-\x0D]+", "")).otherwise(before)
    after = F.when(F.length(after) == CONTEXT_CHARS, F.regexp_replace(after, r"[^\x20\x09-\x0D]+$", "")).otherwise(after)
    around = each.select(F.col("s.value").alias("value"), F.concat_ws(" ", before, after).alias("context"))
    around = around.groupBy("value", "context").agg(F.count("*").alias("rows"))
    beside = around.select("value", "rows", F.explode(F.array_distinct(F.regexp_extract_all("context", F.lit(WORD), F.lit(0)))).alias("term"))
    together = cut_lineage(beside.groupBy("value", "term").agg(F.count("*").alias("contexts"), F.sum("rows").alias("together")).filter(F.col("contexts") >= min_contexts)
                           .filter(F.length("term") >= 3).filter(~F.col("term").rlike("[0-9@]")))
    candidates = cut_lineage(together.select("term").distinct())
    if candidates.isEmpty():
        return together.select("value", "term", F.lit(0.0).alias("share")).limit(0)
    # Count all words first: a join of their occurrences would grow with every common candidate.
    everywhere = (docs.select(F.explode(F.filter(_words(text_col), lambda w: F.length(w) >= 3)).alias("term"))
                  .groupBy("term").agg(F.count("*").alias("texts")).join(small(candidates), "term"))
    texts = docs.count()
    holders = (found.select(F.explode(F.array_distinct(F.transform("spans", lambda s: s["value"]))).alias("value"))
               .groupBy("value").agg(F.count("*").alias("holders")))
    chance = F.least(F.col("together") / F.col("texts"), F.lit(1.0))
    return (together.join(everywhere, "term").join(holders, "value")
            .withColumn("share", 1 - F.try_divide(F.ln(chance), F.ln(F.col("holders") / F.lit(float(texts)))))
            .filter((chance >= min_chance) & (F.col("share") >= min_share)).select("value", "term", "share"))


def detect(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``spans``: identifiers, and revealing terms with the kind ``term``, in order.

    Terms are marked in all documents, also in those without the identifier.

    Null and empty texts have none.  Repeated rows get the same spans; other columns stay, but
    for one called ``spans``, which is replaced.
    """
    marked = identifiers(docs, text_col)
    some = cut_lineage(marked.filter(F.size("spans") > 0).select(F.col(text_col).alias("text"), "spans"))
    telling = cut_lineage(revealing_terms(some, docs, text_col))
    key, more = free_name(marked, "key", "more")
    # A term gives the identifier away wherever it stands, above all where the identifier does not.
    terms = cut_lineage(telling.select("term").distinct())
    holding = cut_lineage(docs.select(text_key(id_col, text_col).alias(key), F.explode(_words(text_col)).alias("term")).join(small(terms), "term")
                          .groupBy(key).agg(F.collect_set("term").alias(more)))
    quoted = F.transform(F.col(more), lambda t: F.concat(F.lit(r"\Q"), F.replace(t, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    pattern = F.concat(F.lit(r"(?<![^\x20\x09-\x0D])(?:"), F.array_join(quoted, "|"), F.lit(r")(?![^\x20\x09-\x0D])"))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    places = F.when(F.col(more).isNotNull(), find("term", F.col(text_col), pattern)).otherwise(none)
    return (marked.join(small(holding), text_key(id_col, text_col) == F.col(key), "left")
            .withColumn("spans", in_order(F.concat("spans", places))).drop(key, more))


def sanitise(detected: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every span by its kind in brackets, and remove the column ``spans``.

    Of overlapping spans the first wins; the rest of the later one is covered as well.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(s: Column, span: Column) -> Column:
        piece = F.when(span["start"] >= s["at"], F.concat(
            text.substr(s["at"] + 1, span["start"] - s["at"]), F.lit("["), span["kind"], F.lit("]"))).otherwise(F.lit(""))
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"), F.concat(s["out"], F.array(piece)).alias("out"))

    clean = F.aggregate("spans", state, step, lambda s: F.concat(F.array_join(s["out"], ""), text.substr(s["at"] + 1, F.length(text))))
    return detected.withColumn(text_col, F.when(F.col(text_col).isNotNull(), clean)).drop("spans")
