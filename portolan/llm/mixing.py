"""Mixing sources to target weights by pivotal dependent rounding.

Every source has a target number of words.  Each of its documents should be taken
``target / size of the source`` times; the whole part is certain and the fraction is rounded
at random.  Rounding is dependent: two documents play against each other, move probability
from one to the other, and one of them becomes certain.  The sum of the fractions never
changes, and as neighbours in size play, neither do the words taken, but for a remainder of
about one document a source.  Blocks of documents are rounded in parallel; each leaves at most
one open document, and these are rounded in turn by a reduction tree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from portolan.llm.tables import free_name, word_count
from portolan.session import cut_lineage

BLOCK_ROWS = 50_000  # documents that one call rounds
EPSILON = 1e-9

_UNIT = "doc_id long, size long, rows long, source string, part double, block long, draw long, extra long"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets of all sources: ``share`` of all words, dealt by weight, none above ``most`` times
    its source.

    ``sizes`` has the columns source and source_size, one row a source.  Weights go to the
    sources in code-point order, null last, and repeat.  What exceeds a limit is dealt again
    by weight among the rest: with sources in order of limit by weight, all before the first
    that stays within its share are at their limit.
    """
    everything = Window.partitionBy()
    by_limit = Window.orderBy("full", "source")
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (number % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most)
    ranked = (sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("full", limit / F.col("weight"))
              .withColumn("goal", F.least(F.sum("source_size").over(everything) * float(share), F.sum("limit").over(everything))))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("goal") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    ranked = ranked.withColumn("level", F.when(level <= F.col("full"), level))
    level = F.coalesce(F.max("level").over(everything), F.lit(math.inf))
    return ranked.select("source", "source_size", F.least(F.col("limit"), F.col("weight") * level).alias("target"))


def round_pairs(part: np.ndarray, size: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Round fractions in order of position; at most one of them stays open.

    The open document plays against the next: one gets the sum of both fractions, or is taken
    and leaves the rest to the other.  Where the two differ in size, a game changes the words
    taken.  All later documents make up for that by an equal change of their fractions; as it
    is as often up as down, each document still keeps its own chance.
    """
    part = part.astype(float)
    later = np.cumsum(size[::-1], dtype=float)[::-1] - size
    held, debt = -1, 0.0
    for i in range(len(part)):
        if not EPSILON < part[i] < 1 - EPSILON:
            part[i] = round(part[i])
            continue
        if debt:
            wanted = part[i] * size[i] + debt * size[i] / max(size[i] + later[i], 1)
            part[i] = min(max(wanted / max(size[i], 1), 0.0), 1.0)
            debt -= debt * size[i] / max(size[i] + later[i], 1) - (wanted - part[i] * size[i])
        if EPSILON < part[i] < 1 - EPSILON:
            if held >= 0:
                a, b = part[held], part[i]
                total, before = a + b, a * size[held] + b * size[i]
                if total < 1:
                    part[held], part[i] = (total, 0.0) if draw[i] * total < a else (0.0, total)
                else:
                    part[held], part[i] = (1.0, total - 1) if draw[i] * (2 - total) < 1 - b else (total - 1, 1.0)
                debt += before - part[held] * size[held] - part[i] * size[i]
            pair = [j for j in (held, i) if j >= 0]
            still = [j for j in pair if EPSILON < part[j] < 1 - EPSILON]
            for j in pair:
                if j not in still:
                    part[j] = round(part[j])
            held = still[0] if still else -1
    return part


def _round_block(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values(["size", "draw", "doc_id"], ascending=[False, True, True], kind="stable", ignore_index=True)
    chances = (block["draw"].to_numpy() % (1 << 52)) / float(1 << 52)
    block["part"] = round_pairs(block["part"].to_numpy(), (block["size"] * block["rows"]).to_numpy(), chances)
    return block


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0, seed: int = 0,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: doc_id, source, size (words), source_size, target (of
    its source) and copies.  Equal seeds give equal mixes, however the rows are partitioned.
    Rows that agree in id, source and size are one unit and get the same number of copies.
    Null and empty texts have size 0; a source without words has the target 0.  A null source
    is a source; null ids are allowed.  An empty table gives an empty mix.
    """
    sized = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                        word_count(text_col).alias("size"))
    units = cut_lineage(sized.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")))
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = cut_lineage(source_targets(sizes, weights, share, most))

    known = units.withColumnRenamed("source", "u_source").join(targets, F.col("u_source").eqNullSafe(F.col("source"))).drop("u_source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    blocks = max(1, math.ceil(units.count() / block_rows))
    open_units = (known.withColumn("extra", F.floor(ratio + EPSILON).cast("long"))
                  .withColumn("part", F.greatest(ratio - F.col("extra"), F.lit(0.0)))
                  .withColumn("draw", F.xxhash64("doc_id", "size", F.lit(seed)))
                  .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(blocks))))
    names = [c.split()[0] for c in _UNIT.split(", ")]
    done: list[DataFrame] = []
    is_open = (F.col("part") > EPSILON) & (F.col("part") < 1 - EPSILON)
    while True:
        rounded = cut_lineage(open_units.select(*names).groupBy("source", "block").applyInPandas(_round_block, _UNIT))
        if blocks == 1:
            # The last open document of each source is taken with the probability it has left.
            chance = F.pmod(F.xxhash64("draw", F.lit(seed + 2)), F.lit(1 << 30)) / float(1 << 30)
            done.append(rounded.withColumn("part", F.when(is_open, (chance < F.col("part")).cast("double")).otherwise(F.col("part"))))
            break
        done.append(rounded.filter(~is_open))
        blocks = math.ceil(blocks / block_rows)
        open_units = rounded.filter(is_open).withColumn("block", F.pmod("block", F.lit(blocks)))
    resolved = done[0]
    for more in done[1:]:
        resolved = resolved.unionByName(more)
    resolved = resolved.withColumnRenamed("source", "r_source")
    return (resolved.join(targets, F.col("r_source").eqNullSafe(F.col("source")))
            .withColumn("copies", (F.col("extra") + F.col("part")).cast("long"))
            .withColumn("_", F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def repeat_documents(docs: DataFrame, taken: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     source_col: str = "source") -> DataFrame:
    """The documents of a mix, each as many times as ``taken`` (a result of :func:`mix`) says."""
    size, copies, i, s, n = free_name(docs, "_size", "_copies", "_id", "_source", "_words")
    plan = taken.select(F.col("doc_id").alias(i), F.col("source").alias(s), F.col("size").alias(n),
                        F.col("copies").alias(copies)).distinct()
    return (docs.withColumn(size, word_count(text_col))
            .join(plan, F.col(id_col).cast("long").eqNullSafe(F.col(i)) & F.col(source_col).eqNullSafe(F.col(s)) & (F.col(size) == F.col(n)))
            .withColumn(copies, F.explode(F.array_repeat(F.lit(0), F.col(copies).cast("int"))))
            .select(*(docs[c] for c in docs.columns)))
