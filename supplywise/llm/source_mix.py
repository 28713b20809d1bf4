"""Mixing sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, its source's
target over its source's size.  Laid end to end from one random offset, these
expectations cross integer boundaries; each crossing emits the document once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplywise.llm.common import WORD, free_name, settle
from supplywise.sources.erp import table_path

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
# Documents of a source are numbered in strata of like size, each split so that no task gets a hot source.
STRATA_PER_DOUBLING, SPLITS = 8, 64


def _targets(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Targets per source: the total by weight, none above ``MAX_REPEATS`` times its source.

    Sources fill up in the order of room over weight; the first that does not
    reach its limit sets the level for all that follow.  The windows run over
    one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sources.withColumn("weight", cycle[F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))])
    weighted = weighted.withColumn("room", (MAX_REPEATS * F.col("source_size")).cast("double"))
    fill = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levelled = weighted.withColumn("level", level)
    # The level where filling stops, the highest of those that fit; sources before it are full.
    stop = F.max(F.when(F.col("level") * F.col("weight") <= F.col("room"), F.col("level"))).over(fill)
    return levelled.withColumn("target", F.least("room", F.coalesce(stop * F.col("weight"), F.col("room")))).drop("room", "level")


def with_copies(
    docs: DataFrame, out: str, weights: Sequence[float] = WEIGHTS, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Add the struct ``out``: size, source_size, target, weight and copies of each row.

    Size counts words; null and blank texts have size 0.  A null source is a
    source of its own, the last.  Rows with equal ids count separately.  The
    same rows and seed always give the same copies.
    """
    start = free_name(docs, out + "_start")
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    # Like sizes side by side keep the words taken close to the target.
    stratum = F.floor(F.log2(size + 1) * STRATA_PER_DOUBLING).cast("int")
    split = F.pmod(F.xxhash64(F.col(id_col)), F.lit(SPLITS)).cast("int")
    source = F.struct(F.col(source_col).isNull().alias("none"), F.coalesce(F.col(source_col), F.lit("")).alias("name"))
    key = F.struct(source.alias("source"), stratum.alias("stratum"), split.alias("split"))
    keyed = docs.withColumn(out, F.struct(size.alias("size"), key.alias("key"), F.xxhash64(text_col).alias("tie")))
    strata = settle(keyed.select(f"{out}.*").groupBy("key").agg(F.count("*").alias("rows"), F.sum("size").alias("size")))
    sources = strata.groupBy("key.source").agg(F.sum("size").alias("source_size"))
    sources = sources.select(F.when(~F.col("source.none"), F.col("source.name")).alias("source"), F.col("source").alias("in_source"), "source_size")
    targets = settle(_targets(sources, weights)).drop("source")
    # The rows of a source before each stratum; one row per stratum, so a window can hold them.
    earlier = Window.partitionBy("key.source").orderBy("key.stratum", "key.split").rowsBetween(Window.unboundedPreceding, -1)
    starts = strata.select("key", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    starts = starts.join(targets, F.col("key.source") == F.col("in_source")).drop("in_source")
    starts = settle(starts.select(F.struct("key", "before", "source_size", "target", "weight").alias(start)))
    inside = Window.partitionBy(f"{out}.key").orderBy(f"{out}.size", F.col(id_col), f"{out}.tie")
    numbered = keyed.withColumn(out, F.struct(f"{out}.*", F.row_number().over(inside).alias("row")))
    joined = numbered.join(starts, F.col(f"{out}.key") == F.col(f"{start}.key"))
    return joined.withColumn(out, _decision(F.col(out), F.col(start), seed)).drop(start)


def _decision(row: Column, start: Column, seed: int) -> Column:
    each = F.when(start["source_size"] > 0, start["target"] / start["source_size"]).otherwise(0.0)
    offset = F.pmod(F.xxhash64(start["key"]["source"], F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    at = start["before"] + row["row"]
    crossed = F.floor(at * each + offset) - F.floor((at - 1) * each + offset)
    return F.struct(row["size"].alias("size"), start["source_size"].alias("source_size"), start["target"].alias("target"),
                    start["weight"].alias("weight"), crossed.cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, with the same columns."""
    out = free_name(docs, "mix")
    mixed = with_copies(docs, out, weights, seed)
    copies = F.explode(F.array_repeat(F.lit(0), F.col(f"{out}.copies")))
    return mixed.withColumn(out, copies).select(docs.columns)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of the whole ``documents`` table takes: words per document beside its source's size and target."""
    docs = spark.read.parquet(table_path(root, "documents"))
    mixed = with_copies(docs, "mix").select("doc_id", "source", "mix.*")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source", "weight")
