"""Near-duplicate documents by MinHash with both ends of every permutation.

Each permutation of a document's shingle hashes gives two signature values,
its minimum and its maximum, so a signature needs half the hash evaluations.
Bands of these values bring candidates together; every link is then
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywise.llm.common import mix64, python_ready, settle, shingle_set
from supplywise.llm.fingerprints import LOW_BITS, PER_LONG, likeness
from supplywise.sources.erp import table_path

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# Forty-four bands of five values miss a pair at 75% similarity with a chance of 1 in 100,000.
BANDS, BAND_ROWS = 44, 5
# Shingles permuted at a time, so that the products stay in the processor's cache.
BLOCK = 512
# Documents that share a bucket get a longer signature, whose low bits estimate similarity.  A pair needs this estimate
# before its sets are fetched: five deviations below the real limit, so that one pair in a million is missed.
SKETCHED = 1024
LEAST_ESTIMATE = 0.68
# Rounds that compare each bucket with one member before all open pairs are compared.
HUB_ROUNDS = 3


_MULTIPLIERS = mix64(np.arange(1, SKETCHED // 2 + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)


def signature(shingles: np.ndarray, values: int = BANDS * BAND_ROWS) -> np.ndarray:
    """Minimum and maximum of the shingles under each of half as many permutations, scrambled."""
    factors = _MULTIPLIERS[: values // 2]
    ends = []
    for i in range(0, len(shingles), BLOCK):
        permuted = np.multiply.outer(factors, shingles[i : i + BLOCK])
        ends.append((permuted.min(axis=1), permuted.max(axis=1)))
    low, high = np.min([e[0] for e in ends], axis=0), np.max([e[1] for e in ends], axis=0)
    return mix64(np.concatenate([low, high]))


def sketch(values: np.ndarray) -> np.ndarray:
    """Low bits of a signature, packed as fingerprints are."""
    fields = (values & np.uint64((1 << LOW_BITS) - 1)).reshape(-1, PER_LONG)
    places = np.arange(PER_LONG, dtype=np.uint64) * np.uint64(LOW_BITS)
    return (fields << places).sum(axis=1, dtype=np.uint64).view(np.int64)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key per band of a signature: half of the bands combine minima, half combine maxima."""
    values = values.reshape(BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, k])
    return keys.view(np.int64)


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(t, SHINGLE_WORDS) for t in batch["text"]]
        none = np.empty(0, dtype=np.int64)
        values = [signature(s) if len(s) else None for s in sets]
        yield pd.DataFrame({
            "id": batch["id"].astype("Int64"),
            "n": [len(s) for s in sets],
            # Two independent sums over the set name it, whatever its order.
            "set_a": [int(mix64(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
            "set_b": [int(mix64(~s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
            "bands": [none if v is None else band_keys(v) for v in values],
        })


def _set_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(t, SHINGLE_WORDS) for t in batch["text"]]
        # A repeated id may have an empty text beside a full one.
        sketches = [sketch(signature(s, SKETCHED)) if len(s) else np.empty(0, dtype=np.int64) for s in sets]
        yield pd.DataFrame({"id": batch["id"], "shingles": [s.tobytes() for s in sets], "sketch": sketches})


def _confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        linked = []
        for a, b in zip(batch["set_of_a"], batch["set_of_b"]):
            a, b = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
            common = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * common >= MIN_PERCENT * (len(a) + len(b) - common))
        yield batch.loc[linked, ["a", "b"]]


def _relabel(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the classes of ``labels`` (id, class) joined by ``links`` (a, b); a class is named by its smallest id."""
    of_a = labels.select(F.col("id").alias("a"), F.col("class").alias("class_a"))
    of_b = labels.select(F.col("id").alias("b"), F.col("class").alias("class_b"))
    edges = links.join(of_a, "a").join(of_b, "b").where("class_a <> class_b")
    edges = settle(edges.select(F.explode(F.array(
        F.struct(F.col("class_a").alias("node"), F.col("class_b").alias("other")),
        F.struct(F.col("class_b").alias("node"), F.col("class_a").alias("other")))).alias("e")).select("e.*").distinct())
    roots = settle(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("root")))
    while True:
        # Each node takes the smallest root around it, then its root's root.
        near = edges.join(roots.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("root").alias("near"))
        step = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        parents = step.select(F.col("node").alias("next"), F.col("next").alias("up"))
        moved = settle(step.join(parents, "next", "left").select("node", F.col("root").alias("old"), F.coalesce("up", "next").alias("root")))
        if moved.where("old <> root").isEmpty():
            break
        roots = moved.select("node", "root")
    merged = labels.join(roots.select(F.col("node").alias("class"), "root"), "class", "left")
    return settle(merged.select("id", F.coalesce("root", "class").alias("class")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose 5-word shingle sets are at least 75% alike.

    Returns one row per input row: the id column, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept``
    (whether the row's id is that smallest id).

    Null, empty or blank texts have no shingles and stay alone.  Rows with a
    null id also stay alone: their component is null and they are kept.  Rows
    that share an id count as one document.  Documents with equal sets join
    without comparisons; the rest is compared through bands, first with one
    member of each bucket, so a large group of near copies costs one row per
    member, then for every pair of a bucket whose link is still open.
    """
    spark = docs.sparkSession
    python_ready(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = settle(texts.mapInPandas(_signatures, "id long, n long, set_a long, set_b long, bands array<long>"))
    named = signed.where("id is not null and n > 0")
    # One representative for all documents with the same shingle set.
    sets = settle(named.groupBy("set_a", "set_b", "n").agg(F.min_by(F.struct("id", "bands"), "id").alias("first")))
    members = sets.select(F.explode("first.bands").alias("bucket"), F.col("first.id").alias("id"), "n")
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").drop("size")
    members = settle(members.join(shared, "bucket"))
    labels = settle(members.groupBy("id").agg(F.min("id").alias("class")))
    wanted = settle(texts.join(labels.select("id"), "id", "left_semi").mapInPandas(_set_bytes, "id long, shingles binary, sketch array<long>"))
    tested = None
    for turn in range(HUB_ROUNDS + 1):
        placed = members.join(labels, "id")
        if turn == HUB_ROUNDS:
            mixed = placed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
            placed = placed.join(mixed.select("bucket"), "bucket", "left_semi")
            placed = placed.join(wanted.select("id", "sketch"), "id").join(sets.select("first.id", "first.bands"), "id")
        names = {"id": "", "n": "n_", "class": "class_"} | ({"sketch": "sketch_", "bands": "bands_"} if turn == HUB_ROUNDS else {})
        one, two = (placed.select("bucket", *[F.col(c).alias(name + side) for c, name in names.items()]) for side in "ab")
        if turn < HUB_ROUNDS:
            # Later hubs differ by bucket, so a document meets as many partners as it has buckets.
            order = F.col("a") if turn == 0 else F.xxhash64("a", "bucket", F.lit(turn))
            one = one.groupBy("bucket").agg(F.min_by(F.struct("a", "n_a", "class_a"), order).alias("hub")).select("bucket", "hub.*")
        # Sets linked at 75% differ in size by no more than that.
        open_pair = (F.col("class_a") != F.col("class_b")) & (100 * F.least("n_a", "n_b") >= MIN_PERCENT * F.greatest("n_a", "n_b"))
        if turn == HUB_ROUNDS:
            # Many texts may share a bucket through one common passage; estimates keep their pairs from becoming rows.
            # A pair that shares several buckets comes from the first of them only.
            open_pair &= (F.col("a") < F.col("b")) & (F.array_min(F.array_intersect("bands_a", "bands_b")) == one["bucket"])
            open_pair &= likeness(F.col("sketch_a"), F.col("sketch_b")) >= LEAST_ESTIMATE
        pairs = one.join(two, (one["bucket"] == two["bucket"]) & open_pair)
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = settle(pairs)
        if pairs.isEmpty():
            continue
        tested = pairs if tested is None else tested.unionByName(pairs)
        compared = pairs.join(wanted.select(F.col("id").alias("a"), F.col("shingles").alias("set_of_a")), "a")
        compared = compared.join(wanted.select(F.col("id").alias("b"), F.col("shingles").alias("set_of_b")), "b")
        links = settle(compared.mapInPandas(_confirm, "a long, b long").distinct())
        if not links.isEmpty():
            labels = _relabel(labels, links)
    classes = sets.select("set_a", "set_b", "n", F.col("first.id").alias("id"))
    classes = classes.join(labels, "id", "left").select("set_a", "set_b", "n", F.coalesce("class", "id").alias("component"))
    found = signed.drop("bands").join(classes, ["set_a", "set_b", "n"], "left")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return found.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: one row stays of each group.

    A repeated id keeps one row; rows with a null id all stay.
    """
    kept = near_duplicates(docs, id_col, text_col).where(F.col("kept") & F.col(id_col).isNotNull()).select(id_col).distinct()
    named = docs.join(kept, id_col, "left_semi").dropDuplicates([id_col])
    return named.unionByName(docs.where(F.col(id_col).isNull())).select(docs.columns)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")))
