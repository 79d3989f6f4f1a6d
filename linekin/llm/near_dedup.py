"""Cluster near-duplicate documents, using Order MinHash to find candidates and banded alignment to verify them.

1. Exact duplicates are reduced to one representative (``original``), so that only distinct texts are compared.
2. Representatives sharing a band key form a bucket, whose most central member is its *hub*. Buckets with the same hub
   form one candidate *group*. One task verifies it, reading each text once and returning a spanning forest, not pairs.
3. Oversized groups are partitioned into slices. This usually yields one component and a few outliers (``is_stray``).
4. An exact bound prunes members that share too few k-mers with other components. The remaining outliers are compared
   with the other remaining members.

Every pair in a bucket is therefore resolved, regardless of bucket size, without materializing candidate pairs as rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from linekin.errors import require_positive, require_fraction
from linekin.llm import order_minhash
from linekin.llm.corpus import document_texts, join_by_id
from linekin.llm.text_tasks import map_texts, materialize_in_small_batches
from linekin.operators.components import connected_components
from linekin.sources.scratch import stored

KMERS_PER_SLICE = 1_000_000

_KMER_BATCH_SCHEMA = "hub bigint, part bigint, kmer array<int>, doc_id array<bigint>, component array<bigint>"


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 20,
    band_kmers: int = 4,
    slice_texts: int = 128,
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` (its cluster's minimum id) and ``kept`` (true for that id).

    A cluster is a connected component of pairs with similarity of at least ``threshold`` (see ``order_minhash``).
    A pair with similarity s shares no band with probability about (1 - s ** ``band_kmers``) ** ``bands``, which is
    3 in 100,000 at the threshold with the defaults. ``slice_texts`` sets the approximate number of texts a task
    compares at once and does not affect the result.

    Texts are compared in full, ignoring case and whitespace. Texts shorter than ``shingle_words`` words match only
    exact duplicates, and all null or blank texts form one cluster. Rows with a null id are dropped, duplicate ids
    count once and other columns are ignored. Empty input produces empty output.
    """
    require_fraction(threshold=threshold)
    require_positive(
        shingle_words=shingle_words,
        bands=bands,
        band_kmers=band_kmers,
        slice_texts=slice_texts,
    )
    texts = document_texts(docs).withColumn("doc_id", col("doc_id").cast("bigint"))
    sketch = partial(
        order_minhash.sketch, k=shingle_words, bands=bands, band_kmers=band_kmers
    )
    sketches = materialize_in_small_batches(
        map_texts(texts, sketch, "digest binary, size bigint, bands array<bigint>")
    )
    representatives = stored(
        sketches.groupBy("digest").agg(F.min("doc_id").alias("original"))
    )

    members = _build_candidate_groups(
        sketches.join(representatives, col("doc_id") == col("original"), "left_semi"),
        slice_texts,
    )
    kmer_lists = partial(order_minhash.kmer_lists, k=shingle_words)
    kmers = materialize_in_small_batches(
        map_texts(
            join_by_id(texts, members, "left_semi"), kmer_lists, "kmers array<int>"
        )
    )
    components = _find_linked_components(members, kmers, threshold)

    cluster_ids = stored(
        components.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    )
    clusters = components.join(cluster_ids, "component").selectExpr(
        "doc_id AS original", "class_id"
    )
    return (
        sketches.join(representatives.join(clusters, "original", "left"), "digest")
        .selectExpr("doc_id", "nvl(class_id, original) AS class_id")
        .withColumn("kept", col("doc_id") == col("class_id"))
    )


def _build_candidate_groups(representatives: DataFrame, slice_texts: int) -> DataFrame:
    """Return each ``hub``'s group members with their ``weight`` (share of a slice) and the group's ``slices`` count.

    Centrality (``company``) is the sum of a text's shared bucket sizes over all bands. The source of a set of edited
    variants appears in all of their large buckets, merging them into one group, and is most likely to match any member.
    """
    band_keys = representatives.select(
        "doc_id", "size", explode_outer("bands").alias("band")
    )
    candidates = band_keys.join(
        stored(band_keys.groupBy("band").count().filter("count > 1")).hint("merge"),
        "band",
    )
    candidates = stored(
        candidates.withColumn(
            "company", F.sum("count").over(Window.partitionBy("doc_id"))
        )
    )
    hubs = stored(
        candidates.groupBy("band").agg(
            max_by("doc_id", struct("company", "doc_id")).alias("hub")
        )
    )
    members = candidates.join(hubs, "band").select("hub", "doc_id", "size").distinct()
    members = stored(
        members.withColumn(
            "weight", greatest(col("size") / KMERS_PER_SLICE, lit(1 / slice_texts))
        )
    )
    return members.join(stored(_count_partitions(members, "slices")), "hub")


def _find_linked_components(
    members: DataFrame, kmers: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``component`` of each matched ``doc_id``, comparing within slices and then across them if needed."""
    edges = _verify_candidates(_slices(members, kmers), threshold)
    components = _compute_components(edges)
    split_members = members.filter("slices > 1")
    if split_members.isEmpty():
        return components
    candidates = stored(
        _filter_linkable_members(
            stored(_with_component(split_members, components).join(kmers, "doc_id")),
            threshold,
        )
    )
    if candidates.filter("is_stray").isEmpty():
        return components
    cross_slice_edges = _verify_candidates(_tiles(candidates), threshold)
    return (
        components
        if cross_slice_edges.isEmpty()
        else _compute_components(edges.union(cross_slice_edges))
    )


def _count_partitions(members: DataFrame, output_col: str) -> DataFrame:
    return members.groupBy("hub").agg(
        ceil(F.round(F.sum("weight"), 6)).alias(output_col)
    )


def _hash_partition_id(parts: str) -> Column:
    return pmod(xxhash64("hub", "doc_id"), col(parts))


def _all_partition_ids(parts: str) -> Column:
    return sequence(lit(0), col(parts) - 1)


def _slices(members: DataFrame, kmers: DataFrame) -> DataFrame:
    """Assign each member to one slice and replicate the hub to every slice so that slices can connect through it."""
    assignments = members.select(
        "hub",
        _hash_partition_id("slices").alias("slice"),
        explode(array("doc_id", "hub")).alias("id"),
    )
    return (
        assignments.distinct()
        .join(kmers, col("id") == col("doc_id"))
        .selectExpr(
            "xxhash64(hub, slice) AS tile",
            "doc_id",
            "doc_id AS component",
            "kmers",
            "true AS asks",
            "true AS answers",
        )
    )


def _filter_linkable_members(split_members: DataFrame, threshold: float) -> DataFrame:
    """Keep members that could still match another component; ``is_stray`` flags those outside the group's largest.

    A k-mer exclusive to one component cannot match in another. Counting these k-mers prunes texts that are
    candidates only because they quote the same passage, without any pairwise comparison.
    """
    group_stats = stored(
        split_members.groupBy("hub", "component")
        .agg(count("*").alias("members"), F.min("size").alias("size"))
        .groupBy("hub")
        .agg(
            max_by("component", struct("members", "component")).alias("main"),
            F.min("size").alias("shortest"),
        )
    )
    exclusive_kmer_counts = (
        split_members.select("hub", "slices", "doc_id", "component", "kmers")
        .sortWithinPartitions("hub")
        .mapInArrow(order_minhash.kmer_parcels, _KMER_BATCH_SCHEMA)
        .groupBy("hub", "part")
        .applyInArrow(
            lambda kmer_batches: order_minhash.count_exclusive_kmers(kmer_batches),
            "hub bigint, doc_id bigint, count bigint",
        )
        .groupBy("hub", "doc_id")
        .agg(F.sum("count").alias("count"))
    )
    min_overlap = (
        threshold
        / (1 + threshold)
        * (col("size") + greatest("shortest", threshold * col("size")))
    )
    return (
        split_members.join(group_stats, "hub")
        .join(exclusive_kmer_counts, ["hub", "doc_id"], "left")
        .filter(expr("size - nvl(count, 0)") >= min_overlap - 1e-6)
        .selectExpr(
            "hub",
            "doc_id",
            "weight",
            "component",
            "kmers",
            "component != main AS is_stray",
        )
    )


def _tiles(candidates: DataFrame) -> DataFrame:
    """Build comparison tiles by pairing each block of a group's outliers with each slice of all its candidates."""
    block_counts = _count_partitions(candidates.filter("is_stray"), "blocks")
    slice_counts = _count_partitions(candidates, "slices")
    with_counts = candidates.join(stored(block_counts.join(slice_counts, "hub")), "hub")
    queries = with_counts.filter("is_stray").withColumns(
        {"block": _hash_partition_id("blocks"), "asks": lit(True)}
    )
    targets = with_counts.withColumns(
        {"slice": _hash_partition_id("slices"), "asks": lit(False)}
    )
    return (
        queries.withColumn("slice", explode(_all_partition_ids("slices")))
        .unionByName(targets.withColumn("block", explode(_all_partition_ids("blocks"))))
        .selectExpr(
            "xxhash64(hub, slice, block) AS tile",
            "doc_id",
            "component",
            "kmers",
            "asks",
            "!asks AS answers",
        )
    )


def _verify_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    edges = tiles.groupBy("tile").applyInArrow(
        lambda texts: order_minhash.find_verified_links(texts, threshold),
        "node_a bigint, node_b bigint",
    )
    return stored(edges)


def _compute_components(edges: DataFrame) -> DataFrame:
    return stored(connected_components(edges).withColumnRenamed("node", "doc_id"))


def _with_component(members: DataFrame, components: DataFrame) -> DataFrame:
    return members.join(components, "doc_id", "left").withColumn(
        "component", coalesce("component", "doc_id")
    )
