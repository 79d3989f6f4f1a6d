"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

A text's key is a prefix of its digest. The leading bits of the key select a slot in the *directory*, which points to
a *bucket*: a key range written by a single task. A bucket with too many keys is split, which doubles the directory.
Different texts with colliding keys form a *chain* of entries, distinguished by their bytes.

Buckets are sized by distinct keys and duplicates are counted map-side, so a text has one entry regardless of how many
copies exist. A text with a unique key needs no comparison, so the index does not store its bytes.
"""

from __future__ import annotations

import json
import math
import string
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    conv,
    count,
    from_json,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    row_number,
    sha2,
    shiftleft,
    shiftright,
    substring,
    translate,
    when,
)

from linekin.errors import ConfigError, require_positive
from linekin.llm.corpus import document_texts, join_by_id
from linekin.operators.joins import get_shuffle_partitions
from linekin.sources.scratch import new_scratch_path, stored

KEY_BITS = 60
KEYS_PER_BUCKET = 1_000_000

# Limits the size of the broadcast directory. A bucket still over capacity at this depth just produces a larger file.
_MAX_DEPTH = 20


def find_exact_duplicates(
    docs: DataFrame,
    index_path: str | None = None,
    bucket_keys: int = KEYS_PER_BUCKET,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are duplicates if their bytes match after ASCII lowercasing, and the largest id in each group is kept. The
    index is written to the new folder ``index_path``, by default under the shared scratch folder. Bucket capacity is
    ``bucket_keys`` keys, reduced if needed to give every task a bucket. Lowering ``key_bits`` lengthens the collision
    chains but does not change the result.

    Null texts are treated as empty, and texts are compared without truncation. Rows with a null id are dropped,
    duplicate ids count once and other columns are ignored. Empty input returns no rows.
    """
    require_positive(bucket_keys=bucket_keys)
    if not 0 < key_bits <= KEY_BITS:
        raise ConfigError(f"key_bits must be from 1 to {KEY_BITS}; got {key_bits}")
    texts = document_texts(docs)
    digests = texts.select(
        "doc_id", sha2(fold_case(col("text")), 256).alias("text_sha256")
    )
    doc_keys = stored(digests.withColumn("key", _key(col("text_sha256"), key_bits)))
    key_groups = stored(_aggregate_duplicates(doc_keys, "key"))

    candidates = join_by_id(
        texts, doc_keys.join(key_groups.filter("group_size > 1"), "key", "left_semi")
    )
    candidates = stored(
        candidates.withColumn("bytes", fold_case(col("text")).cast("binary")).drop(
            "text"
        )
    )
    entries = _aggregate_duplicates(candidates, "key", "bytes").unionByName(
        key_groups.filter("group_size = 1"), allowMissingColumns=True
    )
    index = _write_index(
        entries,
        _local_depths(key_groups, bucket_keys),
        index_path or new_scratch_path(docs.sparkSession),
    )

    singletons = index.filter("bytes IS NULL").withColumn("doc_id", col("keep_id"))
    verified = candidates.select("doc_id", "key", "bytes").join(index, ["key", "bytes"])
    return singletons.unionByName(verified).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses ``lower``, which is equivalent and many times faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def _key(digest: Column, key_bits: int) -> Column:
    prefix = conv(substring(digest, 1, KEY_BITS // 4), 16, 10).cast("bigint")
    return shiftleft(shiftright(prefix, KEY_BITS - key_bits), KEY_BITS - key_bits)


def _directory_slot(depth: int) -> Column:
    return shiftright("key", KEY_BITS - depth).cast("int").alias("slot")


def _aggregate_duplicates(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.max("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
        F.max("text_sha256").alias("text_sha256"),
    )


def _local_depths(keys: DataFrame, bucket_keys: int) -> list[int]:
    """Return each directory slot's local depth: the number of leading bits shared by the keys in its bucket.

    Keys are uniformly distributed, so one histogram, two bits finer than the average bucket, determines every split.
    """
    num_keys = keys.count()
    capacity = max(
        1, min(bucket_keys, math.ceil(2 * num_keys / get_shuffle_partitions(keys)))
    )
    histogram_depth = min(_MAX_DEPTH, (num_keys // capacity).bit_length() + 2)
    counts = dict(keys.groupBy(_directory_slot(histogram_depth)).count().collect())
    prefix_sums = [
        0,
        *accumulate(counts.get(slot, 0) for slot in range(1 << histogram_depth)),
    ]

    depths = [0]
    for depth in range(histogram_depth):
        width = 1 << (histogram_depth - depth)
        needs_split = [
            prefix_sums[(slot + 1) * width] - prefix_sums[slot * width] > capacity
            for slot in range(len(depths))
        ]
        if not any(needs_split):
            break
        depths = [
            local_depth + split
            for local_depth, split in zip(depths, needs_split)
            for _ in range(2)
        ]
    return depths


def _write_index(entries: DataFrame, depths: list[int], path: str) -> DataFrame:
    """Write the directory and the entries partitioned by bucket, then read the entries back."""
    spark = entries.sparkSession
    global_depth = max(depths)
    buckets = list(
        accumulate(
            slot % (1 << (global_depth - local_depth)) == 0
            for slot, local_depth in enumerate(depths)
        )
    )
    slots_json = json.dumps(
        [[bucket - 1, local_depth] for bucket, local_depth in zip(buckets, depths)]
    )
    directory = (
        spark.range(1)
        .select(posexplode(from_json(lit(slots_json), "array<array<int>>")))
        .selectExpr("pos AS slot", "col[0] AS bucket", "col[1] AS local_depth")
    )
    directory.write.parquet(f"{path}/directory")

    bucketed = entries.select("*", _directory_slot(global_depth)).join(
        broadcast(spark.read.parquet(f"{path}/directory")), "slot"
    )
    partitioned = bucketed.drop("slot", "local_depth").repartitionById(
        int(buckets[-1]), col("bucket")
    )
    chained = partitioned.withColumn(
        "link",
        row_number().over(Window.partitionBy("bucket", "key").orderBy("bytes")) - 1,
    )
    chained.write.partitionBy("bucket").parquet(f"{path}/buckets")
    return spark.read.schema(chained.schema).parquet(f"{path}/buckets")
