"""Exact deduplication by block naming (Karp, Miller and Rosenberg, 1972) with the DataFrame API.

Texts are split into blocks, which are sorted so that equal blocks get the same integer id (the
``name`` column). Pairs of adjacent ids are then assigned ids in the same way, until each text has
a single id. Equality is decided by comparison only, so hash collisions cannot cause false
matches. The text is shuffled once, in blocks of bounded size.
"""

from __future__ import annotations

import string
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from aerolake.llm.steps import salted_join, store

# Number of hash buckets in which keys are sorted. A key id is the bucket followed by the rank in it.
_BUCKETS = 1 << 24

# Hot keys get their ids outside the main sort, limited to what fits in a broadcast of this size.
_HOT_KEY_BYTES = 16 << 20
_HOT_KEY_ROWS = 1000

# The digest is only used to distinguish rows with the same doc_id.
_ROW_KEY = ["doc_id", "text_sha256"]


def find_exact_duplicates(documents: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group texts that are equal after ASCII lowercasing, marking each group's largest id as kept.

    Returns one row per document with ``doc_id``, ``keep_id`` (the group's retained document),
    ``group_size``, ``kept``, and ``text_sha256`` (the digest of the lowercased text).

    Null and empty texts form one group. Longer texts only need more pairing levels. Rows with the
    same id and equal text count as one document. Empty input produces an empty result.
    Rows with a null id are dropped, and extra columns are ignored.
    """
    key_ids = store(
        _assign_key_ids(_split_into_blocks(documents, block_bytes), block_bytes)
    )
    resolved_dfs = []
    for level in count():
        group_key = struct(lit(level).alias("level"), "name").alias("identity")
        resolved_dfs.append(
            key_ids.filter(col("parts") == 1).select(*_ROW_KEY, group_key)
        )
        unresolved = key_ids.filter(col("parts") > 1)
        if unresolved.isEmpty():
            break
        key_ids = store(_assign_key_ids(_pair_adjacent_ids(unresolved), key_bytes=16))

    keyed_docs = store(reduce(DataFrame.unionByName, resolved_dfs).distinct())
    groups = keyed_docs.groupBy("identity").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    members = salted_join(
        keyed_docs, store(groups), ["identity"], size="group_size", salt="doc_id"
    )
    is_kept = (col("doc_id") == col("keep_id")).alias("kept")
    return members.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, using the faster ``lower`` when the text is pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def _split_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block: its bytes (``key``), ``position`` and text's block count (``parts``)."""
    normalized = lower_ascii(coalesce("text", lit(""))).cast("binary")
    texts = documents.filter(col("doc_id").isNotNull()).select(
        "doc_id", normalized.alias("text")
    )
    num_blocks = greatest(ceil(length("text") / block_bytes), lit(1)).cast("int")
    texts = texts.withColumns({"text_sha256": sha2("text", 256), "parts": num_blocks})
    blocks = texts.withColumn("position", explode(sequence(lit(0), col("parts") - 1)))
    block = substring("text", col("position") * block_bytes + 1, block_bytes)
    return blocks.select(*_ROW_KEY, "parts", "position", block.alias("key"))


def _pair_adjacent_ids(key_ids: DataFrame) -> DataFrame:
    """Build the next level's keys by pairing each even-position id with the next id, or 0 if none."""

    def get_id_at(parity: int) -> Column:
        return coalesce(F.max(when(col("position") % 2 == parity, col("name"))), lit(0))

    return key_ids.groupBy(
        *_ROW_KEY,
        shiftright(col("parts") + 1, 1).alias("parts"),
        shiftright("position", 1).alias("position"),
    ).agg(struct(get_id_at(0).alias("left"), get_id_at(1).alias("right")).alias("key"))


def _assign_key_ids(df: DataFrame, key_bytes: int) -> DataFrame:
    """Replace ``key`` with ``name``, a nonzero id that two rows share only if their keys are equal.

    Hot keys would skew the sort, so they are deduplicated first, assigned negative ids, and
    resolved with a broadcast join.
    """
    df = df.withColumn("route", xxhash64("key"))
    hot_hashes = df.groupBy("route").count().filter(col("count") > _HOT_KEY_ROWS)
    max_hot_keys = _HOT_KEY_BYTES // (key_bytes + 64)
    hot_hashes = store(
        hot_hashes.orderBy(desc("count"), "route").limit(max_hot_keys).select("route")
    )
    if hot_hashes.isEmpty():
        return df.withColumn("name", _ranked_key_id()).drop("route", "key")

    hot_keys = df.join(broadcast(hot_hashes), "route").select("route", "key").distinct()
    hot_keys = hot_keys.withColumn("known", -_ranked_key_id())
    df = df.join(broadcast(hot_keys), ["route", "key"], "left")
    is_hot_key = col("known").isNotNull()
    partition_hash = when(is_hot_key, xxhash64(*_ROW_KEY, "position")).otherwise(
        col("route")
    )
    df = df.withColumns({"route": partition_hash, "key": when(~is_hot_key, col("key"))})
    key_ids = df.withColumn("name", coalesce("known", _ranked_key_id()))
    return key_ids.drop("route", "key", "known")


def _ranked_key_id() -> Column:
    bucket = pmod("route", lit(_BUCKETS))
    return shiftleft(bucket, 32) + dense_rank().over(
        Window.partitionBy(bucket).orderBy("key")
    )
