"""Documents dealt into blocks that exchange packed arrays with the shards of a corpus-wide index.

A block is small enough for one task. It sends each shard one row with the
distinct keys it holds of that shard, so a key that occurs in every document
costs one entry per block, and gets one row back. Texts never meet in a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_CHARACTERS = 1_500_000


def block_of(characters: int, key: Column | None = None) -> Column:
    """The block of a ``doc_id``, or of another hash, among documents of so many characters."""
    return F.pmod(F.xxhash64("doc_id") if key is None else key, F.lit(characters // BLOCK_CHARACTERS + 1))


def deal_into_blocks(documents: DataFrame) -> tuple[DataFrame, int]:
    """``documents`` with a ``block`` number, and their total length in characters.

    Blocks follow a hash of ``doc_id``, or of the text where that is null.
    """
    characters = documents.select(F.sum(F.length("text"))).first()[0] or 0
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    return documents.withColumn("block", block_of(characters, key)), characters
