"""Filter documents by id without shuffling every text.

The ids are hashed into a size-capped Bloom filter, which is broadcast. Only documents that pass the filter
are joined against the actual ids. Exceeding the filter's capacity only raises its false positive rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

# Bloom filter sizing: ids per 64-bit word, and the maximum number of words.
_IDS_PER_WORD, _MAX_WORDS = 5, 1 << 21


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`, which should be a materialized table."""
    return _join_on_ids(_prefilter_by_ids(docs, ids)[0], ids, "left_semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `ids`."""
    candidates, unmatched = _prefilter_by_ids(docs, ids)
    return unmatched.union(_join_on_ids(candidates, ids, "left_anti"))


def _join_on_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_keys = ids.select(col("doc_id").alias("listed"))
    return docs.join(join_keys, docs["doc_id"] == join_keys["listed"], how)


def _prefilter_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into candidate matches and definite non-matches using a Bloom filter over `ids`."""
    num_words = min(ids.count() // _IDS_PER_WORD + 1, _MAX_WORDS)

    def get_word_index_and_mask(doc_id: Column) -> tuple[Column, Column]:
        word_hash, *bit_hashes = (
            xxhash64(doc_id.cast("bigint"), lit(seed)) for seed in range(4)
        )
        one = lit(1).cast("bigint")
        bit1, bit2, bit3 = (
            call_function("shiftleft", one, pmod(bit_hash, 64))
            for bit_hash in bit_hashes
        )
        return pmod(word_hash, num_words), bit1.bitwiseOR(bit2).bitwiseOR(bit3)

    word_index, mask = get_word_index_and_mask(col("doc_id"))
    bloom_filter = broadcast(
        ids.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    word_index, mask = get_word_index_and_mask(docs["doc_id"])
    might_contain = (word_index == bloom_filter["word"]) & (
        mask.bitwiseAND(bloom_filter["bits"]) == mask
    )
    return docs.join(bloom_filter, might_contain, "left_semi"), docs.join(
        bloom_filter, might_contain, "left_anti"
    )
