"""Word tokenising and hashing, record shuffling, and salted joins on hot keys."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from aerolake.llm.parcels import MESSAGE_SCHEMA, RecordShuffler, unpack_messages
from aerolake.llm.steps import salted_join
from aerolake.llm.text import slice_batches, hash_words
from tests.llm.corpus import tokenize_words


@settings(deadline=None)
@given(st.lists(st.text("aAé\x00 \n\t\x0b\x1c", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = hash_words(pa.array([b"skipped", *map(str.encode, texts)])[1:])
    words = [word for text in texts for word in tokenize_words(text)]
    assert counts.tolist() == [len(tokenize_words(text)) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_long_word_hash_depends_on_every_byte():
    words = [b"a" * position + b"b" + b"a" * (99 - position) for position in range(100)]
    assert len(set(hash_words(pa.array(words))[0])) == 100


def test_slices_keep_all_rows_in_order():
    batch = pa.record_batch({"text": [b"x" * size for size in (0, 5, 30, 1, 0, 9, 9)]})
    slices = list(slice_batches([batch, batch[:0]], 10))
    assert len(slices) > 1
    assert pa.Table.from_batches(slices).to_pydict() == batch.to_pydict()


def test_messages_group_records_by_address():
    records = np.arange(100)
    messages = RecordShuffler(900).post(records, records % 3 * 300, kind=4)
    assert messages["address"].to_pylist() == [0, 300, 600]
    assert unpack_messages(messages[1:2], records.dtype, kind=4).tolist() == list(
        range(1, 100, 3)
    )
    assert not len(unpack_messages(messages, records.dtype, kind=5))


def test_relay_routing_limits_fan_out_per_batch(spark, monkeypatch):
    monkeypatch.setattr("aerolake.llm.parcels.FAN_OUT", 4)
    shuffler = RecordShuffler(50)
    batches = np.arange(3000).reshape(10, -1)
    sent = [shuffler.post(records, records % 50) for records in batches]
    assert max(map(len, sent)) == 4
    received = shuffler.route(
        spark.createDataFrame(pa.concat_tables(sent), MESSAGE_SCHEMA)
    ).toArrow()
    for address in range(50):
        messages = received.filter(pc.field("address") == address)
        assert sorted(unpack_messages(messages, batches.dtype)) == list(
            range(address, 3000, 50)
        )


def test_salted_join_spreads_hot_key_across_partitions(spark, uncoalesced):
    skewed_df = spark.range(9000).selectExpr("id", "if(id < 6000, -1, id) AS key")
    key_counts_df = skewed_df.groupBy("key").count()
    joined_df = salted_join(skewed_df, key_counts_df, ["key"], size="count", salt="id")
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("count"))
        .collect()
    )
    assert sum(row[2] for row in partition_stats) == 6000 * 6000 + 3000
    assert max(row[1] for row in partition_stats) < 2500
