import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, lit, spark_partition_id

from fleetzones.llm.common.skew import salted_join, assign_tiles
from fleetzones.llm.common.words import (
    PUNCTUATION_TRANSLATION,
    hash_words,
    build_shingle_sets,
)
from fleetzones.session import configured
from tests.llm.corpora import lower_ascii, split_words

TEXTS = st.lists(st.text("aAb\x00é.  \n", max_size=60), max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashed = hash_words([text.encode() for text in texts], PUNCTUATION_TRANSLATION)
    words = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        for text in texts
    ]
    assert hashed.sizes.tolist() == [len(text_words) for text_words in words]
    pairs = set(zip(hashed.values.tolist(), sum(words, [])))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_overlap_matches_word_ngram_overlap(texts, width):
    hashed = [
        set(shingles.tolist())
        for shingles in build_shingle_sets([text.encode() for text in texts], width)
    ]
    words = [split_words(lower_ascii(text)) for text in texts]
    ngrams = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in words
    ]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in ngrams for b in ngrams
    ]


def test_hash_depends_on_every_byte_of_long_word():
    words = [b"x" * position + b"y" + b"x" * (40 - position) for position in range(41)]
    assert len(set(hash_words(words, PUNCTUATION_TRANSLATION).values.tolist())) == 41


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(9_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS name")
    group_sizes = (
        df.groupBy("name").agg(count("*").alias("group_size")).where("name < 100")
    )
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined = (
            salted_join(df, group_sizes, "name", "id", "left")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(row.id for row in joined) == list(range(9_000))
    assert all(
        row.group_size == (3_000 if row.name < 0 else 1 if row.name < 100 else None)
        for row in joined
    )
    assert max(Counter(row.task for row in joined if row.name < 0).values()) < 1_800


def test_tiles_are_bounded_and_cover_each_probe_member_pair_once(spark):
    members = spark.range(200).selectExpr(
        "id AS node", "7L AS bucket", "200L AS group_size"
    )
    tiles = {}
    for row in assign_tiles(members, col("node") < 50, lit(50), side=16).collect():
        tiles.setdefault(row.tile, []).append(row)
    pairs = [
        (a.node, b.node)
        for rows in tiles.values()
        for a in rows
        if a.as_probe
        for b in rows
        if b.as_member
    ]
    assert sorted(pairs) == [(a, b) for a in range(50) for b in range(200)]
    assert max(map(len, tiles.values())) < 60
