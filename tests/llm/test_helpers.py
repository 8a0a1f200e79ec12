"""Test word splitting, span arithmetic and sums over partitions against plain Python."""

from __future__ import annotations

import random
import re
from itertools import groupby, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from gridtally.llm.spans import SPANS_TYPE, covered_length, replace_spans
from gridtally.llm.tasks import sum_over_partitions
from gridtally.llm.text import ALPHANUMERIC, NON_SPACE, shards, split_words
from tests.llm.corpus import to_binary_array

TEXTS = st.lists(st.text("aZ9 \n\x0b.É_\0😀", max_size=12), min_size=1, max_size=8)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_split_words_matches_regex_for_any_shard_size(texts, shard_bytes):
    for char_classes, pattern in (
        (NON_SPACE, rb"[^ \t-\r]+"),
        (ALPHANUMERIC, rb"[^\0-/:-`{-\x7f]+"),
    ):
        actual = []
        for shard in shards(to_binary_array(texts), shard_bytes):
            assert len(shard) == 1 or sum(map(len, shard.to_pylist())) <= shard_bytes
            tokenized = split_words(shard, char_classes)
            words = tokenized.vocabulary.take(tokenized.ids).to_pylist()
            actual += [words[start:end] for start, end in pairwise(tokenized.bounds)]
        assert actual == [re.findall(pattern, text.encode().lower()) for text in texts]


def test_merges_overlapping_and_adjacent_spans(spark):
    rng = random.Random(0)
    text = "😀bcdéfghijklmnopqrstuvwx"
    starts = [rng.choices(range(20), k=count % 6) for count in range(60)]
    cases = [[(start, start + rng.randint(1, 5)) for start in case] for case in starts]
    df = spark.createDataFrame([(case,) for case in cases], f"spans {SPANS_TYPE}")
    result_df = df.select(
        covered_length(col("spans")), replace_spans(lit(text), col("spans"), "#")
    )

    for case, (length, replaced) in zip(cases, result_df.collect(), strict=True):
        covered_positions = {pos for start, end in case for pos in range(start, end)}
        runs = groupby(range(len(text)), covered_positions.__contains__)
        assert length == len(covered_positions)
        assert replaced == "".join(
            "#" if is_covered else "".join(text[i] for i in positions)
            for is_covered, positions in runs
        )


def test_replace_spans_preserves_boms_and_nulls_at_segment_boundaries(spark):
    texts = ["\ufeffab\ufeffc", "\ufffeab\ufffe\0", "😀ab", None]
    df = spark.createDataFrame(
        [(t, [(1, 3)]) for t in texts], f"text string, spans {SPANS_TYPE}"
    )
    replaced = df.select(replace_spans(col("text"), col("spans"), "#")).collect()
    assert [row[0] for row in replaced] == [
        text and text.replace("ab", "#") for text in texts
    ]


def test_replace_spans_handles_long_text_with_many_spans(spark):
    num_spans = 200_000
    df = spark.range(num_spans, num_spans + 1).selectExpr(
        "repeat('é x😀 yz ', int(id)) AS text",
        "transform(sequence(0, int(id) - 1), n -> struct(8 * n + 2 AS start, 8 * n + 4 AS end)) s",
    )
    replaced = df.select(replace_spans(col("text"), col("s"), "#")).first()[0]
    assert replaced == "é # yz " * num_spans


def test_sums_arrays_across_partitions(spark):
    def count_values(batches):
        values = [batch["id"].to_numpy() % 40_000 for batch in batches]
        return np.bincount(np.concatenate(values), minlength=70_000)

    total = sum_over_partitions(
        spark.range(120_000, numPartitions=5), count_values, 70_000, np.int64
    )
    assert total.tolist() == [3] * 40_000 + [0] * 30_000
