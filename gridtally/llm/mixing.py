"""Weighted interleaving of sources using proportionate-fair (Pfair) scheduling.

Each source is a shuffled, endlessly repeated stream of its documents, split into fixed-size
blocks. Block ``j`` of a source of weight ``w`` is released at slot ``floor(j / w)`` and is due
before slot ``ceil((j + 1) / w)``. Assigning each slot to the released block with the earliest
deadline meets every deadline, so after any number of slots each source is less than one block away
from its target share (Baruah et al., "Proportionate Progress", 1996).

Weights are converted to integer quotas of a repeating cycle. Only that cycle is computed
sequentially; each document's slots are then derived arithmetically, in parallel.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from gridtally.llm.spans import encode_utf32, slice_utf32
from gridtally.sources.workspace import materialize

# Limits the size of the quotas and the schedule, which are computed on the driver and broadcast.
MAX_SOURCES = 100_000

# A source is shuffled in at least 2**8 buckets, and in more if they would exceed this size.
_BUCKET_CHARS = 1 << 25

# Sources needing more than _EPOCHS_IN_PLACE epochs are repartitioned in epoch ranges of about
# _LAP_CHARS characters. Each row adds _ROW_CHARS of overhead, regardless of text length.
_EPOCHS_IN_PLACE = 8
_LAP_CHARS = 1 << 22
_ROW_CHARS = 64

# Texts at least this long are faster to slice in a fixed-width encoding (UTF-32).
_LONG_TEXT_CHARS = 1 << 15

_CYCLE_SCHEMA = "_source string, _turn long, _slot long, _release long, _deadline long"
_DEMAND_SCHEMA = "_source string, _quota long, _total long, _wanted long"


@dataclass(frozen=True)
class MixtureSettings:
    """Source mixing settings. Sizes are in characters, plus one for the end of each document.

    If ``weights`` is not set, a source's weight is its size raised to ``exponent``, which upsamples
    small sources. Weights are exact if they fit a cycle of at most ``resolution`` blocks, and are
    otherwise rounded to that resolution. The mixture is ``n_blocks`` long, or by default just long
    enough to include every document; sources that are exhausted earlier are repeated.
    """

    weights: Mapping[str, float] | None = None
    exponent: float = 0.5
    block_chars: int = 8192
    n_blocks: int | None = None
    resolution: int = 10_000
    seed: int = 0


class ScheduledBlock(NamedTuple):
    """A block's assigned slot and its scheduling window, ``release <= slot < deadline``."""

    slot: int
    release: int
    deadline: int


def weights_to_quotas(weights: Mapping[str, float], resolution: int) -> dict[str, int]:
    """Convert weights to the smallest proportional integer quotas, each at least 1.

    Rounding errors accumulate with every cycle, so shares such as thirds use their exact common
    denominator. Shares are rounded only if they have no common denominator up to ``resolution``.
    """
    total = math.fsum(weights.values())
    shares = {name: float(weight) / total for name, weight in weights.items()}
    fractions = [
        Fraction(share).limit_denominator(resolution) for share in shares.values()
    ]
    period = resolution
    if all(map(math.isclose, fractions, shares.values())):
        period = min(
            period, math.lcm(*{fraction.denominator for fraction in fractions})
        )
    quotas = {name: max(1, round(share * period)) for name, share in shares.items()}
    divisor = math.gcd(*quotas.values())
    return {name: quota // divisor for name, quota in quotas.items()}


def build_pfair_schedule(quotas: Mapping[str, int]) -> dict[str, list[ScheduledBlock]]:
    """Schedule one cycle of blocks, earliest deadline first, breaking ties by source name."""
    period = sum(quotas.values())
    releases_by_slot: list[list[tuple[int, str, int]]] = [[] for _ in range(period)]
    for name, quota in quotas.items():
        for block in range(quota):
            release = block * period // quota
            deadline = -(-(block + 1) * period // quota)
            releases_by_slot[release].append((deadline, name, release))

    schedule: dict[str, list[ScheduledBlock]] = {name: [] for name in quotas}
    ready_queue: list[tuple[int, str, int]] = []
    for slot, blocks in enumerate(releases_by_slot):
        for released_block in blocks:
            heapq.heappush(ready_queue, released_block)
        deadline, name, release = heapq.heappop(ready_queue)
        schedule[name].append(ScheduledBlock(slot, release, deadline))
    return schedule


def _target_block_counts(
    schedule: Mapping[str, list[ScheduledBlock]],
    source_chars: Mapping[str, int],
    settings: MixtureSettings,
) -> dict[str, int]:
    """Return the number of blocks each source contributes to the mixture."""
    period = sum(map(len, schedule.values()))

    def count_required_slots(name: str) -> int:
        full_cycles, block_index = divmod(
            (source_chars[name] - 1) // settings.block_chars, len(schedule[name])
        )
        return full_cycles * period + schedule[name][block_index].slot + 1

    n_blocks = settings.n_blocks
    if n_blocks is None:
        n_blocks = max(map(count_required_slots, schedule), default=0)
    return {
        name: n_blocks // period * len(blocks)
        + bisect_left(blocks, (n_blocks % period,))
        for name, blocks in schedule.items()
    }


def _with_offsets(docs: DataFrame, largest: int, seed: int) -> DataFrame:
    """Add ``_offset``, each document's start position in the shuffled stream of its source.

    Each source is bucketed by the leading bits of the shuffle key. Prefix sums are computed within
    buckets and across bucket totals, so the result does not depend on the number of buckets.
    """
    bucket_bits = max(8, (largest // _BUCKET_CHARS).bit_length())
    bucketed_docs = docs.withColumn(
        "_key", xxhash64(lit(seed), "doc_id", "_size")
    ).withColumn("_bucket", shiftright("_key", 64 - bucket_bits))

    def sum_preceding_sizes(window: Window) -> Column:
        running_total = F.sum("_size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - col("_size")

    bucket_keys = ["_source", "_bucket"]
    bucket_offsets = materialize(
        bucketed_docs.groupBy(*bucket_keys)
        .agg(F.sum("_size").alias("_size"))
        .select(
            *bucket_keys,
            sum_preceding_sizes(Window.partitionBy("_source").orderBy("_bucket")).alias(
                "_offset"
            ),
        ),
        "bucket-starts",
    )
    local_offset = sum_preceding_sizes(
        Window.partitionBy(*bucket_keys).orderBy("_key", "doc_id", "_size")
    )
    joined = bucketed_docs.drop("_offset").join(bucket_offsets, bucket_keys)
    return joined.withColumn("_offset", col("_offset") + local_offset).drop(
        "_key", "_bucket"
    )


def _with_epochs(
    docs: DataFrame, source_chars: Mapping[str, int], target_chars: Mapping[str, int]
) -> DataFrame:
    """Repeat each document once per ``epoch`` until its source reaches ``target_chars``.

    A few documents can make up much of a mixture. To avoid skew, the epochs of such a source are
    split into ranges, which are repartitioned before being exploded.
    """
    rows = docs.selectExpr("*", "(_wanted - 1 - _offset) DIV _total AS _last_epoch")
    epoch_ranges = rows.selectExpr("*", "0L AS _first_epoch")
    skewed_targets = {
        name: n
        for name, n in target_chars.items()
        if n > _EPOCHS_IN_PLACE * source_chars[name]
    }
    if skewed_targets:
        is_skewed = col("_source").isin(*skewed_targets)
        n_partitions = 1 + sum(skewed_targets.values()) // _BUCKET_CHARS
        range_size = f"greatest({_LAP_CHARS} DIV (_size + {_ROW_CHARS}), 1)"
        epoch_ranges = epoch_ranges.filter(~is_skewed).unionByName(
            rows.filter(is_skewed)
            .selectExpr(
                "*", f"explode(sequence(0L, _last_epoch, {range_size})) AS _first_epoch"
            )
            .withColumn(
                "_last_epoch",
                F.expr(f"least(_last_epoch, _first_epoch + {range_size} - 1)"),
            )
            .repartition(n_partitions, "_source", "_offset", "_first_epoch")
        )
    return epoch_ranges.selectExpr(
        "*", "explode(sequence(_first_epoch, _last_epoch)) AS epoch"
    )


def mix_sources(
    docs: DataFrame, settings: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Interleave sources by weight, returning one row per document chunk in each block.

    Sort by ``slot, offset`` to get the reading order. Input columns are preserved, with ``text``
    sliced to the chunk. ``block`` is the block index within the ``source``, and ``release`` and
    ``deadline`` are its scheduling window. The chunk spans ``start`` to ``end`` of its document, in
    pass ``epoch`` over the source. ``target_weight`` is the source's weight, rounded if necessary.

    A null source is treated as "". Sources without a positive weight are excluded, and weights are
    renormalized over the sources present. An empty or null text still occupies one character, a
    long text spans multiple blocks, and duplicate rows count as separate documents. Deadline ties
    are broken by source name. Empty input gives empty output, and input columns named like the
    added columns are overwritten.
    """
    spark = docs.sparkSession
    block_size = settings.block_chars
    column_aliases = {
        name: "_text" if name.lower() == "text" else f"_column_{i}"
        for i, name in enumerate(docs.columns)
    }
    sized_docs = docs.select(
        *(struct("*")[name].alias(alias) for name, alias in column_aliases.items()),
        "doc_id",
        coalesce(col("source").cast("string"), lit("")).alias("_source"),
        (coalesce(length("text"), lit(0)).cast("bigint") + 1).alias("_size"),
    )
    source_chars = dict(
        sized_docs.groupBy("_source")
        .agg(F.sum("_size"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(source_chars) > MAX_SOURCES:
        raise ValueError(
            f"there are over {MAX_SOURCES} sources; group them before mixing"
        )
    weights = settings.weights
    if weights is None:
        weights = {
            name: total**settings.exponent for name, total in source_chars.items()
        }
    active_weights = {
        name: weight
        for name, weight in weights.items()
        if weight > 0 and name in source_chars
    }
    quotas = weights_to_quotas(active_weights, settings.resolution)
    schedule = build_pfair_schedule(quotas)
    period = sum(quotas.values())
    target_chars = {
        name: n * block_size
        for name, n in _target_block_counts(schedule, source_chars, settings).items()
    }

    def create_broadcast_df(rows: list[tuple], schema: str) -> DataFrame:
        names = [field.split()[0] for field in schema.split(",")]
        columns = {name: [row[i] for row in rows] for i, name in enumerate(names)}
        return broadcast(spark.createDataFrame(pa.table(columns), schema))

    demand_rows = [
        (name, quotas[name], source_chars[name], target_chars[name]) for name in quotas
    ]
    schedule_rows = [
        (name, i, *block) for name in schedule for i, block in enumerate(schedule[name])
    ]
    docs_with_offsets = (
        _with_offsets(sized_docs, max(source_chars.values(), default=0), settings.seed)
        .join(create_broadcast_df(demand_rows, _DEMAND_SCHEMA), "_source")
        .filter("_offset < _wanted")
    )
    is_long = col("_size") >= _LONG_TEXT_CHARS
    chunks = (
        _with_epochs(docs_with_offsets, source_chars, target_chars)
        .withColumn("_wide", when(is_long, encode_utf32(col("_text"))))
        .selectExpr("*", "epoch * _total + _offset AS _first")
        .selectExpr("*", "least(_first + _size, _wanted) - 1 AS _last")
        .selectExpr(
            "*",
            f"explode(sequence(_first DIV {block_size}, _last DIV {block_size})) AS block",
        )
        .selectExpr(
            "*",
            "block % _quota AS _turn",
            f"block DIV _quota * {period} AS _cycle_start",
        )
        .join(create_broadcast_df(schedule_rows, _CYCLE_SCHEMA), ["_source", "_turn"])
    )
    output_exprs = {
        "slot": "_cycle_start + _slot",
        "offset": f"greatest(_first - block * {block_size}, 0)",
        "block": "block",
        "release": "_cycle_start + _release",
        "deadline": "_cycle_start + _deadline",
        "epoch": "epoch",
        "start": f"greatest(block * {block_size} - _first, 0)",
        "end": f"least((block + 1) * {block_size} - _first, _size)",
        "target_weight": f"try_divide(_quota, {period})",
    }
    chunk_text = when(
        is_long, slice_utf32(col("_wide"), col("start"), col("end"))
    ).otherwise(F.expr("substring(_text, int(start + 1), int(end - start))"))
    passthrough_cols = (
        name for name in docs.columns if name.lower() not in output_exprs
    )
    return (
        chunks.withColumns({name: F.expr(expr) for name, expr in output_exprs.items()})
        .withColumn("_text", chunk_text)
        .select(
            *(col(column_aliases[name]).alias(name) for name in passthrough_cols),
            *output_exprs,
        )
    )
