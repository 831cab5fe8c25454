"""Detect benchmark passages in training documents, allowing for word substitutions.

Both sides are hashed using *spaced seeds*: fixed masks that ignore some positions in a word
n-gram. The masks are chosen so that wherever the allowed substitutions occur, one mask skips them
all. An equi-join on the hashes therefore has no false negatives, and each candidate is verified
against its context. The corpus is read once, and only seeds that pass a Bloom filter are shuffled.
Seeds that occur in many documents are salted to spread verification across tasks.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from millrace.llm.columns import document_key, wrap_rows_with_key
from millrace.llm.salting import JoinSalter
from millrace.plans.skew import broadcast_if_small
from millrace.plans.workspace import Workspace, keep

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _hashed_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed configuration for overlap detection.

    An overlap is ``window`` consecutive words of which at most ``substitutions`` differ. In a
    mask, ``1`` marks a hashed word and ``0`` an ignored one. Raises ``ValueError`` if the masks
    could miss an overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("10111111", "11101111", "11110010011")

    def __post_init__(self) -> None:
        if self.shortest > self.window:
            raise ValueError("no mask fits in the window")
        shifted_masks = [
            {shift + position for position in _hashed_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(
                positions.isdisjoint(substituted) for positions in shifted_masks
            ):
                raise ValueError(f"the masks miss substitutions at words {substituted}")

    @property
    def shortest(self) -> int:
        """The length of the shortest mask."""
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - self.shortest


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    filter_cells: int = 1 << 21,
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    Words are lowercased runs of letters and digits, so punctuation and whitespace are ignored.
    An item shorter than the window must match exactly and in full. An item shorter than every mask
    is too generic to indicate contamination and, like null or empty text, never matches.

    Returns ``doc_id``, ``item_id``, ``first_word`` and ``end_word`` (the zero-based word range in
    the document spanning all overlaps) and ``coverage`` (the fraction of the item's words in an
    overlap). Duplicate rows in either table count once. The broadcast Bloom filter has at most
    ``filter_cells`` rows of 64 bits; its size affects only how many seeds are shuffled.
    """
    overlaps = _compute_overlaps(docs, benchmark, seeds, filter_cells)
    return overlaps.select(
        "key.doc_id", "item_id", "first_word", "end_word", "coverage"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    filter_cells: int = 1 << 21,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the maximum ``coverage`` for each row.

    See :func:`find_overlaps`. No rows are flagged if the benchmark is empty.
    """
    overlap_stats = _compute_overlaps(docs, benchmark, seeds, filter_cells).groupBy(
        "key"
    )
    overlap_stats = overlap_stats.agg(
        count("*").alias("n_items"), F.max("coverage").alias("coverage")
    )
    return (
        docs.select(document_key())
        .join(overlap_stats, "key", "left")
        .select(
            "key.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            zeroifnull("coverage").alias("coverage"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    filter_cells: int = 1 << 21,
) -> DataFrame:
    """Drop the rows of ``docs`` that overlap any benchmark item; see :func:`find_overlaps`."""
    contaminated_keys = (
        _compute_overlaps(docs, benchmark, seeds, filter_cells).select("key").distinct()
    )
    clean_df = wrap_rows_with_key(docs, document_key()).join(
        broadcast_if_small(contaminated_keys), "key", "anti"
    )
    return clean_df.select("row.*")


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, filter_cells: int
) -> DataFrame:
    item_key = struct("item_id", xxhash64("text").alias("content")).alias("key")
    item_seeds = _extract_seeds(benchmark.select(item_key, "text").distinct(), seeds)
    item_seeds = item_seeds.toDF(
        "item", "item_place", "item_words", "seed", "item_context"
    )
    doc_seeds = _extract_seeds(
        docs.select(document_key(), "text"),
        seeds,
        _build_bloom_filter(item_seeds, filter_cells),
    )
    with Workspace(docs.sparkSession, "decontamination") as workspace:
        doc_seeds, metrics = workspace.save_and_measure(
            doc_seeds.drop("n_words"), hits="count(*)"
        )
        salter = JoinSalter(
            doc_seeds.groupBy("seed").count(), ["seed"], "count", metrics["hits"]
        )
        overlaps = _verify_seed_matches(
            salter.deal(doc_seeds, "key", "place"), salter.copy(item_seeds), seeds
        )
        return keep(overlaps, "overlaps")


def _verify_seed_matches(
    doc_seeds: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Join the salted seeds, verify the matches and aggregate overlaps per document and item."""
    # Deduplicate contexts so items sharing a template are verified once, then join the items back.
    contexts = item_seeds.select(
        "seed", "salt", "item_context", _required_overlap_length(seeds)
    ).distinct()
    verified_df = doc_seeds.join(contexts, ["seed", "salt"]).select(
        "key",
        "place",
        *contexts.columns,
        explode(_find_overlap_starts(seeds)).alias("shift"),
    )
    windows = verified_df.join(
        item_seeds.select("*", _required_overlap_length(seeds)), contexts.columns
    )
    start = col("place") + col("shift")
    pairs = windows.groupBy("key", "item", "item_words", "needed").agg(
        F.min(start).alias("first_word"),
        F.max(start + col("needed")).alias("end_word"),
        sort_array(collect_set(col("item_place") + col("shift"))).alias("starts"),
    )
    new_word_counts = transform(
        "starts", lambda offset, i: least(get("starts", i + 1) - offset, col("needed"))
    )
    covered_words = aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)
    coverage = (covered_words / col("item_words")).alias("coverage")
    return pairs.select("key", "item.item_id", "first_word", "end_word", coverage)


def _extract_seeds(
    texts: DataFrame,
    seeds: SpacedSeeds,
    bloom_filter: tuple[DataFrame, Column] | None = None,
) -> DataFrame:
    """Return one seed hash per position and mask, with context covering every enclosing window."""
    words = regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    hashed_df = texts.select(
        "key", transform(words, lambda word: xxhash64(word)).alias("words")
    )
    num_words = array_size("words")
    position = col("place")
    positions = when(
        num_words >= seeds.shortest, sequence(lit(0), num_words - seeds.shortest)
    )

    def get_word(offset: int) -> Column:
        return get("words", position + offset)

    def hash_seed(mask: str) -> Column:
        seed_hash = xxhash64(lit(int(mask, 2)), *map(get_word, _hashed_positions(mask)))
        return when(position + len(mask) <= num_words, seed_hash)

    seeds_df = (
        hashed_df.withColumn("place", explode(positions))
        .withColumn("seed", explode(array(*map(hash_seed, seeds.masks))))
        .filter("seed IS NOT NULL")
    )
    if bloom_filter:
        seeds_df = seeds_df.join(*bloom_filter, "semi")
    context = array(*map(get_word, range(-seeds.lead, seeds.window)))
    return seeds_df.select(
        "key", "place", num_words.alias("n_words"), "seed", context.alias("context")
    )


def _build_bloom_filter(
    seeds_df: DataFrame, num_cells: int
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter table of at most ``num_cells`` rows and its join condition."""
    cell = pmod("seed", lit(num_cells))
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(seed >>> {shift} & 63))" for shift in (46, 52, 58)
        )
    )
    bloom_df = seeds_df.groupBy(cell.alias("cell")).agg(bit_or(bits).alias("bits"))
    return broadcast(bloom_df), (cell == col("cell")) & (
        col("bits").bitwiseAND(bits) == bits
    )


def _required_overlap_length(seeds: SpacedSeeds) -> Column:
    return least("item_words", lit(seeds.window)).alias("needed")


def _find_overlap_starts(seeds: SpacedSeeds) -> Column:
    """Return the start offsets of overlaps, relative to the seed position."""
    required_length = col("needed")
    max_mismatches = when(
        required_length == seeds.window, seeds.substitutions
    ).otherwise(0)
    # Out-of-bounds words in either text are null, so any window containing one sums to null.
    mismatches = zip_with("context", "item_context", lambda a, b: (a != b).cast("int"))

    def is_overlap(shift: Column) -> Column:
        window = F.slice(mismatches, shift + seeds.lead + 1, required_length)
        return aggregate(window, lit(0), lambda acc, x: acc + x) <= max_mismatches

    return F.filter(sequence(lit(-seeds.lead), lit(0)), is_overlap)
