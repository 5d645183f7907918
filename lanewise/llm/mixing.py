"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Blocks (the method's "seats") are allocated by highest quotient of each source's target and assigned
to shards in that order, so every shard has a whole number of blocks per source and reflects the
overall mix. No step collects a source into one task, or the list of sources onto one machine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.documents import fetch_documents, identity
from lanewise.operators.joins import join_summary, broadcast_if_small
from lanewise.operators.timeline import Timeline
from lanewise.sources.staging import Staging, Store, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Size and layout settings for a source mix.

    The target size is `volume` times the corpus word count, with each word sampled at most
    `max_epochs` times. Blocks hold `block_words` words, or fewer if needed to reach `min_blocks`.
    """

    volume: float = 1.5
    max_epochs: int = 2
    block_words: int = 2048
    min_blocks: int = 65536
    shard_blocks: int = 4096
    seed: int = 42


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a source mix. Holds metadata only, not document text.

    `members` has one row per input row: `identity`, `source`, `size`, seeded hash (`draw`), word
    `offset` within its source, `source_size` and `target`. `seats` has one row per block: `source`,
    block index within that source (`seat`), `shard` and `slot` within the shard.
    """

    members: DataFrame
    seats: DataFrame
    block_words: int
    recipe: MixConfig

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` per `shard` and `source`."""
        return self.seats.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def spans(self) -> DataFrame:
        """Return the document spans in each `shard` and `slot`, as `words` words from `first_word`.

        Each source is treated as a circular sequence of documents in seeded order, and consecutive
        blocks are read from a seeded start. Nothing repeats until the whole source has been
        sampled, and only the documents at either end of the run are partially sampled.
        """
        block_size = self.block_words
        size = F.col("size")
        source_size = F.col("source_size")
        first_block = F.pmod(
            F.xxhash64(F.lit(self.recipe.seed), "source"),
            F.ceil(source_size / block_size),
        )
        epochs = range(self.recipe.max_epochs + 1)
        starts = F.array(
            *(
                F.col("offset") - first_block * block_size + epoch * source_size
                for epoch in epochs
            )
        )

        start, block_index = F.col("start"), F.col("seat")
        block_indices = F.sequence(
            F.floor(start / block_size), F.floor((start + size - 1) / block_size)
        )
        doc_blocks = (
            self.members.where(size > 0)
            .withColumn("start", F.explode(starts))
            .where((start + size > 0) & (start < F.col("target") + block_size))
            .withColumn("seat", F.explode(block_indices))
        )
        first_word = F.greatest(block_index * block_size - start, F.lit(0))
        word_count = F.least((block_index + 1) * block_size - start, size) - first_word
        return join_summary(doc_blocks, self.seats, "source", "seat").select(
            "shard",
            "slot",
            "source",
            "identity.doc_id",
            "offset",
            first_word.alias("first_word"),
            word_count.alias("words"),
        )

    def taken(self) -> DataFrame:
        """Return `members` with each row's sampled word count (`taken`), including repeats."""
        word_counts = (
            self.spans().groupBy("source", "offset").agg(F.sum("words").alias("taken"))
        )
        members = join_summary(
            self.members, word_counts, "source", "offset", how="left"
        )
        return members.withColumn(
            "taken", F.zeroifnull(F.when(F.col("size") > 0, F.col("taken")))
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows unchanged, each repeated by its rounded sample count.

        One contiguous (possibly wrapping) range of each source is sampled once more than the rest,
        so two hash ranges determine the repeat counts and texts can be replicated map-side. Only
        rows on a range boundary are shuffled: rows with the same id share a hash but may fall on
        either side of the boundary.
        """
        sample_hash = F.col("draw")
        repeat_count = F.round(F.col("taken") / F.col("size")).cast("int")
        sample_counts = materialize(
            self.taken()
            .where(F.col("size") > 0)
            .select("source", "draw", "offset", "identity", repeat_count.alias("times"))
        )
        ranges = broadcast_if_small(
            materialize(_compute_sampling_ranges(sample_counts))
        )
        on_boundary = F.array_contains(
            F.concat("ranges.first", "ranges.last"), sample_hash
        )
        matching_ranges = F.filter(
            "ranges",
            lambda bounds: sample_hash.between(bounds["first"], bounds["last"]),
        )
        innermost_range = F.array_max(matching_ranges)

        rows = docs.where(F.regexp_like("text", F.lit(_WORD_PATTERN)))
        rows = rows.select(
            "source", _sampling_hash(self.recipe), F.struct("*").alias("row")
        )
        rows = join_summary(rows, ranges, "source")
        repeats = F.explode(F.array_repeat(F.lit(0), innermost_range["times"]))
        interior_docs = rows.where(~on_boundary).select("row", repeats).select("row.*")

        copies = F.explode(F.array_repeat("identity", "times")).alias("identity")
        boundary_keys = (
            join_summary(sample_counts, ranges, "source")
            .where(on_boundary)
            .select(copies)
        )
        return interior_docs.union(
            fetch_documents(rows.where(on_boundary).select("row.*"), boundary_keys)
        )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Build a sampling plan from `weights`, which has one (`source`, `weight`) row per source.

    Null is treated as a regular source, and sources without a positive weight are excluded. Null
    and blank texts have size 0 and are never sampled. Duplicate rows count as separate documents.
    Quotient ties are broken by source order. The plan is deterministic given the rows and config.
    """
    with Staging(docs.sparkSession) as staging:
        size = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
            "long"
        )
        doc_sizes = staging.store(
            docs.select(
                identity(), "source", size.alias("size"), _sampling_hash(config)
            )
        )
        sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = join_summary(
            sources, weights.select("source", "weight"), "source", how="left"
        )
        targets = _compute_source_targets(staging.store(sources), config, staging.store)

        total_words = targets.agg(F.sum("target")).first()[0] or 0
        block_words = max(
            1, min(config.block_words, round(total_words) // config.min_blocks)
        )
        blocks = _allocate_blocks(
            targets, round(round(total_words) / block_words), block_words, config
        )

        ordered_docs = Timeline.of(
            doc_sizes, ["source"], ["draw", "identity"], staging.store
        )
        members = ordered_docs.with_total_before("offset", "size").rows
        members = materialize(
            join_summary(members, broadcast_if_small(targets), "source")
        )
    return MixPlan(members, blocks, block_words, config)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from `cycle` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select("source", F.isnull("source").alias("unnamed")).distinct()
    numbered = Timeline.of(sources, [], ["unnamed", "source"]).with_number("place").rows
    cycle_index = ((F.col("place") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", F.get(F.lit(list(cycle)), cycle_index).alias("weight")
    )


def _sampling_hash(config: MixConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), "doc_id").alias("draw")


def _compute_sampling_ranges(sample_counts: DataFrame) -> DataFrame:
    """Return each source's `ranges`: the `first` and `last` hash for each repeat count (`times`).

    A source has at most two ranges. If they are nested, the inner one has the later `start`.
    """
    min_hash = F.min("draw").alias("first")
    max_hash = F.max("draw").alias("last")
    return (
        sample_counts.groupBy("source", "times")
        .agg(F.min("offset").alias("start"), min_hash, max_hash)
        .groupBy("source")
        .agg(
            F.collect_list(F.struct("start", "first", "last", "times")).alias("ranges")
        )
    )


def _source_word_limit(config: MixConfig) -> Column:
    return F.col("source_size") * config.max_epochs


def _compute_source_targets(
    sources: DataFrame, config: MixConfig, store: Store
) -> DataFrame:
    """Compute each source's `target` word count by weight, redistributing any excess over its limit.

    Uses water-filling: sources saturate in order of limit / weight. Assuming all earlier sources
    are saturated gives a candidate number of words per unit weight, and the maximum is the solution.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = sources.withColumns(
        {"weight": weight, "limit": _source_word_limit(config)}
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    words_per_weight = 0.0
    if total_weight:
        weighted_sources = sources.where(weight > 0).withColumn(
            "room", F.col("limit") / weight
        )
        ordered = Timeline.of(weighted_sources, [], ["room", "source"], store)
        running_totals = ordered.with_total_before("full", "limit").with_total_before(
            "spent", "weight"
        )
        candidate_rate = F.try_divide(
            total_size * config.volume - F.col("full"), total_weight - F.col("spent")
        )
        words_per_weight = running_totals.rows.agg(F.max(candidate_rate)).first()[0]
    target = F.least(F.col("limit").cast("double"), weight * words_per_weight)
    return sources.select("source", "source_size", target.alias("target"))


def _allocate_blocks(
    targets: DataFrame, num_blocks: int, block_words: int, config: MixConfig
) -> DataFrame:
    """Allocate `num_blocks` blocks by highest quotient: target / 1, target / 3, target / 5, etc.

    Blocks entirely beyond a source's target, or partly beyond its limit, are not candidates.
    """
    num_candidates = F.least(
        F.ceil(F.col("target") / block_words),
        F.floor(_source_word_limit(config) / block_words),
    )
    # Generate candidates in shard-sized chunks to spread a large source across many tasks.
    chunk_starts = F.sequence(F.lit(0), num_candidates - 1, F.lit(config.shard_blocks))
    block_indices = F.sequence(
        "first", F.least(F.col("first") + config.shard_blocks, num_candidates) - 1
    )
    quotients = (
        targets.where(num_candidates > 0)
        .withColumn("first", F.explode(chunk_starts))
        .repartition(
            targets.sparkSession.sparkContext.defaultParallelism, "source", "first"
        )
        .withColumn("seat", F.explode(block_indices))
        .select(
            "source",
            "seat",
            (-F.col("target") / (2 * F.col("seat") + 1)).alias("priority"),
        )
    )
    ranked = Timeline.of(quotients, [], ["priority", "source"]).with_number("rank").rows
    position = F.col("rank") - 1
    return ranked.where(position < num_blocks).select(
        "source",
        "seat",
        F.floor(position / config.shard_blocks).alias("shard"),
        (position % config.shard_blocks).alias("slot"),
    )
