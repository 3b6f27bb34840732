"""Verify near-duplicate candidates in bounded-size tasks, without materializing candidate pairs.

The input consists of *candidate groups*: rows of ``(leader, id, weight)``, where any two texts that may match
share a leader and ``weight`` is a text's memory cost in a task. A group that fits in memory is verified by a
single task, which returns at most one edge per text.

Texts in *oversized* groups are regrouped by prefix filtering (Xiao et al., 2008), which is exact: matching texts
share one of their rarest shingles. This breaks up groups that have only boilerplate in common. A group that is
still too large is a cluster of near duplicates. It is split into chunks, with its most representative text
replicated to each, and only texts left unconnected to that representative are compared across chunks.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from smeltery.llm.memory import releasing_memory
from smeltery.llm.resemblance import JaccardMatcher
from smeltery.operators.skew import broadcast_if_small
from smeltery.session import Stage

# Most tiles hold a few short texts, for which releasing memory would take longer than the comparison itself.
_LARGE_TILE_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilarityVerifier:
    """Finds near-duplicate edges among ``texts`` (``id``, ``text``), loading about ``task_bytes`` per task."""

    texts: DataFrame
    resemblance: JaccardMatcher
    task_bytes: int
    stage: Stage

    def links(self, candidate_groups: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` connecting all ids that match, directly or transitively, within candidate groups."""
        fits_in_task = col("chunks") == 1
        members = self.stage(
            self._with_chunks(candidate_groups),
            "chunked",
            fitting=count_if(fits_in_task),
        )
        small_groups = members.rows.filter(fits_in_task).withColumn("tile", lit(0))
        components = self._settle(
            broadcast_if_small(small_groups, members.count), self.texts
        )
        if members.metrics["fitting"] < members.count:
            oversized = broadcast_if_small(
                members.rows.filter(~fits_in_task).select("id", "weight").distinct(),
                members.count,
            )
            components = components.union(
                self._settle_crowd(
                    self.stage(self.texts.join(oversized, "id"), "crowd").rows
                )
            )
        return components.filter("id <> root").select("id", "root").toDF("a", "b")

    def _settle(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Label each member with its connected component's ``root`` per ``tile``. A leader is always a root."""
        matcher = self.resemblance
        find_components_and_release = releasing_memory(matcher.components)

        def cluster_tile(tile: pa.Table) -> pa.Table:
            is_non_leader = pc.not_equal(tile["id"], tile["leader"])
            sorted_tile = tile.append_column("follows", is_non_leader).sort_by(
                [("follows", "ascending"), ("id", "ascending")]
            )
            find_components = (
                matcher.components
                if tile.nbytes < _LARGE_TILE_BYTES
                else find_components_and_release
            )
            roots = sorted_tile["id"].take(
                find_components(sorted_tile["text"].combine_chunks())
            )
            return sorted_tile.select(["leader", "id", "weight"]).append_column(
                "root", roots
            )

        tiles = (
            texts.select("id", "text")
            .join(members, "id")
            .select("leader", "tile", "id", "weight", "text")
        )
        return tiles.groupBy("leader", "tile").applyInArrow(
            cluster_tile, "leader long, id long, weight long, root long"
        )

    def _settle_crowd(self, texts: DataFrame) -> DataFrame:
        groups = self._with_chunks(
            self.stage(self._by_rare_shingles(texts), "families").rows
        )
        chunk_ids = when(
            col("id") == col("leader"), _all_chunk_ids("chunks")
        ).otherwise(array(_assign_chunk("chunks")))
        chunk_components = self.stage(
            self._settle(groups.withColumn("tile", explode(chunk_ids)), texts), "chunks"
        ).rows
        return chunk_components.union(
            self._settle(self._across_chunks(chunk_components), texts)
        )

    def _by_rare_shingles(self, texts: DataFrame) -> DataFrame:
        """Use prefix filtering to build candidate groups that cover every matching pair in ``texts``.

        With shingles ordered from rare to frequent, the first shingle that two matching texts share must leave
        each with enough ``remaining`` shingles to reach the required overlap. For the smaller text, that is also
        enough to match a text of its own size.
        """
        meets_threshold = self.resemblance.suffices
        size = col("size")
        remaining = col("remaining")
        shingle_sets = texts.select(
            "id", "weight", self.resemblance.shingle_hashes(col("text")).alias("set")
        )
        sized_sets = self.stage(shingle_sets, "sets").rows.withColumn(
            "size", array_size("set").cast("long")
        )
        shingles = sized_sets.select(
            "id", "weight", "size", explode("set").alias("shingle")
        )
        frequencies = self.stage(
            shingles.groupBy("shingle").count().filter("count > 1"), "frequencies"
        ).rows

        text_window = Window.partitionBy("id")
        ranked = shingles.join(frequencies, "shingle").withColumns(
            {
                "remaining": row_number()
                .over(text_window.orderBy(desc("count"), "shingle"))
                .cast("long"),
                "typicality": F.sum("count").over(text_window) / size,
            }
        )
        prefixes = self.stage(
            ranked.filter(meets_threshold(remaining, size, remaining)), "prefixes"
        ).rows
        representative_id = F.max(struct("typicality", "id"))["id"]
        prefix_index = (
            prefixes.filter(meets_threshold(remaining, size, size))
            .groupBy("shingle")
            .agg(representative_id.alias("leader"), F.min(size).alias("least_size"))
        )
        prefix_matches = prefixes.join(
            self.stage(prefix_index, "anchors").rows, "shingle"
        )
        candidates = prefix_matches.filter(
            meets_threshold(remaining, size, col("least_size"))
        )
        return candidates.select("leader", "id", "weight").distinct()

    def _across_chunks(self, components: DataFrame) -> DataFrame:
        """Build tiles that compare each member not yet connected to its leader with the rest of its split group."""
        is_unmatched = col("root") != col("leader")
        weight = col("weight")
        n_unmatched_chunks = col("apart_chunks")
        n_matched_chunks = col("joined_chunks")
        unresolved_groups = (
            components.groupBy("leader")
            .agg(
                self._chunks_for(weight).alias("chunks"),
                self._chunks_for(when(is_unmatched, weight).otherwise(0)).alias(
                    "apart_chunks"
                ),
                self._chunks_for(when(~is_unmatched, weight).otherwise(0)).alias(
                    "joined_chunks"
                ),
            )
            .filter((col("chunks") > 1) & (n_unmatched_chunks > 0))
            .withColumn("chunks", n_unmatched_chunks + n_matched_chunks)
        )
        chunk_id = when(is_unmatched, _assign_chunk("apart_chunks")).otherwise(
            n_unmatched_chunks + _assign_chunk("joined_chunks")
        )
        other_chunk_ids = when(is_unmatched, _all_chunk_ids("chunks")).otherwise(
            _all_chunk_ids("apart_chunks")
        )
        return (
            components.join(self.stage(unresolved_groups, "open").rows, "leader")
            .withColumn("other", explode(other_chunk_ids))
            .withColumn(
                "tile",
                least(chunk_id, "other") * col("chunks") + greatest(chunk_id, "other"),
            )
        )

    def _with_chunks(self, members: DataFrame) -> DataFrame:
        """Drop singleton groups and add ``chunks``, the number of chunks each group must be split into."""
        n_chunks = self._chunks_for(col("weight"))
        sizes = members.groupBy("leader").agg(
            n_chunks.alias("chunks"), count("*").alias("n")
        )
        return members.join(
            self.stage(sizes.filter("n > 1").drop("n"), "sizes").rows, "leader"
        )

    def _chunks_for(self, weight: Column) -> Column:
        return ceil(F.sum(weight) / self.task_bytes)


def _assign_chunk(chunk_count_col: str) -> Column:
    return pmod(xxhash64("id"), col(chunk_count_col))


def _all_chunk_ids(chunk_count_col: str) -> Column:
    return sequence(lit(0), col(chunk_count_col) - 1)
