"""Block-level sampling of data sources to match target mixture weights.

Each source's words are packed into fixed-length blocks. The number of blocks that each output shard
takes from each source is sampled first. A source's draws then follow a pseudorandom permutation of
its block indexes, reshuffled every epoch, and the blocks are joined by index. All of this uses word
counts only; texts are reread just to extract the sampled ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from wattledger.errors import ConfigurationError
from wattledger.llm.expressions import let
from wattledger.llm.rows import (
    ROW_KEY,
    skew_join_with_counts,
    with_row_key,
    get_shuffle_partitions,
    with_cumulative_offset,
    replace_row_text,
)
from wattledger.operators.scaling import running_total
from wattledger.session import written

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_WITH_SPACE_PATTERN = _WORD_PATTERN + r"[\x20\x09-\x0D]*"
_SHUFFLE_STEPS = 32
_TICKETS_PER_ROW = 4096

# Uniquely identifies a packed document, even among duplicate rows.
_PLACEMENT_COLUMNS = ["source_key", "start", "size"]


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, in code-point order with nulls last."""
    sources_df = (
        docs.select("source").distinct().withColumn("unnamed", isnull("source"))
    )
    numbered_df = running_total(
        sources_df, "number", lit(1), order=["unnamed", "source"]
    )
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    return numbered_df.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size - 1``, seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which is a bijection for any size.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), size) - position, size)
        return when(
            xxhash64(key, step, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_STEPS)), index.cast("long"), swap_or_not
    )


class SourceMix:
    """A weighted sample of ``docs`` by ``source``, given a table of ``source`` and ``weight``.

    A total of ``budget`` times the corpus word count is allocated to the sources by weight. Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the
    other sources by weight. Targets are rounded to the nearest word. Blocks have ``block_words``
    words, except for a source's final block and its final draw.

    A word is a run of characters other than ASCII whitespace. Null and empty texts have size 0 and are
    never sampled; long texts span several blocks. A null source is treated as a regular source. Sources
    without a positive weight are not sampled, and duplicate weight entries are summed. Every row is a
    separate document, even if its id is null or duplicated. Empty input produces empty output. The
    result is deterministic for the same rows and ``seed``, regardless of partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_epochs: float = 2.0,
        block_words: int = 512,
        shard_blocks: int = 4096,
        seed: int = 0,
    ) -> None:
        if min(budget, max_epochs) < 0 or min(block_words, shard_blocks) < 1:
            raise ConfigurationError(
                "a mix needs a budget and epochs of 0 or more, and blocks and shards of 1 or more"
            )
        self._docs = docs
        self._block_words = block_words
        self._shard_blocks = shard_blocks
        self._seed = lit(seed)
        sizes_df = written(
            with_row_key(docs).select(
                *ROW_KEY,
                "row.doc_id",
                "row.source",
                _null_safe_source_key("row.source"),
                coalesce(regexp_count("row.text", lit(_WORD_PATTERN)), lit(0))
                .cast("long")
                .alias("size"),
                xxhash64(self._seed, "row_hash").alias("lot"),
            )
        )
        self._sources = written(
            _compute_source_targets(sizes_df, weights, budget, max_epochs)
        )
        self._packed = written(
            with_cumulative_offset(
                sizes_df, "start", col("size"), within="source_key", order_hash="lot"
            )
        )
        self._slots = written(self._fill_slots(self._draw_counts()))

    def account(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, source size and ``target``, and number of words ``taken``."""
        taken_df = (
            self._excerpts()
            .groupBy(*_PLACEMENT_COLUMNS)
            .agg(F.sum("words").alias("taken"))
        )
        with_targets_df = skew_join_with_counts(
            self._packed,
            self._sources,
            "source_key",
            "documents",
            ["start", "row_hash"],
        )
        return with_targets_df.join(taken_df, _PLACEMENT_COLUMNS, "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return one row per sampled block, with ``shard`` and ``slot`` defining the training order.

        The other columns are ``source``, ``epoch``, ``words``, ``doc_ids`` and ``text``.
        """
        span = struct("shard", "slot", "epoch", "start", "first_word", "words")
        spans_df = (
            self._excerpts()
            .groupBy(*ROW_KEY, *_PLACEMENT_COLUMNS)
            .agg(collect_list(span).alias("cuts"))
        )

        def add_span_text(words: Column) -> Column:
            return transform(
                "cuts",
                lambda span: span.withField("text", _slice_words(words, span, " ")),
            )

        spans_with_text = let(
            regexp_extract_all("row.text", lit(_WORD_PATTERN), 0), add_span_text
        )
        excerpts_df = self._with_rows(spans_df).select(
            "row.doc_id", "row.source", inline(spans_with_text)
        )
        sorted_excerpts = array_sort(collect_list(struct("start", "doc_id", "text")))
        return excerpts_df.groupBy("shard", "slot", "source", "epoch").agg(
            F.sum("words").alias("words"),
            sorted_excerpts["doc_id"].alias("doc_ids"),
            array_join(sorted_excerpts["text"], " ").alias("text"),
        )

    def documents(self) -> DataFrame:
        """Return one row per document and epoch in the input schema, with only the words sampled in that epoch."""
        spans = array_sort(collect_list(struct("first_word", "words"))).alias("cuts")
        spans_df = (
            self._excerpts()
            .groupBy(*ROW_KEY, *_PLACEMENT_COLUMNS, "epoch")
            .agg(spans, F.sum("words").alias("taken"))
        )

        def concat_spans(words: Column) -> Column:
            return array_join(
                transform("cuts", lambda span: _slice_words(words, span, "")), ""
            )

        partial_text = let(
            regexp_extract_all("row.text", lit(_WORD_WITH_SPACE_PATTERN), 0),
            concat_spans,
        )
        text = when(col("taken") == col("size"), col("row.text")).otherwise(
            partial_text
        )
        sampled_df = self._with_rows(spans_df).withColumn("drawn", text)
        return sampled_df.select(
            replace_row_text(self._docs, col("drawn")).alias("row")
        ).select("row.*")

    def _draw_counts(self) -> DataFrame:
        """Sample the number of blocks that each shard takes from each source.

        Every block in a source's quota gets a global index (``ticket``), and the permuted index determines
        its shard. The counts are therefore multinomial, conditioned on every source meeting its quota.
        """
        block_words = self._block_words
        quotas_df = (
            self._sources.filter("quota > 0")
            .withColumn(
                "blocks", expr(f"(source_size + {block_words - 1}) div {block_words}")
            )
            .withColumn(
                "tickets",
                expr(
                    f"(quota div source_size) * blocks + (quota % source_size + {block_words - 1}) div {block_words}"
                ),
            )
        )
        cumulative_df = written(
            running_total(
                quotas_df, "tickets_so_far", col("tickets"), order=["source_key"]
            )
        )
        total_blocks = cumulative_df.agg(F.max("tickets_so_far")).first()[0] or 1
        first_index = col("tickets_so_far") - col("tickets")
        last_index = col("tickets_so_far") - 1
        chunks_df = cumulative_df.withColumn(
            "bundle", explode(sequence(first_index, last_index, lit(_TICKETS_PER_ROW)))
        )
        chunk_indexes = sequence(
            "bundle", least(col("bundle") + (_TICKETS_PER_ROW - 1), last_index)
        )
        return (
            chunks_df.repartition(get_shuffle_partitions(cumulative_df), "bundle")
            .withColumn("ticket", explode(chunk_indexes))
            .withColumn(
                "dealt", permute_index(col("ticket"), lit(total_blocks), self._seed)
            )
            .withColumn("shard", expr(f"dealt div {self._shard_blocks}"))
            .groupBy("shard", "source_key", "source_size", "quota", "blocks")
            .count()
        )

    def _fill_slots(self, counts_df: DataFrame) -> DataFrame:
        """Assign a source ``block`` to every slot of every shard, along with the number of words ``used``.

        A source's trailing partial block is excluded from the permutation, so it comes last in every epoch.
        """
        block_words = self._block_words
        cumulative_df = running_total(
            written(counts_df),
            "drawn",
            col("count"),
            order=["shard"],
            within=["source_key"],
        )
        # Repartition explicitly: Spark would keep these few rows in one task, though each explodes into many draws.
        by_shard_df = cumulative_df.repartition(
            get_shuffle_partitions(counts_df), "shard"
        )
        draws_df = by_shard_df.withColumn(
            "draw", explode(expr("sequence(drawn - count, drawn - 1)"))
        )
        indexed_df = draws_df.withColumns(
            {"epoch": expr("draw div blocks"), "index": expr("draw % blocks")}
        )
        index = col("index")
        full_blocks = expr(f"source_size div {block_words}")
        permuted_index = permute_index(
            index, full_blocks, xxhash64(self._seed, "source_key", "epoch")
        )
        epoch_words = least(
            "source_size", col("quota") - col("epoch") * col("source_size")
        )
        slot_window = Window.partitionBy("shard").orderBy(
            xxhash64(self._seed, "draw", "source_key")
        )
        return indexed_df.select(
            "shard",
            (row_number().over(slot_window) - 1).alias("slot"),
            "source_key",
            "epoch",
            when(index < full_blocks, permuted_index).otherwise(index).alias("block"),
            least(lit(block_words), epoch_words - index * block_words).alias("used"),
        )

    def _excerpts(self) -> DataFrame:
        """Join each slot to the documents in its block, with the ``first_word`` and ``words`` count of each overlap."""
        block_words = self._block_words
        spanned_blocks = expr(
            f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
        )
        doc_blocks_df = self._packed.filter("size > 0").withColumn(
            "block", explode(spanned_blocks)
        )
        overlap_start = greatest("start", col("block") * block_words)
        overlap_end = least(
            col("start") + col("size"), col("block") * block_words + col("used")
        )
        sampled_df = doc_blocks_df.join(self._slots, ["source_key", "block"]).filter(
            overlap_start < overlap_end
        )
        return sampled_df.withColumns(
            {
                "first_word": overlap_start - col("start"),
                "words": overlap_end - overlap_start,
            }
        )

    def _with_rows(self, spans_df: DataFrame) -> DataFrame:
        return spans_df.join(with_row_key(self._docs).dropDuplicates(ROW_KEY), ROW_KEY)


def _null_safe_source_key(source_col: str) -> Column:
    """Build a non-null join key from ``source_col``, so that null sources match each other."""
    return coalesce(concat(lit("="), source_col), lit("")).alias("source_key")


def _slice_words(words: Column, span: Column, separator: str) -> Column:
    return array_join(
        F.slice(words, span["first_word"].cast("int") + 1, span["words"].cast("int")),
        separator,
    )


def _compute_source_targets(
    sizes_df: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``documents`` count, ``source_size``, ``target`` and integer word ``quota``.

    This is water-filling: repeatedly redistributing the excess converges to ``min(cap, level * weight)``
    for a single level. With the sources sorted by weight-to-cap ratio, each split into uncapped and
    capped sources gives a candidate level, and the solution is the largest candidate.
    """
    weights_df = weights.groupBy(_null_safe_source_key("source")).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources_df = written(
        sizes_df.groupBy("source_key")
        .agg(count("*").alias("documents"), F.sum("size").alias("source_size"))
        .join(
            weights_df.filter("weight > 0 AND weight < double('inf')"),
            "source_key",
            "left",
        )
        .withColumn(
            "cap",
            when(isnotnull("weight"), col("source_size") * float(max_epochs)).otherwise(
                0.0
            ),
        )
    )
    total_words, total_cap = sources_df.agg(F.sum("source_size"), F.sum("cap")).first()
    spare_capacity = (total_cap or 0.0) - budget * (total_words or 0)

    cumulative_df = sources_df.filter("cap > 0").withColumn(
        "tightness", col("weight") / col("cap")
    )
    for name in ("weight", "cap"):
        cumulative_df = running_total(
            cumulative_df,
            f"uncapped_{name}",
            col(name),
            order=["tightness", "source_key"],
        )
    level = (
        cumulative_df.agg(
            F.max((col("uncapped_cap") - spare_capacity) / col("uncapped_weight"))
        ).first()[0]
        or 0.0
    )

    target = least("cap", col("weight") * level)
    quota = least(F.round(target).cast("long"), floor("cap"))
    return sources_df.select(
        "source_key",
        "documents",
        "source_size",
        target.alias("target"),
        quota.alias("quota"),
    )
