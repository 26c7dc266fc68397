"""Joins that choose their strategy from measured sizes, and joins with special match rules."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandledger.operators.selection import first_per_key
from bandledger.workspace import MaterializedTable, materialize_with_metrics

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 200_000
MAX_SALTED_KEYS = 10_000
PAIRED_ROWS = 10_000
# Target number of narrow rows per task for aggregations and sorts.
TASK_ROWS = 1_000_000
# Maximum number of 64-bit words in a key bitmap, so it can always be broadcast.
BITMAP_WORDS = 1 << 22
# Marks the bucket column of an evenly bucketed table, which needs no salting or bitmap prefilter.
BUCKETED_METADATA = {"bucketed": True}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key across all cores, for small but compute-intensive inputs.

    Adaptive execution sizes partitions by bytes and would put such a table into a single task.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def lookup_join(
    rows: DataFrame, lookup: MaterializedTable, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed keys to a materialized table with few rows per key.

    Broadcasts the lookup if its measured size allows; otherwise falls back to :func:`salted_join`.
    """
    if lookup.memory_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup.frame), list(keys), how)
    return salted_join(rows, lookup.frame, keys, how)


def is_bucketed(rows: DataFrame, key: str) -> bool:
    """Return whether ``key`` is marked as the bucket column of its source table."""
    return rows.schema[key].metadata == BUCKETED_METADATA


def repartition_by_row_count(
    rows: DataFrame, count: int, *keys: str, share: int | None = None
) -> DataFrame:
    """Repartition ``count`` rows by key, with about ``share`` rows per task, using all cores.

    Adaptive execution sizes partitions by compressed bytes, which greatly underestimates the memory
    that narrow rows need in hash tables and sorts. ``share`` defaults to ``TASK_ROWS``.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(-(-count // (share or TASK_ROWS)), num_cores), *keys)


def build_salt_count_transform(
    rows: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds ``_salts``, a key's salt count given its frequency in ``rows``.

    The list of hot keys is broadcast, so it is limited to the ``MAX_SALTED_KEYS`` most frequent.
    All other keys get one salt; a key cut off by the limit has under a ten-thousandth of the rows.
    """
    hot_keys = (
        rows.groupBy(F.xxhash64(*keys).alias("_hot"))
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), "_hot")
        .limit(MAX_SALTED_KEYS)
        .select("_hot", F.ceil(F.col("count") / ROWS_PER_SALT).alias("_salts"))
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_hot", F.xxhash64(*keys))
        joined = hashed.join(F.broadcast(hot_keys), "_hot", "left")
        return joined.selectExpr(*df.columns, "coalesce(_salts, 1) AS _salts")

    return with_salt_count


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the hot keys of ``rows``.

    A hot key gets one salt per ``ROWS_PER_SALT`` rows, and only its lookup rows are replicated.
    Salts are hashed from row content, so task retries are deterministic. Exact duplicates share a
    salt; both sides are plain shuffles, so adaptive execution can still split such a partition.
    """
    if all(is_bucketed(side, key) for side in (rows, lookup) for key in keys):
        return rows.join(lookup, list(keys), how)
    with_salt_count = build_salt_count_transform(rows, keys)
    row_hash = F.xxhash64(*(name for name, dtype in rows.dtypes if "map<" not in dtype))
    salted_rows = with_salt_count(rows).select(
        *rows.columns, F.pmod(row_hash, "_salts").alias("_salt")
    )
    replicated_lookup = with_salt_count(lookup).selectExpr(
        *lookup.columns, "explode(sequence(0, _salts - 1)) AS _salt"
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def flag_probable_matches(
    rows: DataFrame, reference_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Flag rows whose key may be in ``reference_df``, with false positives but no false negatives.

    The keys are broadcast as a bounded bitmap, so ``rows`` is not shuffled whatever the key count.
    """
    word_index = F.expr(f"pmod(xxhash64({key}) >> 6, {BITMAP_WORDS}) AS _word")
    bit_mask = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bitmap = reference_df.groupBy(word_index).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    joined = rows.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    return joined.selectExpr(
        *rows.columns, f"((_bits & {bit_mask}) <> 0) IS TRUE AS {flag_col}"
    )


def prefilter_by_keys(rows: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Prefilter rows before expensive work whose result will be joined to ``reference_df``."""
    if is_bucketed(rows, key):
        return rows
    return (
        flag_probable_matches(rows, reference_df, key, "_likely")
        .filter("_likely")
        .drop("_likely")
    )


def flag_matches(
    rows: DataFrame, reference_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag whether each row's key exists in ``reference_df``, without duplicating rows."""
    reference_keys = (
        reference_df.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    )
    return rows.join(reference_keys, list(keys), "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def override_join(
    rows: DataFrame,
    layers: Mapping[str, tuple[DataFrame, Sequence[str]]],
    columns: Sequence[str],
    origin: str,
) -> DataFrame:
    """Add ``columns`` to each row from the first layer with a matching record.

    ``layers`` maps a name to a table and its unique key. All values come from the same record, so
    nulls are never filled from a later layer. The ``origin`` column names the layer used.
    """
    joined = rows
    for name, (table, keys) in layers.items():
        record = F.struct(*columns, F.lit(name).alias(origin))
        joined = joined.join(
            table.select(*keys, record.alias(f"_{name}")), list(keys), "left"
        )
    first_match = F.coalesce(*(f"_{name}" for name in layers))
    return joined.select(
        *rows.columns, *(first_match[c].alias(c) for c in [*columns, origin])
    )


def priority_merge(
    required: DataFrame,
    tiers: Mapping[str, DataFrame],
    keys: Sequence[str],
    origin: str,
) -> DataFrame:
    """Return each required key's row from the first matching tier, even if its values are null.

    The ``origin`` column names the tier and is null for unmatched keys.
    """
    candidates = union_all(
        table.withColumns({origin: F.lit(name), "_tier": F.lit(priority)})
        for priority, (name, table) in enumerate(tiers.items())
    )
    return required.join(
        first_per_key(candidates, keys, ["_tier"]).drop("_tier"), list(keys), "left"
    )


def cross_join_small(rows: DataFrame, small_df: DataFrame) -> DataFrame:
    """Cross join ``rows`` with a small table, such as the list of states or networks.

    Intended for reports that need every combination. A table of up to ``PAIRED_ROWS`` rows is sent
    to the tasks as a single array. A larger one is split into blocks, which are joined to
    replicated copies of ``rows``.
    """
    small_table = materialize_with_metrics(small_df)
    row_array = F.collect_list(F.struct(*small_df.columns)).alias("_each")
    if small_table.rows <= PAIRED_ROWS:
        joined = rows.withColumn("_each", small_table.frame.agg(row_array).scalar())
    else:
        num_blocks = -(-small_table.rows // PAIRED_ROWS)
        block_id = F.pmod(
            F.xxhash64(F.to_json(F.struct(*small_df.columns))), F.lit(num_blocks)
        ).alias("_block")
        replicated_rows = rows.withColumn(
            "_block", F.expr(f"explode(sequence(0L, {num_blocks - 1}L))")
        )
        joined = lookup_join(
            replicated_rows,
            materialize_with_metrics(
                small_table.frame.groupBy(block_id).agg(row_array)
            ),
            ["_block"],
        )
    return joined.select(*rows.columns, F.inline("_each"))
