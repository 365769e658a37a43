"""Containment join of IPv4 addresses to CIDR blocks.

Spark has no range-join strategy, and testing every (address, block) pair is a
Cartesian product. Aligned blocks turn containment into equality: an address lies
in a block of length p exactly when their top p bits agree. So the join is an
equi-join on one BIGINT key (:func:`network_key`): the top bits and the length.

Probing every prefix length the blocks use (up to 33) would multiply each fact
row by that many hash probes. Instead the blocks are stored at a few *levels*
(controlled prefix expansion, as in IP route lookup): a block of length p lives
at the smallest level l >= p as its 2^(l-p) aligned sub-blocks, and each address
probes once per level. The levels come from a small dynamic program over the
prefix-length histogram (at most 33 rows) that keeps the expanded block count
within a budget. Each containing block is still found exactly once, so nested
and repeated blocks each give their own pair.

Block tables are dimensions. When the expanded blocks pass a row-count check they
are broadcast and the fact side is never shuffled. Otherwise the facts are first
reduced to distinct addresses, those are joined to the blocks with a shuffle, and
the facts are joined back on the address number, with the hottest addresses
salted over several join keys so none lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_analytics.functions import ipv4
from purchase_analytics.operators.broadcast import broadcast_row_limit

ADDRESS_NUMBER = "_ip_number"
BLOCK_KEY = "_block_key"
BLOCK_PREFIX = "_block_prefix"
BLOCK_FIRST = "_block_first"
BLOCK_LAST = "_block_last"

# Expanded block rows allowed per stored block when choosing probe levels.
DEFAULT_MAX_EXPANSION = 2.0


def parse_blocks(blocks: DataFrame, network_col: str = "network") -> DataFrame:
    """Valid blocks only, with prefix, first and last address and the join key added."""
    parsed = ipv4.with_network_parts(blocks, network_col, BLOCK_PREFIX, BLOCK_FIRST, BLOCK_LAST)
    return parsed.where(F.col(BLOCK_PREFIX).isNotNull()) \
        .withColumn(BLOCK_KEY, ipv4.network_key(F.col(BLOCK_FIRST), F.col(BLOCK_PREFIX)))


def block_histogram(parsed_blocks: DataFrame) -> dict[int, int]:
    """Rows per prefix length of parsed blocks: at most 33 entries, from one small aggregate job."""
    rows = parsed_blocks.groupBy(BLOCK_PREFIX).agg(F.count(F.lit(1)).alias("n")).collect()
    return {r[0]: r[1] for r in rows}


def choose_levels(histogram: dict[int, int], max_expansion: float = DEFAULT_MAX_EXPANSION) -> list[int]:
    """Fewest probe levels whose expanded block count stays within ``max_expansion`` times the blocks.

    The longest length is always a level; every other length maps to the next
    level up. best[k][i] is the fewest expanded rows covering lengths 0..i with k
    levels, the last at length i.
    """
    lengths = sorted(histogram)
    if not lengths:
        return []
    counts = [histogram[p] for p in lengths]
    budget = max(sum(counts), max_expansion * sum(counts))
    m = len(lengths)

    def cost(j: int, i: int) -> int:
        return sum(counts[t] << (lengths[i] - lengths[t]) for t in range(j, i + 1))

    best: list[list[tuple[int, int] | None]] = [[None] * m for _ in range(m + 1)]
    for i in range(m):
        best[1][i] = (cost(0, i), -1)
    for k in range(2, m + 1):
        for i in range(m):
            options = [(best[k - 1][j][0] + cost(j + 1, i), j) for j in range(i) if best[k - 1][j] is not None]
            best[k][i] = min(options) if options else None
        if best[k - 1][m - 1] is not None and best[k - 1][m - 1][0] <= budget:
            break
    for k in range(1, m + 1):
        if best[k][m - 1] is not None and best[k][m - 1][0] <= budget:
            levels, i, depth = [], m - 1, k
            while i >= 0:
                levels.append(lengths[i])
                i = best[depth][i][1]
                depth -= 1
            return sorted(levels)
    return lengths


def expanded_rows(histogram: dict[int, int], levels: list[int]) -> int:
    """Block rows after storing every block at its level."""
    return sum(n << (min(lvl for lvl in levels if lvl >= p) - p) for p, n in histogram.items())


def expand_to_levels(parsed_blocks: DataFrame, levels: list[int]) -> DataFrame:
    """Each block as the aligned sub-blocks of its level, with the join key of each."""
    level = F.lit(levels[-1])
    for lvl in reversed(levels[:-1]):
        level = F.when(F.col(BLOCK_PREFIX) <= lvl, F.lit(lvl)).otherwise(level)
    with_level = parsed_blocks.withColumn("_level", level)
    count = ipv4.shift_left(F.lit(1).cast("bigint"), F.col("_level") - F.col(BLOCK_PREFIX))
    step = ipv4.shift_left(F.lit(1).cast("bigint"), 32 - F.col("_level"))
    subs = with_level.withColumn("_sub", F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1)))
    return subs.withColumn(BLOCK_KEY, ipv4.network_key(F.col(BLOCK_FIRST) + F.col("_sub") * step,
                                                       F.col("_level"))).drop("_level", "_sub")


def block_prefix_lengths(parsed_blocks: DataFrame) -> list[int]:
    """Distinct prefix lengths of parsed blocks: at most 33 small integers."""
    return sorted(block_histogram(parsed_blocks))


def _expand_addresses(facts: DataFrame, levels: list[int]) -> DataFrame:
    """One row per (fact, level) with the block key of that level."""
    expanded = facts.withColumn(BLOCK_PREFIX, F.explode(F.array(*[F.lit(p) for p in levels])))
    return (expanded
            .withColumn(BLOCK_KEY, ipv4.network_key(F.col(ADDRESS_NUMBER), F.col(BLOCK_PREFIX)))
            .drop(BLOCK_PREFIX))


# Shuffle fallback: the hottest addresses (at most HOT_ADDRESSES of them, each with
# at least HOT_ADDRESS_ROWS rows) are spread over one join key per ROWS_PER_SPLIT rows.
HOT_ADDRESSES = 1000
HOT_ADDRESS_ROWS = 100_000
ROWS_PER_SPLIT = 100_000


def join_numbers_to_blocks(facts: DataFrame, parsed_blocks: DataFrame,
                           max_broadcast_rows: int | None = None,
                           max_expansion: float = DEFAULT_MAX_EXPANSION) -> DataFrame:
    """Join facts carrying ``_ip_number`` to parsed blocks covering that number.

    Output: fact columns plus parsed block columns (block key dropped). Facts whose
    number is null match nothing.
    """
    histogram = block_histogram(parsed_blocks)
    levels = choose_levels(histogram, max_expansion) or [32]  # no valid block: nothing can match
    keyed = expand_to_levels(parsed_blocks.drop(BLOCK_KEY), levels)
    if facts.isStreaming and expanded_rows(histogram, levels) > broadcast_row_limit(facts.sparkSession, max_broadcast_rows):
        # A stream cannot be counted or sorted first; a micro-batch is joined as it comes.
        return _expand_addresses(facts, levels).join(keyed, BLOCK_KEY).drop(BLOCK_KEY)
    if expanded_rows(histogram, levels) <= broadcast_row_limit(facts.sparkSession, max_broadcast_rows):
        return _expand_addresses(facts, levels).join(F.broadcast(keyed), BLOCK_KEY).drop(BLOCK_KEY)
    return _shuffle_join_numbers(facts, keyed, levels)


def _shuffle_join_numbers(facts: DataFrame, keyed: DataFrame, levels: list[int]) -> DataFrame:
    """Blocks too many to broadcast: resolve each distinct address once, then join facts back.

    Rows per address are counted with a map-side combine, and each distinct address
    is matched to its blocks by a shuffle join on the block key. Joining the facts
    back by address would put every row of a hot address in one task, so the
    hottest addresses (a bounded list, broadcast) get several salt values: fact rows
    take them in turn by their place in the task that reads them, so that equal rows
    spread too, and the address's block pairs are repeated for each. An address that
    is not on the list has under a thousandth of the rows.
    """
    counts = facts.where(F.col(ADDRESS_NUMBER).isNotNull()).groupBy(ADDRESS_NUMBER) \
        .agg(F.count(F.lit(1)).alias("_rows"))
    address_blocks = _expand_addresses(counts.select(ADDRESS_NUMBER), levels).join(keyed, BLOCK_KEY) \
        .drop(BLOCK_KEY)
    hot = (counts.orderBy(F.col("_rows").desc(), ADDRESS_NUMBER).limit(HOT_ADDRESSES)
           .where(F.col("_rows") >= HOT_ADDRESS_ROWS)
           .select(ADDRESS_NUMBER, F.ceil(F.col("_rows") / ROWS_PER_SPLIT).cast("int").alias("_splits")))
    splits = F.coalesce(F.col("_splits"), F.lit(1))
    salted_facts = facts.withColumn("_row", F.monotonically_increasing_id()) \
        .join(F.broadcast(hot), ADDRESS_NUMBER, "left") \
        .withColumn("_salt", F.pmod("_row", splits.cast("long")).cast("int")).drop("_splits", "_row")
    salted_pairs = address_blocks.join(F.broadcast(hot), ADDRESS_NUMBER, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), splits - 1))).drop("_splits")
    return salted_facts.join(salted_pairs, [ADDRESS_NUMBER, "_salt"]).drop("_salt")


def cidr_join(facts: DataFrame, blocks: DataFrame, ip_col: str = "client_ip_address",
              network_col: str = "network", *, parsed: bool = False,
              max_broadcast_rows: int | None = None,
              max_expansion: float = DEFAULT_MAX_EXPANSION,
              keep_internal: bool = False) -> DataFrame:
    """Inner join of every fact row with every block whose network covers its address.

    Facts with a null or invalid address and blocks with a null or invalid network
    drop out. Output columns: all fact columns, then all block columns. With
    ``keep_internal`` the address number and block range columns are kept too.
    ``parsed`` says the blocks already went through :func:`parse_blocks`.
    """
    parsed_blocks = blocks if parsed else parse_blocks(blocks, network_col)
    # No filter on the address here: a null address gives a null key, which the
    # equi-join drops, and a filter would be pushed below and parse twice.
    located = facts.withColumn(ADDRESS_NUMBER, ipv4.address_number(ip_col))
    joined = join_numbers_to_blocks(located, parsed_blocks, max_broadcast_rows, max_expansion)
    block_cols = [c for c in blocks.columns if not c.startswith("_")]
    internal = [ADDRESS_NUMBER, BLOCK_PREFIX, BLOCK_FIRST, BLOCK_LAST] if keep_internal else []
    return joined.select(*facts.columns, *block_cols, *internal)


def addresses_in_network(facts: DataFrame, network: str, ip_col: str = "client_ip_address") -> DataFrame:
    """Fact rows whose address lies in one literal network; no row if the network is invalid."""
    spark = facts.sparkSession
    parts = spark.range(1).select(*[v.alias(k) for k, v in ipv4.network_parts(F.lit(network)).items()]) \
        .first()
    if parts is None or parts["prefix"] is None:
        return facts.where(F.lit(False))
    number = ipv4.address_number(ip_col)
    return facts.where(number.between(F.lit(parts["first"]), F.lit(parts["last"])))
