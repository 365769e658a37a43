"""IPv4 addresses and CIDR networks as JVM-side column expressions.

An address is valid when it is exactly four dot-separated decimal numbers of one
to three ASCII digits, each 0 to 255, with no white space; leading zeros are
decimal. A network is a valid address, ``/`` and a decimal prefix 0 to 32. Host
bits are ignored: the network covers its masked range, both ends included.
Null or invalid text gives null, so it matches nothing.

All arithmetic is done in BIGINT so that addresses above 2^31 stay positive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns use \z (absolute end): Java's $ would also accept a trailing line break.
ADDRESS_PATTERN = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"
NETWORK_PATTERN = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}/[0-9]{1,2}\z"

ADDRESS_SPACE = 1 << 32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shift_right(value: Column, bits: Column | int) -> Column:
    return F.call_function("shiftright", value, bits if isinstance(bits, Column) else F.lit(bits))


def shift_left(value: Column, bits: Column | int) -> Column:
    return F.call_function("shiftleft", value, bits if isinstance(bits, Column) else F.lit(bits))


def _octets(text: Column) -> list[Column]:
    """The four dot-separated parts of text known to be four 1-3 digit groups, as BIGINT."""
    first_three = F.substring_index(text, ".", 3)
    return [
        F.substring_index(text, ".", 1).try_cast("bigint"),
        F.substring_index(F.substring_index(text, ".", 2), ".", -1).try_cast("bigint"),
        F.substring_index(first_three, ".", -1).try_cast("bigint"),
        F.substring_index(text, ".", -1).try_cast("bigint"),
    ]


def _dotted_to_number(text: Column) -> Column:
    """Number of text already matched as four 1-3 digit groups; null if an octet exceeds 255."""
    o = _octets(text)
    number = o[0] * 16777216 + o[1] * 65536 + o[2] * 256 + o[3]
    return F.when(F.greatest(*o) <= 255, number)


def address_number(address: Column | str) -> Column:
    """Unsigned 32-bit value of a valid address as BIGINT, else null."""
    text = _col(address)
    return F.when(text.rlike(ADDRESS_PATTERN), _dotted_to_number(text))


def network_prefix(network: Column | str) -> Column:
    """Prefix length of a valid network, else null."""
    text = _col(network)
    prefix = F.substring_index(text, "/", -1).try_cast("int")
    valid = text.rlike(NETWORK_PATTERN) & (prefix <= 32) & \
        (F.greatest(*_octets(F.substring_index(text, "/", 1))) <= 255)
    return F.when(valid, prefix)


def network_base(network: Column | str) -> Column:
    """The address part of a network as written (host bits included); use where the prefix is valid."""
    return _dotted_to_number(F.substring_index(_col(network), "/", 1))


def mask_first(address: Column, prefix: Column) -> Column:
    """First address of the aligned block of length ``prefix`` holding ``address``."""
    host_bits = 32 - prefix
    return shift_left(shift_right(address, host_bits), host_bits)


def block_last(first: Column, prefix: Column) -> Column:
    """Last address of the block starting at ``first`` with length ``prefix``."""
    return first + shift_left(F.lit(1).cast("bigint"), 32 - prefix) - 1


def network_parts(network: Column | str) -> dict[str, Column]:
    """Columns describing a network: prefix, base address, first and last covered address.

    All are null for null or invalid text. For DataFrames prefer
    :func:`with_network_parts`, which computes each part once.
    """
    prefix = network_prefix(network)
    base = F.when(prefix.isNotNull(), network_base(network))
    first = mask_first(base, prefix)
    return {"prefix": prefix, "base": base, "first": first, "last": block_last(first, prefix)}


def with_network_parts(df: DataFrame, network: str, prefix: str, first: str, last: str,
                       base: str | None = None) -> DataFrame:
    """Add prefix, first and last (and optionally base) columns, each computed once per row."""
    out = df.withColumn(prefix, network_prefix(network))
    out = out.withColumn("_base" if base is None else base,
                         F.when(F.col(prefix).isNotNull(), network_base(network)))
    b = F.col("_base" if base is None else base)
    out = out.withColumn(first, mask_first(b, F.col(prefix)))
    out = out.withColumn(last, block_last(F.col(first), F.col(prefix)))
    return out.drop("_base") if base is None else out


def number_to_dotted(number: Column | str) -> Column:
    """Dotted-decimal text of an unsigned 32-bit value, without leading zeros."""
    n = _col(number)
    return F.concat_ws(".", *[shift_right(n, s).bitwiseAND(F.lit(255)) for s in (24, 16, 8, 0)])


def cidr_text(first: Column | str, prefix: Column | str) -> Column:
    """Canonical ``a.b.c.d/len`` of an aligned block."""
    return F.concat(number_to_dotted(first), F.lit("/"), _col(prefix).cast("string"))


def network_key(address: Column, prefix: Column) -> Column:
    """One BIGINT identifying the aligned block of length ``prefix`` around ``address``.

    The top ``prefix`` bits of the address, times 64, plus the prefix: a block and
    every address inside it get the same key for that prefix length, and keys of
    different prefix lengths never collide. A single integral key lets Spark use
    its fastest hashed relation in joins.
    """
    return shift_right(address, 32 - prefix) * 64 + prefix


# DuckDB fragments for oracle SQL: the same rules, written independently of the
# Spark expressions above, taking the SQL text of the column to read.


def duckdb_address_number(column: str) -> str:
    octets = [f"TRY_CAST(split_part({column}, '.', {i}) AS BIGINT)" for i in range(1, 5)]
    shape = "'[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}'"
    in_range = " AND ".join(f"{o} <= 255" for o in octets)
    value = f"{octets[0]} * 16777216 + {octets[1]} * 65536 + {octets[2]} * 256 + {octets[3]}"
    return f"(CASE WHEN regexp_full_match({column}, {shape}) AND {in_range} THEN {value} END)"


def duckdb_network_prefix(column: str) -> str:
    shape = "'[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}/[0-9]{1,2}'"
    prefix = f"TRY_CAST(split_part({column}, '/', 2) AS INTEGER)"
    base = duckdb_address_number(f"split_part({column}, '/', 1)")
    return (f"(CASE WHEN regexp_full_match({column}, {shape}) AND {prefix} <= 32 "
            f"AND {base} IS NOT NULL THEN {prefix} END)")


def duckdb_network_base(column: str) -> str:
    return duckdb_address_number(f"split_part({column}, '/', 1)")


def duckdb_block_ranges(table: str = "geo_blocks", extra: str = "") -> str:
    """SELECT over ``table`` adding prefix, lo and hi (masked range) for valid networks."""
    prefix = duckdb_network_prefix("network")
    base = duckdb_network_base("network")
    return (
        f"SELECT *, lo + (CAST(1 AS BIGINT) << (32 - prefix)) - 1 AS hi FROM ("
        f"SELECT *, (b_base >> (32 - prefix)) << (32 - prefix) AS lo FROM ("
        f"SELECT *{extra}, {prefix} AS prefix, {base} AS b_base FROM {table}) s0 "
        f"WHERE prefix IS NOT NULL) s1"
    )


def in_network(address: Column, network: Column, hosts_only: bool = False) -> Column:
    """Whether a numeric address lies in a network given as text; null or invalid gives false.

    ``hosts_only`` leaves out the first and last address of each block, so a /31
    or /32 covers nothing.
    """
    prefix = network_prefix(network)
    first = mask_first(network_base(network), prefix)
    last = block_last(first, prefix)
    inside = address.between(first + 1, last - 1) if hosts_only else address.between(first, last)
    return F.coalesce(prefix.isNotNull() & inside, F.lit(False))


def ip_in_any_subnet(address: Column | str, networks: Column | str, hosts_only: bool = False) -> Column:
    """Whether an address text lies in any network of an array of network texts.

    Null address or null array gives null; an empty array, or one with only null
    or invalid entries, gives false; an invalid address gives false. Evaluation
    stops at the first covering entry.
    """
    text, nets = _col(address), _col(networks)
    number = address_number(text)
    covered = F.exists(nets, lambda n: in_network(number, n, hosts_only))
    return F.when(text.isNull() | nets.isNull(), F.lit(None).cast("boolean")) \
        .otherwise(number.isNotNull() & covered)


def filter_ip_in_any_subnet(df: DataFrame, address: str, networks: str, hosts_only: bool = False) -> DataFrame:
    """Rows whose address lies in any network of their array column (each row kept once)."""
    return df.where(ip_in_any_subnet(address, networks, hosts_only))
