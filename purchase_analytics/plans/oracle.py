"""DuckDB SQL fragments shared by the check SQL of the reports.

The check SQL states each report independently of the Spark code: plain
BETWEEN range joins instead of the prefix equi-join, DuckDB string functions
instead of Spark expressions. Tests run it over the same parquet tables.
"""

from purchase_analytics.functions.ipv4 import duckdb_address_number, duckdb_block_ranges

# Purchases with the numeric address (null when invalid).
PURCHASES_CTE = (
    "p AS (SELECT *, " + duckdb_address_number("client_ip_address") + " AS ip_num "
    "FROM purchase_events)"
)

# Valid blocks with their masked range [lo, hi].
BLOCKS_CTE = "b AS (" + duckdb_block_ranges("geo_blocks") + ")"

# Every (purchase, covering block) pair.
PAIRS_CTE = (
    PURCHASES_CTE + ", " + BLOCKS_CTE + ", "
    "pairs AS (SELECT p.*, b.network, b.geoname_id, b.is_anonymous_proxy, "
    "b.is_satellite_provider, b.prefix, b.lo, b.hi "
    "FROM p JOIN b ON p.ip_num BETWEEN b.lo AND b.hi)"
)

# Pairs whose block has a known country, with the country columns.
LOCATED_CTE = (
    PAIRS_CTE + ", "
    "located AS (SELECT pairs.*, c.country_name, c.continent_name, c.is_in_european_union "
    "FROM pairs JOIN geo_countries c ON pairs.geoname_id = c.geoname_id)"
)
