"""Purchase analytics on Spark.

Reports over purchase events (top categories, top products per category, top
countries by spending), the IPv4-to-CIDR-block join that locates buyers, stream
ingestion of raw purchase lines, publishing to files and JDBC tables, and
reconciliation of published results. Everything is expressed with DataFrames,
Spark SQL and Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
