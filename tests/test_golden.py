"""Golden results on small tables built here, covering ties, overlaps and odd rows."""

from purchase_analytics.plans import reports as r

# Made-up countries: 'NA' is a real code; ids 3 and 4 have no country name.
COUNTRIES = [
    (1, "en", "NA", "North America", "NA", "Alpha", 0),
    (2, "en", "EU", "Europe", "BE", "Beta", 1),
    (3, "en", "AS", "Asia", None, None, 0),
    (4, "en", "AF", "Africa", None, None, 0),
    (5, "en", "EU", "Europe", "GA", "Gamma", 1),
]
BLOCKS = [
    ("10.0.0.9/24", 1, 1),        # host bits set: covers 10.0.0.0 - 10.0.0.255
    ("10.0.0.0/16", 2, 2),        # overlaps the block above
    ("192.168.1.1/32", 3, 3),
    ("172.16.0.0/12", 4, 4),
    ("8.8.8.0/24", None, 2),      # no located country
    ("9.9.9.0/24", 99, 99),       # unknown country id
    ("10.0.0.0/33", 1, 1),        # malformed
]
PURCHASES = [
    ("p1", 10, "c1", "10.0.0.5"),
    ("p1", 10, "c1", "10.0.0.5"),      # a real repeat purchase
    ("p2", 5, "c1", "10.0.1.5"),
    ("p3", 7, "c2", "192.168.1.1"),
    ("p4", 3, "c2", "172.16.5.5"),
    ("p5", 100, "c3", "8.8.8.8"),
    ("p6", 50, "c3", "9.9.9.9"),
    ("p7", 1000, "c4", "1.2.3"),
    ("p8", None, "c4", "10.0.0.255"),
    ("p9", 1, None, "255.255.255.255"),
    ("p10", 1, "c5", "1.1.1.1"), ("p10", 1, "c5", "1.1.1.1"),
    ("p9", 1, "c5", "1.1.1.1"), ("p9", 1, "c5", "1.1.1.1"),
    ("p11", 1, "c5", "1.1.1.1"),
]


def _frames(spark):
    countries = spark.createDataFrame(COUNTRIES, "geoname_id bigint, locale_code string, continent_code string, "
                                      "continent_name string, country_iso_code string, country_name string, "
                                      "is_in_european_union int")
    blocks = spark.createDataFrame([(n, g, rg, None, 0, 0) for n, g, rg in BLOCKS],
                                   "network string, geoname_id bigint, registered_country_geoname_id bigint, "
                                   "represented_country_geoname_id bigint, is_anonymous_proxy int, "
                                   "is_satellite_provider int")
    purchases = spark.createDataFrame([(n, p, "10:00:00", c, ip, "2019-06-01") for n, p, c, ip in PURCHASES],
                                      "product_name string, product_price int, purchase_time string, "
                                      "product_category string, client_ip_address string, purchase_date string")
    return purchases, blocks, countries


def test_top_countries_by_spend(spark):
    purchases, blocks, countries = _frames(spark)
    rows = [tuple(x) for x in r.top_countries_by_spend(purchases, blocks, countries).collect()]
    assert sorted(rows, key=repr) == sorted([("Beta", 25), ("Alpha", 20), (None, 10)], key=repr)
    top2 = [tuple(x) for x in r.top_countries_by_spend(purchases, blocks, countries, k=2).collect()]
    assert sorted(top2) == [("Alpha", 20), ("Beta", 25)]


def test_top_categories_tie_keeps_smaller_key(spark):
    purchases, _, _ = _frames(spark)
    rows = {tuple(x) for x in r.top_categories(purchases, k=2).collect()}
    assert rows == {("c5", 5), ("c1", 3)}
    rows = {tuple(x) for x in r.top_categories(purchases, k=3).collect()}
    assert rows == {("c5", 5), ("c1", 3), ("c2", 2)}
    with_null = purchases.where("product_category IS NULL OR product_category = 'c4'")
    assert {tuple(x) for x in r.top_categories(with_null, k=1).collect()} == {("c4", 2)}


def test_top_products_order_names_as_text(spark):
    purchases, _, _ = _frames(spark)
    rows = [tuple(x) for x in r.top_products_per_category(purchases, k=2).where("product_category = 'c5'").collect()]
    assert sorted(rows, key=lambda t: t[3]) == [("c5", "p10", 2, 1), ("c5", "p9", 2, 2)]
    ranks = {(x.product_name, x.rank) for x in
             r.rank_products_within_category(purchases).where("product_category = 'c5'").collect()}
    assert ranks == {("p10", 1), ("p9", 2), ("p11", 3)}


def test_spend_per_country_counts_pairs(spark):
    purchases, blocks, countries = _frames(spark)
    from purchase_analytics.operators.geolocate import geolocate
    rows = {tuple(x) for x in r.spend_per_country(geolocate(purchases, blocks, countries)).collect()}
    assert rows == {("Beta", 25, 4), ("Alpha", 20, 3), (None, 10, 2)}
