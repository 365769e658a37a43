import ipaddress

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from purchase_analytics.functions import ipv4
from purchase_analytics.operators.cidr_join import cidr_join

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def py_address(text):
    """Reference parse: four 1-3 digit ASCII groups, each at most 255."""
    if text is None or text.count(".") != 3:
        return None
    parts = text.split(".")
    if not all(1 <= len(p) <= 3 and all(c in "0123456789" for c in p) for p in parts):
        return None
    values = [int(p) for p in parts]
    if max(values) > 255:
        return None
    return (values[0] << 24) | (values[1] << 16) | (values[2] << 8) | values[3]


def py_network(text):
    if text is None or text.count("/") != 1:
        return None
    base, prefix = text.split("/")
    number = py_address(base)
    if number is None or not (1 <= len(prefix) <= 2 and all(c in "0123456789" for c in prefix)):
        return None
    p = int(prefix)
    if p > 32:
        return None
    net = ipaddress.ip_network((number, p), strict=False)
    return int(net.network_address), int(net.broadcast_address), p


octet = st.one_of(st.integers(0, 255).map(str), st.integers(0, 999).map(str),
                  st.integers(0, 255).map(lambda v: f"{v:03d}"), st.sampled_from(["", "a", "+1", " 1", "1 "]))
address = st.one_of(st.builds(lambda a, b, c, d: f"{a}.{b}.{c}.{d}", octet, octet, octet, octet),
                    st.sampled_from([None, "", "1.2.3", "1.2.3.4.5", "::1", "1.2.3.4\n", "٣.1.1.1"]))
prefix = st.one_of(st.integers(0, 32).map(str), st.sampled_from(["33", "", "-1", "08", "100"]))
network = st.one_of(st.builds(lambda a, p: f"{a}/{p}", address, prefix), st.sampled_from([None, "1.2.3.0"]))


@SETTINGS
@given(st.lists(address, min_size=1, max_size=60))
def test_address_number_matches_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = [r[0] for r in df.select(ipv4.address_number("ip")).collect()]
    assert got == [py_address(t) for t in texts]


@SETTINGS
@given(st.lists(network, min_size=1, max_size=60))
def test_network_parts_match_ipaddress(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "network string")
    parts = ipv4.with_network_parts(df, "network", "p", "first", "last")
    got = [(r["first"], r["last"], r["p"]) if r["p"] is not None else None for r in parts.collect()]
    assert got == [py_network(t) for t in texts]


# Addresses drawn near a few bases so that blocks actually cover some of them.
near = st.builds(lambda base, off: str(ipaddress.ip_address((base + off) % (1 << 32))),
                 st.sampled_from([0, 10 << 24, (192 << 24) | (168 << 16), (1 << 32) - 300]),
                 st.integers(0, 600))
blocks = st.builds(lambda a, p: f"{a}/{p}", near, st.integers(0, 32).map(str))


@SETTINGS
@given(st.lists(st.one_of(near, address), min_size=1, max_size=40),
       st.lists(st.one_of(blocks, network), min_size=0, max_size=25),
       st.sampled_from([0, 10_000]))
def test_cidr_join_matches_brute_force(spark, addrs, nets, max_rows):
    facts = spark.createDataFrame([(i, a) for i, a in enumerate(addrs)], "fid int, client_ip_address string")
    blocks_df = spark.createDataFrame([(j, n) for j, n in enumerate(nets)], "bid int, network string")
    got = sorted((r.fid, r.bid) for r in cidr_join(facts, blocks_df, max_broadcast_rows=max_rows).collect())
    want = []
    for i, a in enumerate(addrs):
        number = py_address(a)
        for j, n in enumerate(nets):
            parsed = py_network(n)
            if number is not None and parsed is not None and parsed[0] <= number <= parsed[1]:
                want.append((i, j))
    assert got == sorted(want)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(near, address), st.one_of(st.none(), st.lists(st.one_of(blocks, network),
                                                                                    max_size=6))),
                min_size=1, max_size=40),
       st.booleans())
def test_ip_in_any_subnet_matches_reference(spark, rows, hosts_only):
    df = spark.createDataFrame(rows, "ip string, nets array<string>")
    got = [r[0] for r in df.select(ipv4.ip_in_any_subnet("ip", "nets", hosts_only)).collect()]
    want = []
    for ip, nets in rows:
        if ip is None or nets is None:
            want.append(None)
            continue
        number = py_address(ip)
        hit = False
        for n in nets:
            parsed = py_network(n)
            if number is None or parsed is None:
                continue
            lo, hi, _ = parsed
            if (lo < number < hi) if hosts_only else (lo <= number <= hi):
                hit = True
        want.append(hit)
    assert got == want


def test_filter_ip_in_any_subnet_keeps_rows_once(spark):
    # Made-up rows: an address in two entries of its list is kept once.
    df = spark.createDataFrame([("10.0.0.5", ["10.0.0.0/24", "10.0.0.0/16"]), ("10.0.0.0", ["10.0.0.0/24"]),
                                ("10.0.0.0", []), (None, ["0.0.0.0/0"])], "ip string, nets array<string>")
    assert ipv4.filter_ip_in_any_subnet(df, "ip", "nets").count() == 2
    assert ipv4.filter_ip_in_any_subnet(df, "ip", "nets", hosts_only=True).count() == 1
    assert df.select(F.count(ipv4.ip_in_any_subnet("ip", "nets"))).first()[0] == 3
