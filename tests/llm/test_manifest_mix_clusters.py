"""Manifests, source mixes and clusters against plain versions on small rows, odd ones included."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from purchase_analytics.llm import centroids, manifest, source_mix
from purchase_analytics.llm.ordering import placed

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, place int, size string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: nulls, empty and long texts, equal rows, and columns named like computed ones."""
    pick = random.Random(1)
    rows = [(i, " ".join(pick.choices(["one", "Two", "thrée", "\t four\n"], k=pick.randint(0, 30))), pick.choice(["en"] * 7 + ["de", None]),
             pick.choice(["a"] * 9 + ["b", "ä", "", None]), i, "x", 1, "y") for i in pick.sample(range(-50, 10_000), 150)]
    rows += [(-60, None, "fr", "c", None, "x", 1, "y"), (-61, "", "en", "a", 0, "x", 1, "y"), (-62, "long word " * 30_000, "en", "a", 1, "x", 1, "y")]
    rows += [(None, "no id", "en", "a", 1, None, None, None)] * 2 + [(5000, "the same", "en", "a", 1, None, None, None)] * 3
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_levels(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        levels.append(nodes)
    return levels


def plain_path(levels, place):
    path = []
    for nodes in levels[:-1]:
        begin = place // 8 * 8
        path.append(("".join(nodes[begin:place]), "".join(nodes[place + 1:begin + 8])))
        place //= 8
    return path


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest(spark, docs, levels):
    columns = ["doc_id", "text", "lang", "n_chars"]
    groups = {}
    for r in docs.collect():
        leaf = sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[c] for c in columns)))
        groups.setdefault(r.lang, []).append((-math.inf if r.doc_id is None else r.doc_id, leaf))
    names = sorted(groups, key=lambda name: (name is not None, name))
    trees = {name: plain_levels([leaf for _, leaf in sorted(groups[name])]) for name in names}
    top = plain_levels([trees[name][-1][0] for name in names])
    wanted = sorted((leaf, plain_path(trees[name], i) + plain_path(top, n), trees[name][-1][0], top[-1][0])
                    for n, name in enumerate(names) for i, leaf in enumerate(trees[name][0]))
    made = manifest.build_manifest(spark, docs, columns, levels=levels)
    found = sorted((r.leaf, [tuple(x) for x in r.path], r.subroot, r.root) for r in made.collect())
    assert found == wanted
    assert made.where(manifest.folded(made.leaf, made.path) != made.root).count() == 0
    assert made.where(manifest.folded(manifest.digest(made.leaf), made.path) == made.root).count() == 0


def test_manifest_of_no_and_of_one_row(spark, docs):
    assert manifest.build_manifest(spark, docs.limit(0), ["text"]).count() == 0
    row, = manifest.build_manifest(spark, docs.where("doc_id = -60"), ["text"]).collect()
    assert row.leaf == row.subroot == row.root == sha("-") and row.path == []


def test_places_in_groups(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, 'other', 'hot') as name", "id * 7919 % 3001 as key", "id % 5 as size")
    found = placed(spark, rows, "name", ["key"], "size").collect()
    for name in ("other", "hot"):
        own = sorted((r for r in found if r.name == name), key=lambda r: r.key)
        assert [r.place for r in own] == list(range(len(own))) and {r.members for r in own} == {len(own)}
        assert [r.before for r in own] == np.cumsum([0, *(r.size for r in own)])[:-1].tolist()


def plain_targets(sizes, weights, budget, most):
    """Clamp the source that is furthest above its cap, share the rest again, until none is above."""
    held = {}
    while True:
        left = {s: w for s, w in weights.items() if s not in held}
        level = (budget - sum(held.values())) / sum(left.values()) if left else 0
        above = [s for s, w in left.items() if w * level > most * sizes[s]]
        if not above:
            return held | {s: w * level for s, w in left.items()}
        worst = max(above, key=lambda s: left[s] / max(sizes[s], 1e-9))
        held[worst] = most * sizes[worst]


@pytest.mark.parametrize("share", [0.4, 1, 5])
def test_source_mix(spark, docs, share):
    from pyspark.sql import functions as F

    rows = source_mix.mix_sources(spark, docs, F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("place") % 3 + 1).cast("int")), share=share).collect()
    texts = [(r.doc_id, len(re.findall("[^\x20\x09-\x0D]+", r.text or "")), r.source) for r in docs.collect()]
    assert sorted((r.doc_id or 0, r.size) for r in rows) == sorted((i or 0, n) for i, n, _ in texts)
    sizes = {}
    for _, n, source in texts:
        sizes[source] = sizes.get(source, 0) + n
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    wanted = plain_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, share * sum(sizes.values()), 3)
    source_of = {i: s for i, _, s in texts}
    for source in order:
        own = [r for r in rows if source_of[r.doc_id] == source]
        assert {r.source_size for r in own} == {sizes[source]} and all(math.isclose(r.target, wanted[source], abs_tol=1e-6) for r in own)
        assert abs(sum(r.taken for r in own) - wanted[source]) <= 0.5
    assert all(0 <= r.taken <= 3 * r.size for r in rows)


def test_documents_are_repeated_as_the_mix_takes_them(spark, docs):
    from pyspark.sql import functions as F

    own = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).cache()
    mix = source_mix.mix_sources(spark, own, F.col("place") + 1, seed=4)
    again = source_mix.mix_sources(spark, own.repartition(7), F.col("place") + 1, seed=4)
    assert sorted(mix.collect()) == sorted(again.collect())
    taken = source_mix.repeated(own, mix).select("doc_id", source_mix.word_count(F.col("text")).alias("n")).groupBy("doc_id").agg(F.sum("n").alias("n"))
    assert {r.doc_id: r.n for r in taken.collect() if r.n} == {r.doc_id: r.taken for r in mix.collect() if r.taken}
    assert source_mix.mix_sources(spark, docs.limit(0), F.lit(1)).count() == 0


def plain_clusters(vectors, count, rounds):
    """Lloyd's rounds with Python's integers; `vectors` are (id, components)."""
    first = sorted(vectors, key=lambda v: (sha(f"1:{v[0]}"), v[1]))[:count]
    centres = [v for _, v in first]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres)) for _, v in vectors]
    for _ in range(rounds):
        found = assign()
        for i in range(len(centres)):
            own = [v for (_, v), (_, c) in zip(vectors, found) if c == i]
            if own:
                centres[i] = [sum(x) // len(own) for x in zip(*own)]
    return assign(), centres


@pytest.mark.parametrize("scale", [1, 1e7])
def test_clusters(spark, scale):
    """Vectors around made-up centres, repeated ones and ones with odd components; large ones leave 64-bit sums."""
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(9, 64))
    good = [(i, ((centres[i % 9] * (i % 2) + draw.normal(size=64) * 0.3) * scale).astype(np.float32).tolist()) for i in range(300)]
    good += [(300 + i, good[i % 4][1]) for i in range(40)] + [(400, [0.0] * 64)] * 2
    odd = [(500, None), (501, []), (502, [1.0] * 63), (503, [1.0] * 65), (504, [None] + [0.0] * 63), (505, [math.nan] + [0.0] * 63), (506, [-math.inf] + [0.0] * 63)]
    rows = spark.createDataFrame([(*r, "x") for r in good + odd], "vec_id long, embedding array<float>, cluster string").repartition(4)
    found = sorted(centroids.cluster_vectors(spark, rows).collect(), key=lambda r: r.vec_id)
    vectors = [(i, [math.floor(64 * x) for x in v]) for i, v in good]
    wanted, means = plain_clusters(vectors, 16, 3)
    assert [(r.distance, r.cluster) for r in found] == wanted
    assert all([int(x) for x in r.centroid] == means[r.cluster] for r in found)
    assert {r.inertia for r in found} == {min(sum(d for d, _ in wanted), 2 ** 63 - 1)}
    assert all(r.cluster_inertia == min(sum(d for d, c in wanted if c == r.cluster), 2 ** 63 - 1) for r in found)


def test_clusters_of_few_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0] * 64), (2, None)], "vec_id long, embedding array<double>")
    assert [(r.vec_id, r.cluster, r.inertia) for r in centroids.cluster_vectors(spark, rows).collect()] == [(1, 0, 0)]
    assert centroids.cluster_vectors(spark, rows.limit(0)).count() == 0


def test_manifest_of_documents_finds_lost_capitals(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    leaf = lambda r, text: sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, text)))
    groups = {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        groups.setdefault(r.lang, []).append(r)
    names = sorted(groups, key=lambda name: (name is not None, name))
    trees = [plain_levels([leaf(r, r.text) for r in groups[name]]) for name in names]
    top = plain_levels([tree[-1][0] for tree in trees])
    found = {r.doc_id: r for r in manifest.run_build_manifest(spark, odd_dir).collect()}
    assert len(found) == len(rows)
    for number, (name, tree) in enumerate(zip(names, trees)):
        for place, r in enumerate(groups[name]):
            path, text = plain_path(tree, place) + plain_path(top, number), r.text
            if text and zlib.crc32(str(r.doc_id).encode()) % 3 == 0:
                text = text.translate({c: c + 32 for c in range(65, 91)})
            root = leaf(r, text)
            for left, right in path:
                root = sha(left, root, right)
            own = found[r.doc_id]
            assert (own.leaf, own.subroot, own.root) == (leaf(r, r.text), tree[-1][0], top[-1][0])
            assert own.proof_sha256 == sha(*(side for beside in path for side in beside))
            assert own.folded_root == root and own.verified == (root == top[-1][0]) == (text == r.text)
