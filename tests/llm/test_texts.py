"""Every operator against a plain version on small rows, odd ones included."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from purchase_analytics.llm import decontaminate, language, mixing, packing, pages, quality, sharding, simhash, token_files, urls
from purchase_analytics.llm.components import connected_components
from purchase_analytics.llm.tokens import TextEncoder
from purchase_analytics.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, print int"
LONG = "the quick brown fox jumps over the lazy dog while seven other animals look on. "


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: plain prose, copies, nulls, empty and long texts, a repeated row, and clashing column names."""
    german = "der schnelle braune fuchs springt über den faulen hund und die anderen tiere schauen zu "
    texts = [(i, f"{LONG}number {i} has its own ending {i * 7919 % 1000} here", "en") for i in range(12)]
    texts += [(20 + i, f"{german}nummer {i} hat ein eigenes ende {i * 104729 % 1000}", "de") for i in range(12)]
    texts += [(40, None, "en"), (41, "", None), (42, " \n\t ", "de"), (43, "word", "en"), (44, LONG * 3000, "en"),
              (45, LONG, "en"), (46, LONG, None), (None, "no id on this row of text", "en"), (46, LONG, None), (47, "  two  gaps \n and lines\n", "en")]
    rows = [(i, t, lang, "s", None, "x", 1) for i, t, lang in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


@pytest.mark.parametrize("block_words", [5, 10_000])
def test_benchmark_passages(spark, docs, empty, block_words):
    items = [(1, "Brown fox jumps over the lazy dog while seven other animals look on the quick"), (2, "own ending"), (3, None), (4, ""),
             (None, "faulen hund"), (5, "not there at all"), (2, "own ending")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = plain_words(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(item) if item else "null")
    found = decontaminate.find_benchmark_passages(docs, benchmark, ["doc_id", "text", "shard"], block_words=block_words).collect()
    assert len(found) == docs.count()
    for r in found:
        words, hit, own = plain_words(r.text), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    own |= ids
        assert (r.n_words, r.n_hit, set(r["items"])) == (len(words), len(hit), own)
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
        assert {w for a, b in r.spans for w in range(a, b)} == hit
    assert decontaminate.find_benchmark_passages(empty, benchmark, ["doc_id"]).count() == 0
    assert decontaminate.find_benchmark_passages(docs, benchmark.limit(0), ["doc_id"]).where("n_hit > 0").count() == 0


def test_languages(docs, empty):
    found = language.identify_languages(docs, docs, ["doc_id", "text", "lang"]).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    for r in found:
        if not re.search("[a-z]", r.text or ""):
            assert (r.lang_pred, r.score) == ("und", 0)
        elif r.lang:
            assert r.lang_pred == r.lang
    assert {r.lang_pred for r in language.identify_languages(docs, empty, ["doc_id"]).collect()} == {"und"}
    assert language.identify_languages(empty, docs, ["doc_id"]).count() == 0


def test_texts_in_another_language_than_their_label_go(spark, docs, empty):
    """The wrong label is on a document that is held out, so it is not learned."""
    held_out = next(i for i in range(100, 200) if zlib.crc32(str(i).encode()) % 4 == 2)
    wrong = docs.where("doc_id = 3").selectExpr(f"{held_out}L as doc_id", "repeat(text, 4) as text", "'de' as lang", "source", "n_chars", "shard", "print")
    short = wrong.selectExpr("doc_id + 100", "substr(text, 1, 100)", "lang", "source", "n_chars", "shard", "print")
    kept = language.drop_misplaced(docs.unionAll(docs).unionAll(wrong).unionAll(short))
    letters = [r.doc_id for r in docs.collect() if re.search("[a-z]", r.text or "")]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted([i or 0 for i in letters * 2] + [held_out + 100])
    assert language.drop_misplaced(empty).count() == 0


def test_languages_of_many_scripts():
    """Made-up words in random order; the letters of the rarer scripts are far from the commonest of all samples."""
    pick = random.Random(3)

    def words(first, letters, count=60):
        return ["".join(chr(first + pick.randrange(letters)) for _ in range(pick.randint(2, 5))) for _ in range(count)]
    scripts = {"latin": words(0x61, 26), "cyrillic": words(0x430, 32), "greek": words(0x3B1, 17), "han": words(0x4E00, 900), "other han": words(0x5E00, 900),
               "hangul": words(0xAC00, 900), "kana": words(0x3042, 60), "arabic": words(0x628, 18), "hebrew": words(0x5D0, 27)}
    samples = [(name, " ".join(pick.choices(own, k=3000 if name in ("latin", "cyrillic", "greek") else 300))) for name, own in scripts.items()]
    texts = [" ".join(pick.choices(own, k=20)) for own in scripts.values()]
    model = language.LanguageModel(samples)
    letters, bits = model.parser()(texts)
    assert [model.names[i] for i in bits.argmin(axis=0)] == list(scripts)
    assert letters.all()


def test_every_labelled_language_is_learned(spark):
    """Eighty made-up languages, each with its own words from one of two scripts; all texts begin with the same long header."""
    pick = random.Random(4)
    header = "all texts of this source begin with these words " * 10
    rows = []
    for number in range(80):
        first, letters = ((0x61, 26), (0x4E00, 900))[number % 2]
        words = ["".join(chr(first + pick.randrange(letters)) for _ in range(pick.randint(3, 6))) for _ in range(40)]
        rows += [(f"language {number}", header + " ".join(pick.choices(words, k=400)), " ".join(pick.choices(words, k=30))) for _ in range(4)]
    training = spark.createDataFrame(rows, "lang string, text string, other string")
    found = language.identify_languages(training.selectExpr("lang", "other as text"), training, ["lang"]).collect()
    assert len(found) == 320 and all(r.lang_pred == r.lang for r in found)


def test_automaton_reads_exactly_the_substrings():
    text = [1, 2, 2, 1, 2, 3, 2, 2, 1]
    moves = language.suffix_automaton(text)

    def reads(part):
        state = 0
        for symbol in part:
            state = moves[state].get(symbol)
            if state is None:
                return False
        return True
    parts = {tuple(text[a:b]) for a in range(9) for b in range(a + 1, 10)}
    assert all(reads(p) for p in parts)
    assert not any(reads((*p, s)) for p in parts for s in (1, 2, 3) if (*p, s) not in parts)


def test_quality(docs, empty):
    found = quality.judge_quality(docs, docs.where("lang = 'en'"), ["doc_id", "text"]).collect()
    assert len(found) == docs.count()
    for r in found:
        text = r.text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        if len(words) < 1000:
            assert r.n_repeat_words == len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.n_symbols == len(re.findall("[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 10 or 100 * r.n_repeat_words > 20 * len(words)) and not (r.base_failed and r.kept)
    assert quality.judge_quality(empty, empty, ["doc_id"]).count() == 0
    assert all(r.kept != r.base_failed for r in quality.judge_quality(docs, empty, ["doc_id"]).collect())


def test_little_trusted_text_still_tells_good_from_bad(spark):
    """Made-up prose of two kinds; a few texts of one kind are trusted."""
    pick = random.Random(8)
    kinds = [[f"{kind}{i}" for i in range(300)] for kind in ("good", "bad")]
    rows = [(i % 2, " ".join(pick.choices(kinds[i % 2], k=120))) for i in range(120)]
    docs = spark.createDataFrame(rows, "bad int, text string")
    trusted = spark.createDataFrame([r for r in rows if not r[0]][:20], "bad int, text string")
    assert all(r.kept != r.bad for r in quality.judge_quality(docs, trusted, ["bad"]).collect())


def plain_fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    digests = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(d >> b & 1 for d in digests) > len(digests))


def test_near_duplicates(spark, docs, empty):
    printed = simhash.with_fingerprints(docs, ["doc_id", "text"], "text", 3)
    rows = printed.join(simhash.find_near_duplicates(spark, printed), "print").collect()
    assert len(rows) == docs.count()
    assert all(r.print % 2 ** 64 == plain_fingerprint(r.text) for r in rows)
    assert {r.component_id for r in rows if r.text == LONG} == {min(r.doc_id for r in rows if r.text in (LONG, LONG * 3000) and (r.print ^ next(
        x.print for x in rows if x.text == LONG)) % 2 ** 64 in {1 << b for b in range(64)} | {0})}
    kept = simhash.drop_near_duplicates(spark, docs)
    assert kept.schema == docs.schema and kept.count() == len({r.component_id for r in rows})
    assert simhash.drop_near_duplicates(spark, empty).count() == 0


@pytest.mark.parametrize("most_in_bucket", [20_000, 3])
def test_links_of_close_fingerprints(spark, most_in_bucket):
    random = np.random.default_rng(7)
    base = random.integers(0, 2 ** 63, 60)
    prints = np.unique(np.concatenate([base, *(base[:40] ^ (1 << random.integers(0, 63, 40)) ^ (1 << random.integers(0, 63, 40)) for _ in range(6))]))
    groups = {int(p): {int(p)} for p in prints}
    for p in groups:
        for q in prints[np.bitwise_count(prints ^ p) <= 3].tolist():
            if groups[p] is not groups[q]:
                groups[p] |= groups[q]
                for r in groups[q]:
                    groups[r] = groups[p]
    linked = simhash.link_fingerprints(spark, spark.createDataFrame([(int(p),) for p in prints], "print long"), most_in_bucket)
    assert dict(linked.collect()) == {p: min(g) for p, g in groups.items() if len(g) > 1}


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).selectExpr("id * 37 % 211 as src", "(id + 1) * 37 % 211 as dst")
    assert {r.root for r in connected_components(spark, edges).collect()} == {min(i * 37 % 211 for i in range(1, 201))}


@lru_cache
def plain_tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def plain_ids(text, name, end):
    tokenizer = plain_tokenizer(name)
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_like_whole_texts(name):
    """On made-up texts of white space, punctuation, accents and words in any order."""
    parts = [" ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x1c", "\x85", "\u00a0", "a", "Word", "été", "'s", "don't", ".", ",", "...", "!",
             "\u0301", "\u0338", "7", "½", "×", "ß", "中", "Ж", "_", "<|endoftext|>", "😀", "\u200d", "İ", "\x00"]
    pick = random.Random(5)
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(20_000)]
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    ids, bounds = encoder.encode(texts, 2)
    whole = [plain_ids(t, name, 2).tolist() for t in texts]
    assert all(ids[a:b].tolist() == w for a, b, w in zip(bounds, bounds[1:], whole))


def test_packing(docs, empty):
    small = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.packed_pieces(small).collect()
    sequences = {}
    for doc_id, text in small.select("doc_id", "text").collect():
        ids, own = plain_ids(text, "byte_bpe_50k.json", 1), sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist() and sum(p.length for p in own) == len(ids)
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 and p.doc_tokens == len(ids) for p in own)
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist() and sum(n for _, n in own) <= 2048
    assert packing.packed_pieces(empty).count() == 0


def test_token_files(spark, docs, empty):
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    read = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    texts = {}
    for r in docs.collect():
        texts.setdefault(r.doc_id, []).append(plain_ids(r.text, "word_bpe_49k.json", 2).tobytes())
    assert [r.doc_id for r in read] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    assert [r.start for r in read] == np.cumsum([0, *(len(r.ids) // 4 for r in read)])[:-1].tolist()
    assert all(bytes(r.ids) in texts[r.doc_id] for r in read)
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(empty, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    assert token_files.read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("numbers", [[1], [5, 5, 9, 1000, 1001], list(range(1, 3000, 7)), [10 ** 9],
                                     [*range(1, 5000), 10 ** 7, *range(10 ** 7, 10 ** 7 + 5000, 3)]])
def test_elias_fano(numbers):
    high, low = token_files.EliasFano.encode(np.array(numbers))
    assert token_files.EliasFano(high, low, len(numbers), numbers[-1]).select(np.arange(len(numbers))).tolist() == numbers


def test_shards(spark, docs, empty):
    records = docs.select("doc_id", F.length("text").alias("size"), "shard", "text")
    placed = sharding.shard_records(spark, records.drop("shard"), new_work_dir(spark, "map"), 4, rows_in_part=2).collect()
    assert len(placed) == docs.count()
    for shard in range(4):
        own = sorted(r.slot for r in placed if r.shard == shard)
        assert own == list(range(len(own)))
    assert sharding.shard_records(spark, records.drop("shard").limit(0), new_work_dir(spark, "map"), 4).count() == 0


def test_a_stored_map_is_edited(spark):
    """Loads of changed data, of one more shard and of one less all start from where the slots are."""
    records = spark.range(60_000).selectExpr("id as doc_id", "100 + id % 50 as size")
    path, before = new_work_dir(spark, "map"), {}
    for rows, shards, most_moved in ((records, 6, 1), (records, 6, 0), (records.where("doc_id % 10 > 0"), 6, 0.1), (records, 7, 0.25), (records, 5, 0.4)):
        placed = sharding.shard_records(spark, rows, path, shards).collect()
        loads = [sum(r.size for r in placed if r.shard == shard) for shard in range(shards)]
        assert min(loads) > 0 and max(loads) <= sum(loads) / shards * 1.01
        moved = sum(before.get(r.doc_id, r.shard) != r.shard for r in placed)
        assert moved <= most_moved * len(placed)
        before = {r.doc_id: r.shard for r in placed}
    versions = [r.version for r in spark.read.parquet(path).groupBy("version").count().where(f"count = {sharding.SLOTS}").collect()]
    assert sorted(versions) == list(range(len(versions)))


def test_rebalancing_moves_few_slots():
    sizes = [100 + i % 7 for i in range(400)]
    even = sharding.rebalance([i % 4 for i in range(400)], sizes, 4, 0.01)
    assert even == [i % 4 for i in range(400)]
    grown = sharding.rebalance(even, sizes, 5, 0.01)
    loads = [sum(s for s, x in zip(sizes, grown) if x == shard) for shard in range(5)]
    assert max(loads) <= sum(sizes) / 5 * 1.01 and all(a == b or b == 4 for a, b in zip(even, grown))


def test_urls(spark):
    rows = [(1, "https://Blog.Example.ORG/es/1?x", "org", "example.org/es/"), (2, "http://a.com/de/x#t", "com", "com/de/"), (3, None, "", None),
            (4, "no scheme", "", None), (5, "http://x.net", "x.net", None), (6, "http://m.casino-win.example.net/en/2", "net", None),
            (7, "http://notorg/a", "notorg", None), (8, "http://example.org?/es/", "example.org", None), (9, "http://b.org/en/77", "b.org", "org/")]
    judged = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string, want string"), ["page_id", "want", "host"]).collect()}
    assert all(r.rule == r.want for r in judged.values())
    assert {i for i, r in judged.items() if r.verdict == "block"} == {1, 2, 6}
    assert (judged[1].host, judged[1].path, judged[5].path, judged[3].host) == ("blog.example.org", "/es/1", "", "")


def test_unwanted_urls(spark):
    """Made-up URLs: unwanted words in any place and spelling, and wanted pages with similar words."""
    unwanted = ["casino.example.net", "best-casino.example.net", "bets.example.net", "onlinecasino777.net", "a.net/play/Poker-online", "a.net/x/buy_cheap_meds.html",
                "viagra24.net", "freeporn.net", "a.net/sex-chat/1", "linkfarm.net", "a.net/payday-loans", "pixel.tracking.a.net", "adserver2.a.net"]
    wanted = ["alphabets.net", "a.net/adult/education", "essex.net/chat", "a.net/farm/track", "a.net/time-slots", "spam.a.net/filter", "a.net/pills", "specialist.net",
              "adult-education.net", "www.adult-learning-centre.net"]
    pages = spark.createDataFrame([(u, f"https://{u}") for u in unwanted + wanted], "name string, url string")
    assert {r.name for r in urls.judge_urls(pages, ["name"]).collect() if r.verdict == "block"} == set(unwanted)


def test_pages(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><div class='menu'><a href=/>Home</a></div>{}<div class='content12'>"
            "<h1>Head &amp; line</h1><p>First  <b>part</b>\nof text<p>Second &lt;part&gt;<script>var t='</p>';</script><ul><li>one<li>two</ul>"
            "<div class='comments'><p>I disagree</p></div></div><aside>More to read</aside><footer>&copy; us</footer></body>")
    rows = [(1, "http://a.b/1", page.replace("{}", "")), (2, "http://a.b/2", page.replace("{}", "<!-- <p>no</p> -->")), (3, "http://a.b/3", None), (4, None, "plain text"),
            (5, "http://a.b/5", "<p"), (6, "http://a.b/6", "")]
    found = {r.page_id: r.text for r in pages.extract_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id", "url"]).collect()}
    wanted = "Head & line\nFirst part of text\nSecond <part>\none\ntwo"
    assert found == {1: wanted, 2: wanted, 3: "", 4: "plain text", 5: "<p", 6: ""}


def own_text(page):
    """The text that a page takes by itself."""
    return "\n".join(part.text for part in pages.article_parts(page)[0] if part.own)


def test_pages_of_a_host_decide_together(spark):
    """Made-up hosts without article elements and telling names: what comes back beside different articles is no part of them."""
    pick = random.Random(9)
    prose = lambda count: " ".join(pick.choices(["walls", "river", "of", "the", "and", "winter", "old", "stones"], k=count))
    teasers = [prose(25) for _ in range(5)]
    rows = []
    for i in range(24):
        title, lead, text, end = prose(5), prose(12), [prose(60), prose(60)], prose(9)
        page = (f"<body><div class=a1><p>All about nice things that our shop sells.</p></div><div class=b{i}><h1>{title}</h1><p>{lead}</p><div class=c>"
                f"<p>{text[0]}</p><p>{text[1]}</p></div><p>{end}</p></div><div class=d><p>{pick.choice(teasers)}</p></div><p class=e>We are here for you, day and night.</p></body>")
        rows += [(i, page, "\n".join([title, lead, *text, end]))] * (3 if i == 7 else 1)
    table = spark.createDataFrame(rows, "page_id long, html string, wanted string")
    alone = table.withColumn("url", F.concat(F.lit("http://a.b"), "page_id", F.lit("/x")))
    for pages_, right in ((table.withColumn("url", F.lit("http://a.b/x")), True), (alone, False)):
        found = pages.extract_pages(spark, pages_, ["page_id", "wanted"]).collect()
        assert len(found) == 26 and all((r.text == r.wanted) == right for r in found)


@pytest.mark.parametrize("markup", ["<a ", "<div>", "</b>", "<i><div>" + "<b>" * 50 + "</i>" * 50, "<a href=\"> \" ", "<!-- ", "<p title='", "<b>x</i>", "<script>", "< ", "<div class=x>y"])
def test_odd_markup_takes_no_longer(markup):
    page = markup * (1_000_000 // len(markup))
    begin = time.process_time()
    pages.article_parts(page)
    assert time.process_time() - begin < 10


def test_articles_are_kept_whole():
    """Titles in headers, short sections, and parts whose names only sound like boilerplate."""
    text = "A sentence of the article that goes on for a while. " * 20
    inner = (f"<h1>Title</h1></header><div class='intro'><p>Short intro</p></div><div class='text w-1/2'><p>{text}</p></div>"
             "<h2 id='search'>Search</h2><p data-role='menu'>How to search</p><section id='comments'><p>I disagree</p></section>")
    wanted = f"Title\nShort intro\n{text.strip()}\nSearch\nHow to search"
    for begin, end in (("<article class='post'><header>", "</article>"), ("<main><header class='top'>", "</main>")):
        page = (f"<body class='has-sidebar'><header><p>Site name</p></header><div class='page no-sidebar'>{begin}{inner}{end}</div>"
                "<div class='cookie-notice'>We use cookies</div><div id='sidebar'><p>Other things</p></div></body>")
        assert own_text(page) == wanted


def test_articles_without_an_article_element_are_kept_whole():
    """Title, lead and end stand beside the container of the long text; a list of links is no part of them."""
    text = "A sentence of the article that goes on for a while. " * 20
    post = f"<div class='post'><h1><a href='/1'>Title</a></h1><p>Lead</p><div class='text'><p>{text}</p></div><p>End</p></div>"
    links = "<div class='places'><a href='/a'>One place</a> <a href='/b'>Another place</a></div>"
    for page in (f"<body>{links}{post}</body>", post):
        assert own_text(page) == f"Title\nLead\n{text.strip()}\nEnd"


def test_hosts_with_several_templates(spark):
    """A page of the rarer template keeps its article, though the container of the others holds a teaser there."""
    text = "A sentence of the article that goes on for a while. " * 20
    links = "<div class='places'><a href='/a'>One place with a long name</a> <a href='/b'>Another place</a></div>"
    common = f"<body>{links}<div class='content'><p>{text}</p></div></body>"
    rare = f"<body>{links}<div class='content'><p>Teaser</p></div>{links}<div class='story'><p>{text}</p></div></body>"
    rows = [(i, host, common if i % 10 else rare) for i, host in enumerate(["http://a.b/"] * 20 + [None] * 20)]
    found = pages.extract_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id"]).collect()
    assert len(found) == 40 and all(r.text == text.strip() for r in found)


def test_scores(spark, docs, empty):
    found = mixing.score_texts(spark, docs, docs.where("lang = 'en'"), ["doc_id", "text"], frequent_words=20).collect()
    assert len(found) == docs.count()
    tokens = lambda text: [*(text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split(), None]
    counts = {}
    for r in docs.where("lang = 'en'").collect():
        for token in tokens(r.text):
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    for r in found:
        own = tokens(r.text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert np.isclose(r.base_score, sum(np.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in own)) and r.score < 0
    assert mixing.score_texts(spark, empty, empty, ["doc_id"]).count() == 0
    assert mixing.score_texts(spark, docs, empty, ["doc_id"]).where("n_known > 0").count() == 0


def test_scores_of_long_words_are_finite(spark, docs, empty):
    """Made-up texts: a long address, a sentence in a script without spaces, and one very long word."""
    texts = [f"see https://example.org/{'abcdefghij/' * 14}", "这是一个没有空格的长句子" * 12, "x7" * 50_000]
    rows = spark.createDataFrame([(LONG + t, len(t.encode())) for t in texts], "text string, extra long")
    for training in (docs, empty):
        found = mixing.score_texts(spark, rows, training, ["extra"]).collect()
        assert len(found) == 3 and all(np.isfinite(r.score) and r.score < -0.01 * r.extra for r in found)


def test_scores_know_rare_words_and_what_follows_what(spark, small_dir):
    """Texts score much alike however few counts are looked up in the tasks, and texts that were learned better than their shuffled words."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("length(text) between 500 and 5000").select("doc_id", "text")
    training = docs.where("doc_id % 5 > 0")
    shuffled = F.array_join(F.shuffle(F.split("text", r"\s+"), F.lit(7)), " ")
    own = docs.select("doc_id", "text", F.lit("whole").alias("order")).unionByName(docs.select("doc_id", shuffled.alias("text"), F.lit("shuffled").alias("order")))
    few, many = ({(r.doc_id, r.order): r for r in mixing.score_texts(spark, own, training, ["doc_id", "order"], frequent_words=n).collect()} for n in (300, 1 << 17))
    assert np.mean([few[k].score / many[k].score for k in many]) < 1.1
    learned = [i for i, order in many if order == "whole" and i % 5 > 0]
    assert np.mean([many[i, "whole"].score / many[i, "shuffled"].score for i in learned]) < 0.95


def test_scores_know_what_follows_every_two_words(spark):
    """Made-up texts of three words: each scores better than with the last word of another, be its words looked up in the tasks or joined."""
    texts = [(i, f"first{i} second{i} third{i}", f"first{i} second{i} third{(i + 1) % 40}") for i in range(40)]
    table = spark.createDataFrame(texts * 5, "i long, learned string, other string")
    both = table.distinct().select("i", F.explode(F.array("learned", "other")).alias("text"))
    for frequent_words in (1, 1000):
        found = {r.text: r.score for r in mixing.score_texts(spark, both, table.select(F.col("learned").alias("text")), ["text"], frequent_words=frequent_words).collect()}
        assert all(found[learned] > found[other] + 1 for _, learned, other in texts)


def test_followers_match_a_plain_count(spark, docs):
    words = [[zlib.crc32(w) for w in [*(r.text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split(), b""]] for r in docs.collect()]
    seen = {}
    for own in words:
        for a, b, c in zip(own, own[1:], own[2:]):
            seen.setdefault(a << 32 | b, Counter())[c] += 1
    found = {r.context % 2 ** 64: r for r in mixing.learn_followers(docs, "text").collect()}
    assert found.keys() == seen.keys() and seen
    for context, after in seen.items():
        assert after[found[context].follower] == max(after.values())
        assert found[context].times == sum(after.values())
        assert np.isclose(found[context].share, max(after.values()) / (sum(after.values()) + mixing.DOUBT))
    met = spark.createDataFrame([(i, r.context) for r in found.values() for i in range(2)] + [(9, 1)], "place long, context long")
    for most_common in (1, 20, 10 ** 9):
        joined = mixing.join_followers(met, spark.createDataFrame(list(found.values())), most_common).collect()
        assert Counter((r.place, r.context, r.follower) for r in joined) == Counter((i, r.context, r.follower) for r in found.values() for i in range(2))


def test_common_contexts_are_found_in_any_order(spark):
    known = range(-50, 50, 3)
    common = mixing.CommonContexts(spark.createDataFrame([(c, 5, c % 7, 0.5) for c in known], "context long, times long, follower long, share double"), 1000)
    asked = np.array([10, -50, 49, 10, 1000, -51, -47])
    found, foretold, _ = common.look_up(asked, (asked % 7).astype(np.uint32))
    assert list(found) == [c in known for c in asked] and foretold[found].all()
    assert all(len(x) == 0 for x in common.look_up(asked[:0], np.zeros(0, np.uint32)))


def test_what_was_learned_comes_in_the_order_of_lookups(spark, docs):
    """A lookup reads few of the stored contexts only if each task gives those of one lookup after the other."""
    learned = mixing.learn_followers(docs, "text", groups=20)
    tasks = {}
    for r in learned.select(F.spark_partition_id().alias("task"), mixing.lookup_of(F.col("context")).alias("lookup")).collect():
        tasks.setdefault(r.task, []).append(r.lookup)
    assert {k for own in tasks.values() for k in own} == set(range(mixing.LOOKUPS))
    assert all(own == sorted(own) for own in tasks.values())


def test_common_contexts_leave_nothing_to_join(spark, docs, monkeypatch):
    """Scores are the same whether contexts are looked up in the tasks or joined, but only joins need the chances of single words on disk."""
    store, chances = mixing.stored, []

    def stored(spark, df, name):
        table = store(spark, df, name)
        if name == "scored":
            chances.append(np.frombuffer(b"".join(r.chances for r in table.select("chances").collect()), np.float32))
        return table

    monkeypatch.setattr(mixing, "stored", stored)
    joined, at_hand = ({r.doc_id: r.score for r in mixing.score_texts(spark, docs, docs, ["doc_id"], frequent_words=20, frequent_contexts=n).collect()}
                       for n in (0, 1 << 20))
    assert joined.keys() == at_hand.keys() and all(np.isclose(joined[i], at_hand[i], rtol=1e-5) for i in joined)
    assert not np.isnan(chances[0]).all() and np.isnan(chances[1]).all()


def test_every_place_is_looked_up_in_one_part(spark):
    """Places after two words of their own text come once over all parts, unless their chance is not known yet."""
    sizes, rng = [0, 1, 2, 3, 500], np.random.default_rng(1)
    codes = [rng.integers(0, 2 ** 32, n).astype(np.uint32) for n in sizes]
    chances = [np.where(np.arange(n) % 5 == 4, np.nan, -np.arange(n)).astype(np.float32) for n in sizes]
    scored = spark.createDataFrame([(i, c.tobytes(), p.tobytes()) for i, (c, p) in enumerate(zip(codes, chances))], "place long, codes binary, chances binary")
    found = [[(r.place, r.context % 2 ** 64, r.code, r.chance) for r in mixing.places_met(scored, "place", k)
              .where(mixing.lookup_of(F.col("context")) == k).collect()] for k in range(mixing.LOOKUPS)]
    assert all(found) and sorted(sum(found, [])) == sorted(
        (i, int(c[k - 2]) << 32 | int(c[k - 1]), int(c[k]), -k) for i, c in enumerate(codes) for k in range(2, len(c)) if k % 5 < 4)


def test_stored_tables_leave_no_shuffle_files(spark):
    def files() -> set[str]:
        return {f for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}

    groups, before = spark.range(1000).groupBy(F.col("id") % 7).count(), files()
    assert mixing.stored(spark, groups, "groups").columns == groups.columns
    assert not files() - before
    mixing.written(spark, groups, "groups")
    assert files() - before  # the same rows do need such files


def test_stages_leave_columns_of_any_name_alone(spark, docs):
    named = docs.selectExpr("doc_id", "text", "lang", "'mine' as kept", "'mine' as spans", "'mine' as score", "'mine' as print")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(1, "own ending")], "item_id long, text string")
    for left in (quality.drop_low_quality(named, labels), language.drop_misplaced(named), simhash.drop_near_duplicates(spark, named),
                 decontaminate.drop_contaminated(named, benchmark)):
        assert left.columns == named.columns
        rows = left.collect()
        assert rows and all(tuple(r)[3:] == ("mine",) * 4 for r in rows)


def test_digest_of_items(spark, small_dir):
    rows = decontaminate.run_find_contaminated_documents(spark, small_dir).where("n_items = 0").limit(1).collect()
    assert rows[0].items_sha256 == hashlib.sha256(b"").hexdigest()


def test_pipeline(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, small_dir)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
