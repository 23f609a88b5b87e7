"""Near copies, vector search, shards, URL verdicts, chat formats and the pipeline's stages."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stayflow.llm import chat_format, exact_topk, sharding, simhash, url_filters
from stayflow.llm.components import connected_components


def groups_by_hand(links, nodes):
    name = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
    return name


def test_components_equal_a_search(spark):
    rnd = random.Random(1)
    links = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(200)] + [(1000, 1000 + i) for i in range(400)]
    links += [(2000 + i, 2001 + i) for i in range(60)] + [(5, 5), (5, 7), (7, 5)]
    nodes = {x for a, b in links if a != b for x in (a, b)}
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    assert {r.node: r.component for r in found} == groups_by_hand(links, nodes) and len(found) == len(nodes)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_anchors_meet_for_all_near_points():
    rnd = np.random.default_rng(1)
    points = rnd.integers(0, 1 << 31, 500)
    near = points ^ np.where(rnd.random(500) < 0.8, 1 << rnd.integers(0, 31, 500), 0)
    for a, b in zip(simhash.anchors(points), simhash.anchors(near)):
        assert set(a) & set(b)


def fingerprint_by_hand(text: str | None, words: int = 3) -> int:
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_near_duplicates_equal_all_pairs(spark):
    rnd = random.Random(2)
    words = ["Aa", "bb", "cc", "ß", "é", "dd", "x1"]
    texts = [None, "", " \n", "one", "ONE", "one two", "É é x"]
    for _ in range(40):
        base = [rnd.choice(words) + str(rnd.randrange(50)) for _ in range(rnd.choice([5, 80, 300]))]
        for _ in range(rnd.randrange(6)):
            copy = base[:]
            copy[rnd.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
        texts += [" ".join(base)] * rnd.randrange(3)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs.repartition(4)).collect()}
    prints = [fingerprint_by_hand(t) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == prints
    near = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3
    links = [(i, j) for i in range(len(texts)) for j in range(i) if near(prints[i], prints[j])]
    assert {i: found[i].component_id for i in found} == groups_by_hand(links, range(len(texts)))
    assert len(links) > 50


def test_large_groups_at_one_anchor_stay_whole():
    rnd = random.Random(3)
    points = [rnd.getrandbits(63)]
    for _ in range(300):  # each differs from an earlier one in up to three bits
        points.append(rnd.choice(points) ^ (1 << rnd.randrange(62) | 1 << rnd.randrange(62) | 1 << rnd.randrange(62)))
    links = list(simhash._spread(np.array(points), np.arange(len(points))))
    assert len(links) < len(points)
    assert set(groups_by_hand(links, range(len(points))).values()) == {0}


def test_top_k_equals_scoring_everything(spark):
    rnd = random.Random(4)
    vectors = [[rnd.randrange(-9, 9) for _ in range(4)] for _ in range(300)] + [[1, 1, 1, 1]] * 40 + [[10**7] * 4, [-(10**9), 0, 0, 3]]
    rows = [*enumerate(vectors), (900, None), (901, []), (902, [1, 2])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    asked = df.where("vec_id % 7 = 0 or vec_id > 330")
    found: dict[int, list] = {}
    for r in exact_topk.top_k(df, asked, k=5, block_rows=90, block_queries=20).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append((r.vec_id, r.score))
    for q, v in enumerate(vectors):
        if q % 7 == 0 or q > 330:
            scores = [(i, sum(a * b for a, b in zip(v, w))) for i, w in enumerate(vectors) if i != q]
            assert found.pop(q) == sorted(scores, key=lambda x: (-x[1], x[0]))[:5]
    assert not found


def test_a_repeated_query_finds_each_row_once(spark):
    df = spark.createDataFrame([(i, [i, 1]) for i in range(9)], "vec_id long, embedding array<long>")
    asked = df.where("vec_id = 3")
    found = exact_topk.top_k(df, asked.union(asked), k=5).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in found] == [(1, 8), (2, 7), (3, 6), (4, 5), (5, 4)]


def test_components_become_whole_numbers(spark):
    rows = [(1, [0.5, -0.001]), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, None), (5, [float("inf")])]
    df = spark.createDataFrame(rows, "id long, v array<double>").select("id", exact_topk.whole_components(F.col("v"), 256).alias("v"))
    assert {r.id: r.v for r in df.collect()} == {1: [128, -1], 2: None, 3: None, 4: None, 5: None}


def test_shards_follow_weights_and_growth_moves_rows_into_the_new_shard_only(spark):
    keys = spark.range(20_000).select("id", sharding.shard_of(F.col("id"), [1, 1, 2]).alias("a"), sharding.shard_of(F.col("id"), [1, 1, 2, 1]).alias("b"))
    rows = keys.collect()
    assert all(r.b in (r.a, 3) for r in rows)
    counts = Counter(r.a for r in rows)
    assert counts[2] / 20_000 == pytest.approx(0.5, abs=0.02) and counts[0] / 20_000 == pytest.approx(0.25, abs=0.02)
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("id"), [1, 0])


def test_rows_are_numbered_without_gaps(spark):
    rows = [(g, i) for g, n in ((None, 30), (1, 500), (2, 1)) for i in range(n)] + [(1, 3)] * 4 + [(1, None)] * 3
    df = spark.createDataFrame(rows, "g int, x int").repartition(5)
    found: dict = {}
    for r in sharding.number_rows(df, "g", ["x"]).collect():
        found.setdefault(r.g, []).append(r.slot)
    assert {g: sorted(s) for g, s in found.items()} == {None: [*range(30)], 1: [*range(507)], 2: [0]}


RULES = (
    url_filters.Rule("allow", "org/"), url_filters.Rule("block", "example.org/es/"), url_filters.Rule("block", "com/de/"),
)


def test_url_parts_and_longest_rule(spark):
    cases = {
        "https://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/"),
        "http://x.com/de": ("x.com", "/de", None),
        "http://x.com/de/?a://b/c": ("x.com", "/de/", "com/de/"),
        "http://x.org": ("x.org", "", None),
        "http://x.org?q=/": ("x.org", "", None),
        "ftp://É.org:80#/a": ("É.org:80", "", None),
        "no scheme/a": ("", "", None),
        None: ("", "", None),
    }
    url = F.col("url")
    df = spark.createDataFrame([(u,) for u in cases], "url string").select("url", url_filters.host_of(url).alias("h"), url_filters.path_of(url).alias("p"))
    out = df.withColumn("r", url_filters.matching_rule(F.col("h"), F.col("p"), RULES)).collect()
    assert {r.url: (r.h, r.p, r.r and r.r.pattern) for r in out} == cases


def test_hosts_with_many_bad_pages_are_blocked(spark):
    rates = {"bad.a.com": (200, 190), "good.a.com": (400, 8), "new.a.com": (1, 1), "x.b.com": (300, 9), "y.c.co.uk": (300, 12)}
    outcomes = [(h, int(i < bad)) for h, (n, bad) in rates.items() for i in range(n)] + [("bad.a.com", None)]
    labelled = spark.createDataFrame(outcomes, "host string, bad int")
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate([*rates, "unseen.org"])], "page_id long, url string")
    found = {r.host: r.verdict for r in url_filters.judge_urls(pages, labelled, ()).collect()}
    assert found == {h: "block" if h == "bad.a.com" else "allow" for h in [*rates, "unseen.org"]}
    rate = {r.host: r.rate for r in url_filters.host_reputation(labelled).collect()}
    assert rate["bad.a.com"] > 0.8 and 0.05 < rate["new.a.com"] < 0.95
    assert url_filters.judge_urls(pages, labelled.limit(0), ()).where("verdict = 'allow'").count() == len(rates) + 1


def test_hosts_without_labels_follow_their_domain_then_their_suffix(spark):
    rates = {"a.bad.com": (300, 290), "b.bad.com": (200, 195), "x.good.com": (900, 9), "y.spam.zz": (400, 396)}
    labelled = spark.createDataFrame([(h, int(i < bad)) for h, (n, bad) in rates.items() for i in range(n)], "host string, bad int")
    expected = {"new.bad.com": "block", "new.good.com": "allow", "other.com": "allow", "other.zz": "block", "unseen.org": "allow", "x.good.com": "allow"}
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(expected)], "page_id long, url string")
    assert {r.host: r.verdict for r in url_filters.judge_urls(pages, labelled, ()).collect()} == expected


# Made-up chat turns; some look like the template's own markers.
HARD = ["<|end|>", "\\<|turn|>user<|text|>", "a\\|b<\\|", "<", "\\", "", "é\n😀", "### Assistant: </turn>"]


def test_chat_records_can_be_read_back(spark):
    turns = [[{"role": r, "content": t}] for r in ("user", "assistant", "<|text|>", None) for t in [*HARD, None]]
    records = [(i, t) for i, t in enumerate([*turns, sum(turns, []), []])]
    df = spark.createDataFrame(records, "id long, messages array<struct<role:string,content:string>>")
    out = chat_format.format_records(df, "id").select(
        "id", "layout", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_learned(F.col("formatted"), F.col("loss_mask")).alias("learned"),
    ).collect()
    for r in out:
        messages = records[r.id][1]
        assert r.layout == "messages"
        assert [(t.role, t.text) for t in r.turns] == [(m["role"] or "", m["content"] or "") for m in messages]
        assert r.learned == "".join(m["content"] or "" for m in messages if m["role"] == "assistant")


def test_layouts_are_recognised_record_by_record(spark):
    kind = "id long, prompt string, response string, instruction string, input string, output string, conversations array<struct<from:string,value:string>>, extra string"
    rows = [
        (1, "p", "r", None, None, None, None, "x"), (2, None, None, "do", None, "done", None, None),
        (3, None, None, "do", "this", "done", None, None), (4, None, None, None, None, None, [("human", "hi"), ("gpt", "ho")], None),
        (5, "p", None, None, None, None, None, None), (6, None, None, None, None, None, None, None),
    ]
    out = {r.id: (r.layout, [tuple(t) for t in r.turns]) for r in chat_format.canonical_turns(spark.createDataFrame(rows, kind), "id").collect()}
    assert out == {
        1: ("prompt", [("user", "p"), ("assistant", "r")]), 2: ("instruction", [("user", "do"), ("assistant", "done")]),
        3: ("instruction with input", [("user", "do\n\nthis"), ("assistant", "done")]),
        4: ("conversations", [("user", "hi"), ("assistant", "ho")]), 5: (None, []), 6: (None, []),
    }


def test_ports_and_addresses_in_domains(spark):
    hosts = {"a.b.com:8080": ("b.com", "com"), "10.0.0.1": ("10.0.0.1",) * 2, "10.0.0.1:81": ("10.0.0.1",) * 2,
             "x.y.co.uk": ("y.co.uk", "co.uk"), "localhost": ("localhost",) * 2, "[::1]": ("[::1]",) * 2}
    rows = spark.createDataFrame([(h,) for h in hosts], "host string")
    domain = url_filters.registered_domain(F.col("host"))
    assert {r[0]: (r[1], r[2]) for r in rows.select("host", domain, url_filters.suffix_of(domain)).collect()} == hosts


def test_chosen_shards_have_the_highest_draw(spark):
    weights = [1.0, 2.5, 0.5, 1.0]
    keys = spark.range(500).withColumn("shard", sharding.shard_of(F.col("id"), weights))
    hashes = keys.select("id", "shard", F.array(*(F.xxhash64("id", F.lit(i)) for i in range(4))).alias("h")).collect()
    for r in hashes:
        draws = [-w / math.log(((h % 2**64 >> 11) + 0.5) / 2**53) for h, w in zip(r.h, weights)]
        assert r.shard == draws.index(max(draws))
