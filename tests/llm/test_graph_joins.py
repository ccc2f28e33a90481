"""URL rules, SimHash groups and connected components, against brute force."""

import random

import numpy as np
import xxhash

from obsflow.llm import simhash, url_rules
from obsflow.llm.components import connected_components
from tests.llm.docs import documents, prose


def components_of(nodes, links):
    """Smallest node reachable from every node."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (9, 8), (8, 9), (9, 8)]
    links += [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(140)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert found == components_of(nodes, [x for x in links if x[0] != x[1]])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_pairs_lose_no_pair():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    values = [int(b) for b in base]
    for b in base[:10]:
        for _ in range(60):
            v = int(b)
            for bit in rng.integers(0, 64, rng.integers(0, 6)):
                v ^= 1 << int(bit)
            values.append(v)
    values = np.unique(np.array(values, dtype=np.uint64))
    found = set()
    for turn in range(5):
        at = 64 * turn // 5
        turned = np.array([((int(v) << at) | (int(v) >> (64 - at))) & (2**64 - 1) for v in values], dtype=np.uint64)
        order = np.argsort(turned)
        for i, j in simhash.near_pairs(turned[order], 12, 4):
            found |= {tuple(sorted(p)) for p in zip(order[i].tolist(), order[j].tolist(), strict=True)}
    near = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if int(values[i] ^ values[j]).bit_count() <= 4}
    assert found == near


def plain_fingerprint(text):
    line = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        line = line.replace(c, " ")
    words = [w for w in line.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(8)
    texts = [prose(rng, rng.choice([1, 3, 4, 60, 300])) for _ in range(60)]
    for t in texts[:12]:
        words = t.split()
        texts += [t.upper(), t.replace(" ", " \n "), " ".join(words[:-1] + ["changed"]), " ".join([*words, "É x"])]
    rows = list(enumerate([*texts, None, "", " \t", "long " * 70000]))
    rows += [rows[0], rows[0], (None, texts[3]), (None, "alone here with no number at all")]
    docs = documents(spark, rows)
    found = simhash.simhash_groups(docs).collect()
    assert len(found) == len(rows)
    prints = {(i, t): plain_fingerprint(t) for i, t in rows}
    values = sorted(set(prints.values()))
    part = components_of(values, [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4])
    smallest = {}
    for (i, t), f in prints.items():
        if i is not None:
            smallest[part[f]] = min(i, smallest.get(part[f], i))
    expected = sorted(((i is None, i or 0, prints[i, t], smallest.get(part[prints[i, t]])) for i, t in rows), key=str)
    assert sorted(((r.doc_id is None, r.doc_id or 0, r.fingerprint % 2**64, r.component_id) for r in found), key=str) == expected
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(part.values()))


def test_crowded_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 8)
    rng = random.Random(2)
    values = {rng.getrandbits(63) for _ in range(50)}
    for v in list(values)[:3]:
        values |= {v ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(70)}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.near_fingerprints(prints)).collect()}
    links = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4]
    expected = components_of(values, links)
    assert {n: found.get(n, n) for n in values} == expected


URLS = [None, "", "no scheme", "http://", "HTTP://Example.NET/en/a?b#c", "https://a.example.net/en", "http://net/", "http://net",
        "http://xnet/", "https://w.example.com/de/1", "https://example.com.evil.org/fr/x", "http://é.org/fr/://x/", "ftp://a.b.example.net/en/?x",
        "http://example.net:80/en/", "http://.net/", "http://a.net\n/x"]


def plain_verdict(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = rest[:min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))]
        path = rest[len(host):]
        path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_rules_match_plain_search(spark):
    rng = random.Random(5)
    labels = ["a", "b", "com", "net", "example", "a-b"]
    hosts = lambda: ".".join(rng.choices(labels, k=rng.randint(1, 4)))
    rules = {(hosts(), rng.choice(["/", "/en/", "/en/x", "/de/"])): rng.choice(["allow", "block"]) for _ in range(60)}
    rules = [(*k, v) for k, v in rules.items()] + url_rules.CRAWL_RULES
    rules = list({r[:2]: r for r in rules}.values())
    urls = URLS + [f"http://{hosts()}{rng.choice(['', '/', '/en/', '/en/xyz', '/de/q'])}" for _ in range(900)] + ["http://a.com/en/"] * 300
    pages = spark.createDataFrame([(i if i % 50 else None, u, "x", "x", 1) for i, u in enumerate(urls)],
                                  "page_id long, url string, host string, key string, stretch int")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = sorted(((r.page_id or 0, r.host, r.path, r.rule or "", r.verdict) for r in url_rules.judge_urls(pages, table).collect()))

    def row(i, u):
        host, path, rule, verdict = plain_verdict(u, rules)
        return (i if i % 50 else 0, host, path, rule or "", verdict)

    assert found == sorted(row(i, u) for i, u in enumerate(urls))
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0
