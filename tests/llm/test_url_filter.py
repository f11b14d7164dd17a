"""Address rules against a plain reading, and the models on addresses they have to tell apart."""

import math
import random
import re
from collections import Counter

import pytest
import xxhash

from carepulse.llm.url_filter import RULES, judge_urls, model_scores


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_rules(spark):
    urls = [None, "", "no scheme", "http://", "http://NET/", "http://net", "http://xnet/", "http://a.b.net/en/", "HTTP://Example.NET/en/1?x=/fr/",
            "http://example.net/EN/", "http://example.net/en", "//x.org/fr/", "a://b://c/d", "http://x.example.com/de/#/", "http://x.org/fr/\n/2",
            "http://x.org?/fr/", "http://x.org#/fr/", "http://É.org/fr/" + "a" * 5000, "http://example.com/de/", "http://example.com/de/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(rows) == len(urls)
    for i, u in enumerate(urls):
        r = rows[i]
        assert (r.host, r.path, r.rule) == plain(u), u
        assert r.verdict == (RULES[r.rule] if r.rule else "allow")


def test_models_block_what_looks_rejected(spark):
    rng = random.Random(1)
    good, bad = ["garden", "museum", "school", "library"], ["casino", "pills"]
    host = lambda words, joint: f"http://{rng.choice(words)}{joint}{rng.choice(['one', 'two', 'six'])}.example.com/{rng.randint(1, 99)}"
    urls = [host(good, "-") for _ in range(600)] + [host(bad, "-") for _ in range(150)] + [host(bad, "s") for _ in range(20)]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    blocked = {r.page_id for r in rows if r.verdict == "block"}
    assert len(blocked & set(range(600))) <= 6
    assert len(blocked & set(range(600, 750))) >= 140


def plain_scores(addresses):
    """The mean log ratio of every address under models counted character by character."""
    part = lambda host: (xxhash.xxh64(host.encode(), seed=42).intdigest() + 2**63) % 2**64 - 2**63
    grams = lambda address: [("\x02" * 4 + address)[i:i + 5] for i in range(len(address))]

    def chances(texts):
        seen = Counter(g[5 - k:] for t in texts for g in grams(t) for k in range(1, 6))
        before = Counter(g[5 - k:4] for t in texts for g in grams(t) for k in range(1, 6))

        def chance(gram):
            return (seen[gram] + 2 * (chance(gram[1:]) if len(gram) > 1 else 1 / 128)) / (before[gram[:-1]] + 2)
        return chance

    rejected = chances([a for a, _, bad in addresses if bad])
    accepted = [chances([a for a, h, bad in addresses if not bad and part(h) % 5 != p]) for p in range(5)]
    return {a: sum(math.log(rejected(g) / accepted[part(h) % 5](g)) for g in grams(a)) / len(a) for a, h, _ in addresses}


def test_scores_equal_a_plain_model(spark):
    rng = random.Random(4)
    hosts = ["".join(rng.choices("abé.-", k=rng.randint(1, 9))) for _ in range(40)]
    addresses = sorted({(h + "/" + "".join(rng.choices("ab/", k=rng.randint(0, 6))), h, i % 4 == 0) for i, h in enumerate(sorted(set(hosts))) for _ in range(4)})
    got = {r.address: r.score for r in model_scores(spark.createDataFrame(addresses * 2, "address string, host string, rejected boolean")).collect()}
    assert got == pytest.approx(plain_scores(addresses), abs=1e-9)


def test_unlisted_hosts_are_found_by_their_likeness(spark):
    rng = random.Random(2)
    good = [f"http://{a}{b}.example.{rng.choice(['com/', 'org/fr/'])}{rng.randint(1, 99)}" for a in ("garden", "museum", "school", "library", "harbour") for b in range(60)]
    listed = [f"http://{a}-{b}.example.com/{n}" for a in ("casino", "poker", "pills") for b in ("win", "club", "money") for n in range(9)]
    unlisted = [f"http://{host}.example.com/{n}" for host in ("casinos-win", "kasino-club", "pokers-money") for n in range(9)]
    urls = good + listed + unlisted
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    blocked = {urls[r.page_id] for r in rows if r.verdict == "block"}
    assert len(blocked & set(good)) <= 6
    assert len(blocked & set(unlisted)) >= 0.9 * len(unlisted)


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
