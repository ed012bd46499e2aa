"""Quality rules, benchmark decontamination and URL rules against brute-force versions."""

import fnmatch
import hashlib
import random
import re
from collections import Counter

import pytest

from folio.llm import decontamination, quality_rules, url_filter
from folio.llm.jobs import HOST_RULES
from tests.llm.rows import ODD, documents, words


def brute_quality(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = Counter(tuple(found[i:i + 3]) for i in range(len(found) - 2))
    repeated = {i + j for i in range(len(found) - 2) if grams[tuple(found[i:i + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def brute_share(text, n):
    """Share of characters in n-grams that occurred before."""
    found, seen, inside = text.split(), set(), set()
    for i in range(len(found) - n + 1):
        gram = tuple(found[i:i + n])
        if gram in seen:
            inside.update(range(i, i + n))
        seen.add(gram)
    return sum(len(found[i]) for i in inside) / sum(map(len, found))


def test_quality_counts(spark):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choices(words(rng, 12), k=60)) for _ in range(20)] + ["a b c\na b c\n\n \na b c"]
    rows = quality_rules.with_repetition(documents(spark, texts)).select("doc_id", "quality.*", "word").collect()
    assert len(rows) == len(texts) and all(r.word == "x" for r in rows)
    for r in rows:
        counts = brute_quality(texts[r.doc_id])
        assert tuple(r[1:6]) == counts, texts[r.doc_id]
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r.kept and r.base_failed)


def test_repetition_verdict():
    rng = random.Random(2)
    fresh, passage = " ".join(words(rng, 400)), " ".join(words(rng, 30))
    names = [x.split()[0] for x in quality_rules.FIELDS.split(",")]
    clean = dict(zip(names, quality_rules.measure(fresh)))
    assert not clean["repetitive"]
    text = f"{fresh} {passage} {passage} {passage} {passage}"
    bad = dict(zip(names, quality_rules.measure(text)))
    assert bad["repetitive"]
    assert bad["dup_ngram_share"] == pytest.approx(max(brute_share(text, n) for n in range(5, 11)))


def test_quality_of_no_documents(spark):
    assert quality_rules.with_repetition(documents(spark, []).limit(0)).select("quality.*").collect() == []


def brute_hits(text, items):
    cut = lambda x: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))
    found, hit, named = cut(text), set(), set()
    for item, body in items:
        body = cut(body)
        n = min(13, len(body))
        for i in range(len(body) - n + 1 if body else 0):
            for j in range(len(found) - n + 1):
                if found[j:j + n] == body[i:i + n]:
                    hit.update(range(j, j + n))
                    named.add(item)
    named = sorted(str(x) for x in named if x is not None)
    return len(found), len(hit), len(named), hashlib.sha256(",".join(named).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(found)


@pytest.mark.parametrize("block_chars", [10**9, 300])
def test_benchmark_hits(spark, block_chars):
    rng = random.Random(3)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate([40, 13, 12, 3, 1, 25, 60])]
    items += [(100, None), (101, " .. "), (None, " ".join(words(rng, 15))), (5, items[5][1]), (102, "no no no no " * 6)]
    texts = list(ODD)
    for _ in range(40):
        body = items[rng.randrange(9)][1] or ""
        cut = body.split()[rng.randrange(3):]
        texts.append(", ".join([*words(rng, rng.randrange(200)), *cut, *words(rng, 20)]).upper())
    texts.append("No, no! no " * 11)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.with_benchmark_hits(documents(spark, texts), benchmark, block_chars=block_chars)
    rows = rows.select("doc_id", "hits.*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated)
        assert got == brute_hits(texts[r.doc_id], items), texts[r.doc_id]
    assert sum(r.contaminated for r in rows) > 10


def test_no_benchmark(spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    rows = decontamination.with_benchmark_hits(documents(spark, ODD), empty).select("hits.*").collect()
    assert len(rows) == len(ODD) and not any(r.n_hit or r.contaminated for r in rows)


RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
URLS = ["http://a.example.com/en/1", "https://WWW.Example.com/en/?q", "http://com/", "http://x.com", "http://xcom/", None, "",
        "x.com/", "http://a.net/es/1#t", "http://a.net/es", "http://org/x.com/", "ftp://a://b.com/", "http://a.net?x=/es/",
        "http://free-bets.example.org/x", "http://free-bets.example.org", "http://free-bets.org?x=1", "http://é.com/ü", "http://a.com/" + "y" * 5000, "http://a.org/free-bets/"]


def test_site_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rules = [url_filter.site_rule(*r) for r in RULES] + url_filter.read_rules(["# made-up rule", "", "block word bets"])
    for r in url_filter.with_url_verdict(pages, rules).select("page_id", "url_verdict.*").collect():
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", URLS[r.page_id] or "")
        host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
        assert (r.host, r.path) == (host, path)
        fits = [(len(s), s, v) for v, s in RULES for h, _, p in [s.partition("/")]
                if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        want = max(fits)[1:] if fits else (None, "block" if "free-bets" in host else "allow")
        assert (r.rule, r.verdict) == want, URLS[r.page_id]


def test_wildcards_against_fnmatch():
    rng = random.Random(4)
    patterns = ["".join(rng.choices(["a", "b", "**", "?"], k=rng.randint(1, 8))) for _ in range(120)]
    rules = [url_filter.Rule(p, "block", p, -i) for i, p in enumerate(patterns)]
    automaton = url_filter.Automaton(rules)
    assert automaton.width > 5
    urls = ["".join(rng.choices("ab", k=rng.randrange(12))) for _ in range(500)]
    for url, best in zip(urls, automaton.first_fits([u.encode() for u in urls])):
        want = next((i for i, p in enumerate(patterns) if fnmatch.fnmatchcase(url, p)), -1)
        assert best == want, url


#: Hosts of towns and shops, and made-up ones of the kinds that the rules are meant for.
HOSTS = {"www.pornic.fr": "allow", "www.supercasino.fr": "allow", "www.groupe-casino.fr": "allow", "essex.ac.uk": "allow",
         "ads.groupe-casino.fr": "block", "bingo-slots-poker.xyz": "block", "win.casino": "block", "m.casino-win.example.com": "block"}


def test_general_rules_tell_hosts_apart():
    automaton = url_filter.Automaton(url_filter.read_rules(HOST_RULES.read_text().splitlines()))
    for path in ("", "/", "/casino/porn.html"):
        best = automaton.first_fits([f".{host}{path}".encode() for host in HOSTS])
        assert [automaton.rules[i].verdict if i >= 0 else "allow" for i in best] == list(HOSTS.values())


def test_many_rules_are_matched_in_small_blocks(monkeypatch):
    automaton = url_filter.Automaton([url_filter.site_rule("block", f"site{i}.org/") for i in range(300)])
    urls = [f".www.site{i}.org/x".encode() for i in range(400)]
    want = automaton.first_fits(urls)
    monkeypatch.setattr(url_filter, "STATE_WORDS", 1000)
    assert (automaton.first_fits(urls) == want).all() and (want >= 0).sum() == 300
