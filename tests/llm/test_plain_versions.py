"""Operators on single rows against plain Python versions, on random rows made up for the tests."""

import random
import re
from collections import Counter

from tokenizers import Tokenizer

from tallyrow.llm import bpe, quality_rules, token_lengths, url_filter


def _verdict(url, rules, terms):
    """Host, path, rule and verdict of an address, by looking at every rule and term in turn."""
    after = url.split("://", 1)[1] if url and "://" in url else ""
    host, rest = re.match(r"(?s)([^/?#]*)(.*)", after).groups()
    host, path = re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match(r"(?s)[^?#]*", rest)[0]
    fits = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith("/" + r.split("/", 1)[1])]
    if fits:
        rule = max(fits, key=len)
        return host, path, rule, rules[rule]
    words = set(re.findall(r"[^\W_]+", (url or "").lower()))
    return host, path, None, "block" if sum(w for t, w in terms.items() if t in words) >= 1 else "allow"


def test_addresses_equal_a_search_rule_by_rule(spark):
    rnd = random.Random(3)
    hosts = ["a.example.NET", "example.net", "notexample.net", "x.com", "Example.com", "q.org", "org", "casino.io", "free-bets.io", "my_ads.io", "é.io"]
    paths = ["", "/", "/en/", "/de/x", "/fr/bets/free", "?u=http://a.net/", "#casino", "/en", "/adsads", "/ads/ads", "/CASINO"]
    urls = [rnd.choice(["http://", "https://", "", "x://"]) + rnd.choice(hosts) + rnd.choice(paths) + rnd.choice(paths) for _ in range(600)] + [None, "", "://", "a://b://c"]
    got = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).collect()
    assert {r["page_id"]: tuple(r)[1:5] for r in got} == {i: _verdict(u, url_filter.SITE_RULES, url_filter.VOCABULARY) for i, u in enumerate(urls)}


def test_vocabulary_is_read_from_a_table(spark):
    terms = url_filter.vocabulary(spark.createDataFrame([("Foo", 0.4), ("foo", 0.7), ("bar", 0.3), (None, 1.0), ("", 1.0), ("x", None)], "term string, weight double"))
    assert terms == {"foo": 0.7, "bar": 0.3}
    pages = spark.createDataFrame([(1, "http://foo.io/bar"), (2, "http://foo.io/foo"), (3, "http://bars.io")], "page_id int, url string")
    assert [r["verdict"] for r in url_filter.judge(pages, terms=terms).orderBy("page_id").collect()] == ["block", "allow", "allow"]
    assert url_filter.judge(pages, terms={}).where("verdict = 'allow'").count() == 3


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i in range(len(words) - 2) for j in range(3) if triples[tuple(words[i : i + 3])] > 1}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measurements_equal_plain_counts(spark):
    rnd = random.Random(5)
    parts = ["a", "b", "a b", "#", "$x", "\n", "\n", " ", "\t", "é!", "\r\n", "\u00a0", "𝒳"]
    texts = [None, ""] + ["".join(rnd.choice(parts) + rnd.choice(["", " "]) for _ in range(rnd.randint(0, 150))) for _ in range(300)]
    ledger = quality_rules.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    rows = ledger.select("doc_id", *quality_rules.MEASURES[:5], quality_rules.passes("base").alias("fine")).collect()
    for r in rows:
        want = _measures(texts[r["doc_id"]])
        assert tuple(r)[1:6] == want
        assert r["fine"] == (want[0] >= 50 and 100 * want[4] <= 50 * want[0])


def test_token_totals_equal_plain_sums(spark):
    rnd = random.Random(6)
    texts = [None, ""] + [" ".join(rnd.choice(["the", "of", "zzqx", "1234"]) for _ in range(rnd.randint(0, 12))) for _ in range(200)]
    library = Tokenizer.from_file(bpe.vocabulary_path())
    sizes = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    table = token_lengths.context_limits(token_lengths.histogram(spark.createDataFrame([(t,) for t in texts], "text string"), bpe.vocabulary_path()))
    got = {r["n_tokens"]: (r["n_docs"], r["docs_over"], r["tokens_kept"], r["tokens_whole"]) for r in table.collect()}
    assert got == {n: (sizes.count(n), sum(s > n for s in sizes), sum(min(s, n) for s in sizes), sum(s for s in sizes if s <= n)) for n in set(sizes)}
