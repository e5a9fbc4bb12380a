"""URL verdicts equal those of a plain version that tries every rule and follows every link."""

import random
import re

from conftest import rows_of

from landbook.llm import url_filter

RULES = [("org", "/", "allow"), ("b.org", "/x", "block"), ("b.org", "/x/ok", "allow"), ("com", "/", "block"), ("b.org", "/x", "allow"), ("a.com", "", "allow"), ("", "/", "block")]


def split(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")


def plain_verdicts(pages, links):
    """Verdict and rule of every (id, url), given the URLs that ``links`` join."""
    key = lambda url: re.sub(r"^.*?://[^/?]*", lambda m: m[0].lower(), url.split("#")[0])

    def rule_of(url):
        host, path = split(url)
        fits = [r for r in RULES if r[0] and ("." + host).endswith("." + r[0]) and path.startswith(r[1])]
        return max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2] == "allow"), default=None)

    group = {}
    for a, b in links:
        joined = group.get(key(a), {key(a)}) | group.get(key(b), {key(b)})
        group |= dict.fromkeys(joined, joined)
    for number, url in pages:
        rule, verdict = rule_of(url), "allow"
        if rule is None and url is not None:
            said = {r[2] for r in map(rule_of, group.get(key(url), ())) if r}
            verdict = "block" if said == {"block"} else "allow"
        yield number, *split(url), *((rule[0] + rule[1], rule[2]) if rule else (None, verdict))


def test_equals_plain_version(spark):
    rng = random.Random(2)
    url = lambda: f"{rng.choice(['http', 'HTTP', 'https'])}://{rng.choice(['', 'www.', 'm.'])}{rng.choice(['a', 'B', 'c'])}.{rng.choice(['org', 'com', 'net', 'net', 'net'])}{rng.choice(['', '/', '/x', '/x/ok', '/x/y?u=http://a.com/', '/X', '/z#top', '?q'])}"
    pages = [(i, url()) for i in range(300)] + [(400, None), (401, ""), (402, "a.com/x"), (403, "http://"), (404, "http:///x"), (405, "x://" + "s." * 500 + "com/")]
    pages += pages[:3]
    redirects = [(url(), url()) for _ in range(60)]
    linked, tag = dict(pages[:80]), '<LINK href="{}" rel=canonical><link rel="stylesheet" href="s">'
    declared = {i: url() for i in linked}
    table = spark.createDataFrame([(i, u, tag.format(declared[i]) if i in linked else None, i) for i, u in pages], "page_id long, url string, html string, rule int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    log = spark.createDataFrame([*redirects, (None, "http://a.com"), ("http://a.net", None)], "src string, dst string")
    found = rows_of(url_filter.judge_pages(table, rules, log))
    expected = list(plain_verdicts(pages, redirects + [(linked[i], declared[i]) for i in linked]))
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert {"allow", "block"} == {v for *_, rule, v in found if rule is None}
    assert {v for *_, v in rows_of(url_filter.judge_pages(table, rules.limit(0), log.limit(0)))} == {"allow"}
    assert url_filter.judge_pages(table.limit(0), rules).count() == 0


def test_links_are_resolved(spark):
    page, tag = "http://a.net/d/e?q=/1", "<link rel='canonical' href='{}'>"
    links = {"http://b.net/": "http://b.net/", "//b.net/x": "http://b.net/x", "/x?a=1&amp;b=2": "http://a.net/x?a=1&b=2", "x": "http://a.net/d/x"}
    pages = [(page, tag.format(link)) for link in links]
    pages += [("http://a.net", tag.format("x")), (page, '<meta http-equiv="refresh" content="0; URL=/r">'), (page, "<p>"), (None, tag.format("x"))]
    found = url_filter.declared_links(spark.createDataFrame(pages, "url string, html string"))
    assert [r["dst"] for r in found.collect()] == [*links.values(), "http://a.net/x", "http://a.net/r"]
