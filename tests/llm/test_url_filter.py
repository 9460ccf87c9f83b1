import math
import random
import re
from collections import Counter, defaultdict

from incident_streams.llm.url_filter import (
    DIFFERENT, PRIOR_WEIGHT, RULES, VARIABLE_FROM, Rule, judge_urls, page_verdicts,
)


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)],
                                 "page_id long, url string, host string, verdict string")


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[cut:]
    path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut]), path


def rule(url):
    host, path = parts(url)
    fit = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fit, key=lambda r: len(r.host + r.path), default=None)
    return (best.host + best.path, best.verdict) if best else (None, None)


URLS = [None, "", "no scheme", "http://", "http://Example.ORG", "http://Example.ORG/", "https://a.example.org/es/1?x=/de/",
        "http://example.org/en/12", "http://notexample.org/es/", "x://a.com/fr/#/de/", "http://ÄB.com/de/\nz", "http://com/de/1",
        "a://b://c/d", "http://user@h.net:80/en/1.html", "http://a.net?q", "http://a.com/en/1", "http://a.com/en/1"]


def test_hosts_paths_and_rules(spark):
    for r in judge_urls(pages(spark, URLS)).collect():
        url = URLS[r.page_id]
        assert (r.host, r.path) == parts(url)
        name, verdict = rule(url)
        assert r.rule == name and r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")


def test_learned_verdicts_follow_the_labelled_templates(spark):
    urls = [f"http://s{i % 9}.com/{'fr' if i % 2 else 'de'}/{i}" for i in range(400)]
    urls += ["http://new.net/de/7", "http://new.net/fr/7"]
    got = {urls[r.page_id]: r.verdict for r in judge_urls(pages(spark, urls)).collect()}
    assert got["http://new.net/de/7"] == "block" and got["http://new.net/fr/7"] == "allow"


def test_empty_table_and_shared_tables(spark, sf001):
    assert judge_urls(pages(spark, [])).count() == 0
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    got = page_verdicts(spark, sf001).collect()
    assert len(got) == len(urls)
    assert all((r.host, r.path) == parts(urls[r.page_id]) and r.rule == rule(urls[r.page_id])[0] for r in got)


def smoothed(blocked, seen, above):
    return (blocked + PRIOR_WEIGHT * above) / (seen + PRIOR_WEIGHT)


def differs(blocked, seen, share):
    return seen > 0 and abs(blocked / seen - share) > DIFFERENT * math.sqrt(share * (1 - share) / seen)


def template_tree(urls):
    """Template and share per URL, by walking dictionaries of branches."""
    paths = {u: tuple("*" if re.search("[0-9]", s) else s for s in parts(u)[1].split("/") if s) for u in urls}
    verdicts = {u: rule(u)[1] for u in urls}
    while True:
        children = defaultdict(Counter)
        for u in urls:
            for i, s in enumerate(paths[u]):
                children[parts(u)[0], paths[u][:i]][s] += 1
        varying = {k for k, c in children.items() if len(c) >= VARIABLE_FROM and 2 * sum(n == 1 for n in c.values()) >= len(c)}
        if not varying:
            break
        paths = {u: tuple("*" if (parts(u)[0], p[:i]) in varying else s for i, s in enumerate(p)) for u, p in paths.items()}
    own, everywhere = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for u in urls:
        for i in range(len(paths[u]) + 1):
            for count in (own[parts(u)[0], paths[u][:i]], everywhere[paths[u][:i]]):
                count[0] += verdicts[u] == "block"
                count[1] += verdicts[u] is not None
    alike, merged = {}, defaultdict(lambda: [0, 0])
    for (host, path), (b, s) in own.items():
        above = own[host, path[:-1]] if path else (0, 0)
        share = above[0] / above[1] if above[1] else 0.5
        kind = math.floor(10 * smoothed(b, s, share)) if differs(b, s, share) else -1
        alike[host, path] = (host, path[:-1], kind) if path else (host, None, kind)
        merged[alike[host, path]][0] += b
        merged[alike[host, path]][1] += s
    result = {}
    for u in urls:
        shared = estimate = smoothed(*everywhere[()], 0.5)
        apart = False
        for i in range(len(paths[u]) + 1):
            b, s = merged[alike[parts(u)[0], paths[u][:i]]]
            shared = smoothed(*everywhere[paths[u][:i]], shared)
            if not (apart and not differs(b, s, estimate)):
                apart = differs(b, s, shared)
                estimate = smoothed(b, s, shared) if apart else shared
        result[u] = "/".join(paths[u]), estimate
    return result


def test_template_tree_equals_a_walk_over_dictionaries(spark):
    pick = random.Random(5)
    urls = {f"http://{pick.choice('abc')}.{pick.choice(['com', 'net', 'example.org'])}/" + "/".join(
        pick.choice(["de", "fr", "es", "en", "x", "7"]) for _ in range(pick.randint(0, 6))) for _ in range(900)}
    names = ["".join(pick.choices("abcdefgh", k=7)) for _ in range(60)]
    urls |= {f"http://a.com/fr/{n}/{pick.choice(names)}/{pick.choice(['photos', 'about'])}" for n in names}
    urls = sorted(urls)
    expected = template_tree(urls)
    assert any(t == "fr/*/*/photos" for t, _ in expected.values())
    for r in judge_urls(pages(spark, urls)).collect():
        template, share = expected[urls[r.page_id]]
        assert r.template == template and math.isclose(r.blocked_share, share)
        assert r.verdict == (rule(urls[r.page_id])[1] or ("block" if share > 0.5 else "allow"))


RULES_BELOW = (Rule("block", "bad.net", "/a/b/c/d/spam/"), Rule("allow", "bad.net", "/a/b/c/d/news/"))


def test_paths_that_differ_in_their_fifth_segment_and_long_urls(spark):
    long = "x" * 40_000
    urls = [f"http://{host}/a/b/c/d/{kind}/{i}" for host in ("bad.net", "new.org") for kind in ("spam", "news") for i in range(40)]
    urls += [f"http://new.org/{long}", f"http://new.org/{'y/' * 3000}", f"http://new.org/{long}z/1"]
    got = {urls[r.page_id]: r for r in judge_urls(pages(spark, urls), RULES_BELOW).collect()}
    assert got["http://new.org/a/b/c/d/spam/3"].verdict == "block"
    assert got["http://new.org/a/b/c/d/news/3"].verdict == "allow"
    assert got[f"http://new.org/{long}"].template == long and got[f"http://new.org/{long}z/1"].template == f"{long}z/*"


def test_unknown_branches_of_a_blocked_host_follow_the_host(spark):
    rules = (Rule("block", "spam.net", "/a/"), Rule("block", "spam.net", "/b/"), Rule("allow", "fine.net", "/"))
    urls = [f"http://{host}/{kind}/{i}" for host in ("spam.net", "fine.net") for kind in "abc" for i in range(30)]
    got = {urls[r.page_id]: r.verdict for r in judge_urls(pages(spark, [*urls]), rules).collect()}
    assert got["http://spam.net/c/1"] == "block" and got["http://fine.net/c/1"] == "allow"
