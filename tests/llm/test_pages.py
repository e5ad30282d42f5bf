"""Page texts and URL verdicts on small made-up pages."""

from railbird.llm.host_trust import Rule, judge_urls, personalised_rank, spread_trust
from railbird.llm.site_tree import extract_main_text

SCHEMA = "page_id long, url string, html string, text string, host string"
RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/")]


def _texts(spark, rows, **settings):
    return {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, SCHEMA), **settings).collect()}


def test_article_without_furniture(spark):
    html = """<html><head><title>T</title><style>p{}</style></head><body><header>Top</header><nav><ul><li>Home</ul></nav>
        <div class="cookie-notice">We use cookies</div><article><header><h1>Big &amp; small</h1></header><p><b>One
        two<br>three<p>f&ouml;ur<script>x("</p>")</script><aside>See also</aside><form>Mail <input></form>
        <div id="comments"><p>First!</div></article><div class="sidebar">Links</div><footer>&copy; me</footer></body></html>"""
    rows = [(1, "http://a.org/1", html, "x", "y"), (2, None, None, None, None), (3, "no scheme", "", "x", "y"),
            (4, "http://a.org/4", "plain  text <i>in</i>line", "x", "y"), (4, "http://a.org/4", "plain  text <i>in</i>line", "x", "y")]
    assert _texts(spark, rows) == {1: "Big & small One two three föur", 2: "", 3: "", 4: "plain text inline"}
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_odd_pages_stop_nothing_and_lose_nothing(spark):
    # Made-up broken and unusual markup.
    wrapped = "<body><form><div>Menu</div><article><h2 id='search'>How to search</h2><p>Text<form>Mail us</form></article></form></body>"
    deep = "<article>" + "<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>end</article>"
    rows = [(i, "http://a.org/", html, None, None) for i, html in enumerate([
        "<p>a<![foo bar]]>b", "<p>a<![if !IE]>b<![endif]>c", "<p>a<![CDATA[x]]>b", "a<![", "<p>a<!doctype <x>b", "a<", wrapped, deep])]
    found = _texts(spark, rows)
    assert [found[0], found[1], found[6], found[7]] == ["ab", "abc", "How to search Text", "deep end"]
    assert all(found[i].startswith("a") for i in range(6))


def test_repeated_branch_of_a_site_is_removed(spark):
    page = lambda i: f"<body><div class='x1'>Made with care by us</div><div class='x2'><p>Story {i}</p><p>of day {i}</p></div></body>"
    rows = [(i, f"https://Site.org/{i}?q", page(i), None, None) for i in range(30)]
    rows += [(100, "https://other.org/", page(100), None, None)]
    found = _texts(spark, rows)
    assert all(found[i] == f"Story {i} of day {i}" for i in range(30))
    assert found[100] == "Made with care by us Story 100 of day 100"  # one page shows no habit


def test_repeats_inside_articles_and_text_outside_them(spark):
    page = lambda i: (f"<body><div class='x2'>Body {i}</div><article class='card'><h2>Card {i}</h2><p>Text {i}</p><p>Made with care</p>"
                      "<div class='x1'>Read our other stories</div></article></body>")
    rows = [(i, f"https://site.org/{i}", page(i), None, None) for i in range(30)]
    again = "<body><article><h1>News</h1><p>Published many times</p></article></body>"
    rows += [(100 + i, f"https://copies.org/{i}", again, None, None) for i in range(30)]
    found = _texts(spark, rows)
    assert all(found[i] == f"Body {i} Card {i} Text {i}" for i in range(30))
    assert all(found[100 + i] == "News Published many times" for i in range(30))


def test_names_that_only_contain_a_word_for_furniture(spark):
    page = lambda i: (f"<body><div class='content has-sidebar'><h1 class='article-header'>Title {i}</h1><p>Story {i}</p></div>"
                      "<div class='footer-links'>Imprint</div></body>")
    wrapped = ("<div id='search'>Find<article><h1 class='header'>Title</h1><p>Story</p><div class='comments'><article>First!</article></div>"
               "</article></div><div class='sidebar'>Links</div>")
    rows = [(i, f"https://site.org/{i}", page(i), None, None) for i in range(30)] + [(100, "https://other.org/", wrapped, None, None)]
    found = _texts(spark, rows)
    assert all(found[i] == f"Title {i} Story {i}" for i in range(30))
    assert found[100] == "Title Story"


def test_rules_and_url_parts(spark):
    urls = ["http://A.example.NET/en/x?y", "http://a.example.net/de/", "http://example.com/de/1#z", "https://badexample.com/de/1",
            "http://x.org", None, "mailto:me", "http://h?a=/de/", "ftp://example.net"]
    rows = [(i, u, None, None, None) for i, u in enumerate(urls)]
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
             for r in judge_urls(spark.createDataFrame(rows, SCHEMA), RULES).collect()}
    assert found == {
        0: ("a.example.net", "/en/x", "example.net/en/", "allow"), 1: ("a.example.net", "/de/", "net/", "block"),
        2: ("example.com", "/de/1", "example.com/de/", "block"), 3: ("badexample.com", "/de/1", None, "allow"),
        4: ("x.org", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("h", "", None, "allow"),
        8: ("example.net", "", None, "block")}  # no rule fits an empty path, but the host's root is blocked
    assert judge_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0


def test_distrust_follows_links_backwards(spark):
    link = lambda *hosts: "".join(f'<a HREF="https://{h}/p">x</a>' for h in hosts)
    rows = [(1, "http://spam.net/", None, None, None), (2, "http://farm.org/", link("spam.net", "farm.org"), None, None),
            (3, "http://example.net/en/", link("good.org"), None, None), (4, "http://good.org/", link("spam.net"), None, None),
            (5, "http://alone.org/", "<a href='/near'>y</a>", None, None)]
    found = {r["host"]: r["verdict"] for r in judge_urls(spark.createDataFrame(rows, SCHEMA), RULES).collect()}
    assert found == {"spam.net": "block", "farm.org": "block", "example.net": "allow", "good.org": "allow", "alone.org": "allow"}


def test_one_bad_link_among_many_good_ones(spark):
    link = lambda *hosts: "".join(f"<a href='https://{h}/p'>x</a>" for h in hosts)
    good = [f"good{i}.org" for i in range(20)]
    rows = [(1, "http://spam.net/", None, None, None), (2, "http://clean.org/", link("spam.net", *good), None, None),
            (3, "http://reader.org/", link("clean.org"), None, None), (4, "http://farm.org/", link("spam.net", "spam2.net"), None, None),
            (5, "http://spam2.net/", link(*good), None, None)]
    rows += [(10 + i, f"http://farm{i}.org/", link("spam.net"), None, None) for i in range(20)]
    found = {r["host"]: r["verdict"] for r in judge_urls(spark.createDataFrame(rows, SCHEMA), RULES).collect()}
    assert found == {"spam.net": "block", "spam2.net": "block", "clean.org": "allow", "reader.org": "allow", "farm.org": "block",
                     **{f"farm{i}.org": "block" for i in range(20)}}


def _power_iteration(seeds, edges, rounds=6):
    hosts = {h for edge in edges for h in edge} | set(seeds)
    rank = {h: seeds.get(h, 0.0) for h in hosts}
    outs = [s for s, _ in edges]
    for _ in range(rounds):
        rank = {h: 0.15 * seeds.get(h, 0.0) + 0.85 * sum(rank[s] / outs.count(s) for s, t in edges if t == h) for h in hosts}
    return rank


def test_ranks_equal_power_iteration(spark):
    edges = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c"), ("d", "e")]
    for links, seeds in ((edges, {"a": 1.0}), ([(t, s) for s, t in edges], {"c": 1.0, "f": 0.5})):
        found = personalised_rank(spark.createDataFrame(list(seeds.items()), "host string, seed double"),
                                  spark.createDataFrame(links, "source string, target string"), iterations=6, tolerance=0)
        rank, whole = _power_iteration(seeds, links), _power_iteration(dict.fromkeys("abcdef", 1.0), links)
        rows = {r["host"]: r for r in found.collect()}
        assert rows.keys() == rank.keys()
        for host, row in rows.items():
            own = seeds.get(host, 0.0)
            assert abs(row["rank"] - rank[host]) < 1e-9
            inflow = whole[host] - 0.15
            share = (rank[host] - 0.15 * own) / inflow if inflow > 1e-9 else 0.0
            assert abs(row["share"] - max(own, share)) < 1e-9


def test_shares_of_a_popular_seed(spark):
    """Many links to a trusted host leave the trust it gives whole; the links of a distrusted host count for nothing."""
    edges = [(f"fan{i}", "good") for i in range(20)] + [("good", "friend"), ("bad", "friend"), ("farm", "bad"), ("bad", "good")]
    seeds = spark.createDataFrame([("good", 1.0, 0.0), ("bad", 0.0, 1.0)], "host string, trust double, distrust double")
    found = {r["host"]: (r["trust"], r["distrust"]) for r in
             spread_trust(seeds, spark.createDataFrame(edges, "source string, target string")).collect()}
    assert found == {"good": (1.0, 0.0), "bad": (0.0, 1.0), "friend": (1.0, 0.0), "farm": (0.0, 1.0),
                     **{f"fan{i}": (0.0, 0.0) for i in range(20)}}
