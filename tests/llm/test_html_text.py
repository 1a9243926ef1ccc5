"""Test HTML text extraction against hand-computed layouts. Pages are synthetic, and many are deliberately malformed."""

import html
import re
import time
from math import inf

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwatch.llm import jobs
from cohortwatch.llm.html_text import PaddingLimits, extract_text, render
from cohortwatch.runtime import literal_table
from tests.llm.corpora import records, read_shared_rows, with_conflicting_columns
from tests.support import get_data_dir

LAYOUT_CASES = {
    "<h1>Title</h1><p>one \n two<p>three<div>four</div><div>five": "Title\n\none two\n\nthree\n\nfour\nfive",
    "a<b>b</b> <i> c </i>d<br>e<br><br>f": "ab c d\ne\n\nf",
    "<p><b>open<br><p>next</p>": "open\n\nnext",
    "<b>one<p>two</b> three</p>four": "one\n\ntwo three\n\nfour",
    "x<pre>\n a  b\n\n  c</pre>y": "x\n\n a  b\n\n  c\n\ny",
    "&lt;p&gt; &amp;amp; &#233;&nbsp;&copy 1 < 2": "<p> &amp; é © 1 < 2",
    "<ul><li>a<ul><li>b<li>c</ul><li>d<br>e</ul>f": "- a\n  - b\n  - c\n- d\n  e\n\nf",
    "<ol start=9><li>a<li hidden>x<li>b<li value=20>c</ol>": "9. a\n10. b\n20. c",
    "<ol reversed><li>a<li>b</ol>": "2. a\n1. b",
    "<dl><dt>term<dd>sense<dt>next</dl><blockquote>said</blockquote>": "term\n  sense\nnext\n\n  said",
    "<table><tr><th>Name<th>N<tr><td>Al<td align=right>7<tr><td>Beatriz<td>120": (
        "Name     N\nAl         7\nBeatriz  120"
    ),
    "<table><td rowspan=2>a<td>bb<td>c<tr><td>d<td>e<tr><td colspan=2>wide one<td>f": (
        "a  bb     c\n   d      e\nwide one  f"
    ),
    "<table><tr><td>漢字<td>x<br>y<tr><td>a<td>z</table>": "漢字  x\n      y\na     z",
    "<table>stray<caption>Cap<tfoot><td>foot<tbody><td>body<thead><td>head</table>": "stray\n\nCap\nhead\nbody\nfoot",
    "<table><td><table><td>a<td>b</table><td>c</table>": "a  b  c",
    "<head><title>t</title><style>p{}</style><script>s='</p><p>x'</script><p>seen<!-- <p>no -->": "seen",
    "<p hidden>no<p>yes<span style='color:red; DISPLAY: none'>no</span><template><p>no</template>": "yes",
    "<div style=visibility:hidden>no <b style=visibility:visible>yes</b></div>": "yes",
    "<style>.ad,#x{display:none} @media print{p{display:none}}</style><p class='a ad'>no<p id=x>no<p>yes": "yes",
    "<details><summary>more</summary>no</details><details open><summary>s</summary>yes</details>": "more\ns\nyes",
    "<a title='a > b' href=x>link</a><svg><title>no</title><path/></svg><dialog>no</dialog><b": "link",
    "<ul><li><p>a<p>b</p><li><br><li><ol><li><table><td>c<td>d<tr><td>ee</table>": "- a\n\n  b\n- 1. c   d\n     ee",
}
# Pages whose only visible text is "yes".
CSS_CASES = [
    '<style>.tab{display:none}.tab.active{display:block}</style><div class="tab active">yes</div><div class=tab>no',
    "<style media=print>p{display:none}</style><p>yes",
    '<style>.hide{display:none}.show{display:block}</style><p class="show hide">yes',
    "<style>.nav{display:none} @media (min-width:600px){.nav{display:block}}</style><p class=nav>yes",
    "<style>@media screen and (max-width:40em){p{display:none}} @media not print{b{display:none}}</style><p>yes<b>no",
    "<template><style>p{display:none}</style></template><p>yes",
    "<style>nav .menu, .a.b, div>p{display:none}</style><nav><b><i class=menu>no</nav><div><p>no</div><p class=a>yes",
    "<style>p{display:none!important} #x{display:block}</style><p id=x style='display:block'>no</p>yes",
    "<style>.js p, :root>body>[x^='a b']{display:none}</style><html class=js><p>no</p>yes<i x='a bc'>no",
    "<style>p{display:none} p:nth-child(odd){display:block} b:last-child{display:none}</style><p><b>yes",
    "<style>p{display:none} @supports (display:grid){p{display:grid}} a::after,a:hover{display:none}</style><p><a>yes",
    "<style>b{content:'};'} .m\\:x, i:not(.on){display:none</style><b class=m:x>no</b><i class=on>yes</i><i>no",
    "<style>table>tbody>tr+tr{display:none}</style><table><tr><td>yes<tr><td>no",
    "<body style='visibility:hidden'>no<p style='visibility:visible'>yes",
]
TAGS = "p div b a li ul ol table tr td th caption tbody pre br h1 h2 dd dt select option button body".split()


@pytest.mark.parametrize("page", LAYOUT_CASES)
def test_layout(page):
    assert render(page) == LAYOUT_CASES[page]


@given(
    st.lists(st.sampled_from([*TAGS, *(f"/{tag}" for tag in TAGS)]), max_size=40),
    st.sampled_from([1, 1, 30]),
)
@settings(deadline=None, database=None, max_examples=400)
def test_malformed_html_does_not_drop_or_duplicate_text(tags, repeats):
    page = "".join(f"<{tag}>[{i}]" for i, tag in enumerate(tags * repeats))
    assert sorted(map(int, re.findall(r"\[(\d+)]", render(page)))) == list(
        range(len(tags) * repeats)
    )


@pytest.mark.parametrize("page", CSS_CASES)
def test_css_cascade_determines_visibility(page):
    assert render(page) == "yes"


COMPOUND_SELECTORS = st.tuples(
    st.sampled_from(["*", "div", "span"]),
    st.sets(st.sampled_from([".a", ".b", "#x"]), max_size=2),
)
SELECTOR_STEPS = st.lists(
    st.tuples(st.sampled_from(" >+~"), COMPOUND_SELECTORS), min_size=1, max_size=3
)


@given(
    st.lists(
        st.tuples(SELECTOR_STEPS, st.sampled_from(["none", "block"]), st.booleans()),
        max_size=6,
    ),
    st.lists(
        st.tuples(
            st.integers(0, 3),
            COMPOUND_SELECTORS.filter(lambda compound: compound[0] != "*"),
        ),
        max_size=14,
    ),
)
@settings(deadline=None, database=None, max_examples=400)
def test_css_cascade_matches_naive_selector_matching(rules, elements):
    def matches(node, steps):
        combinator, (tag, qualifiers) = steps[-1]
        candidates = (node["ancestors"] if combinator in " >" else node["elders"])[
            -1 if combinator in ">+" else 0 :
        ]
        prefix_matches = len(steps) == 1 or any(
            matches(candidate, steps[:-1]) for candidate in candidates
        )
        return (
            tag in ("*", node["tag"]) and qualifiers <= node["marks"] and prefix_matches
        )

    def cascade_priority(rule):
        text = "".join(
            "".join(qualifiers) + "t" * (tag != "*") for _, (tag, qualifiers) in rule[0]
        )
        return rule[2], *map(text.count, "#.t")

    def is_hidden(node):
        return [
            rule[1]
            for rule in sorted(rules, key=cascade_priority)
            if matches(node, rule[0])
        ][-1:] == ["none"]

    page, expected, stack = "", [], []
    for i, (n_end_tags, (tag, qualifiers)) in enumerate(
        [(0, ("html", set())), (0, ("body", set())), *elements]
    ):
        page += "".join(
            f"</{stack.pop()['tag']}>" for _ in range(min(n_end_tags, len(stack) - 2))
        )
        siblings = stack[-1]["children"] if stack else []
        stack.append(
            {
                "tag": tag,
                "marks": qualifiers,
                "ancestors": stack.copy(),
                "elders": siblings.copy(),
                "children": [],
            }
        )
        siblings.append(stack[-1])
        page += f"<{tag} class='{' '.join(qualifier[1] for qualifier in qualifiers)}' {'id=x' * ('#x' in qualifiers)}>"
        page += f" {i} " * (i > 0)
        expected += [str(i)] * (i > 0 and not any(map(is_hidden, stack)))
    for steps, display, important in rules:
        selector = "".join(
            combinator + tag + "".join(qualifiers)
            for combinator, (tag, qualifiers) in steps
        )[1:]
        page += (
            f"<style>{selector}{{display:{display}{' !important' * important}}}</style>"
        )
    assert render(page).split() == expected


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<ul><li>", "<table><td>", "<b><table><tbody><td>", "<blockquote>"],
)
def test_deeply_nested_pages(opening):
    assert render(f"{opening}x" * 5000).count("x") == 5000


def test_nesting_depth_does_not_affect_layout():
    pages = [page for page in LAYOUT_CASES if "head>" not in page]
    assert [render("<font>" * 5000 + page) for page in pages] == [
        LAYOUT_CASES[page] for page in pages
    ]


@pytest.mark.parametrize(
    "parts",
    [
        ["<table>", "<tr><td colspan=1000 rowspan=99999>x"],
        ["<b>", "<div>x", "</b>"],
        ["<i>", "x</p></a>"],
    ],
)
def test_adversarial_pages_render_in_subquadratic_time(parts):
    start_time = time.process_time()
    assert render("".join(part * 20_000 for part in parts)).count("x") == 20_000
    assert time.process_time() - start_time < 10


def test_padding_limits_can_be_disabled():
    table = f"<table><td>{'é' * 200}<td>a<tr><td>b<td>c"
    quotes = "<blockquote>" * 150 + "x"
    assert [render(page).splitlines()[-1].count(" ") for page in (table, quotes)] == [
        81,
        200,
    ]
    assert [
        render(page, PaddingLimits(inf, inf)).splitlines()[-1].count(" ")
        for page in (table, quotes)
    ] == [201, 300]


def test_deeply_nested_hidden_content_stays_hidden():
    assert render("<div>" * 300 + "yes<div hidden><b>no</b></div>") == "yes"


def test_job_preserves_all_body_words_in_order(spark):
    texts = {
        row["page_id"]: row["text"]
        for row in records(jobs.page_texts(spark, get_data_dir("sf0.01")), "page_id")
    }
    for page in read_shared_rows("pages"):
        body = html.unescape(
            re.sub("<[^>]*>", " ", page["html"].partition("<body>")[2])
        )
        assert re.sub("(?m)^- ", "", texts[page["page_id"]]).split() == body.split()


def test_handles_edge_case_long_and_duplicate_rows_and_empty_input(spark):
    schema = "page_id long, url string, html string, text int"
    rows = [
        (1, None, None, 0),
        (2, "u", "", 0),
        (3, "u", "<p>é" * 50_000, 0),
        *[(None, "u", "plain", 0)] * 2,
    ]
    actual = records(
        extract_text(with_conflicting_columns(literal_table(spark, rows, schema))),
        "page_id",
    )
    assert [row["text"] for row in actual] == [
        "",
        "",
        "\n\n".join("é" * 50_000),
        "plain",
        "plain",
    ]
    assert not records(extract_text(literal_table(spark, [], schema)), "page_id")
