"""Test that HTML is rendered to plain text as a text-mode browser would display it."""

import re
from collections import defaultdict
from itertools import count, product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.html_layout import render, extract_visible_text
from halfstar.llm.queries import page_text
from tests.llm.texts import generate_random_text, collect_column_values

LAYOUT_CASES = {
    "<h1>Title</h1><p>one  <b> two\n</b> <i>th</i>ree<p>four": "Title\n\none two three\n\nfour",
    "<div>a</div><div><div>b</div></div>c<br>d<br><br>e": "a\nb\nc\nd\n\ne",
    "<p><b>open<br><p>next</p>tail</p>end": "open\n\nnext\n\ntail\n\nend",
    "<pre>\n a  b\n\n<b>c</b></pre>d": " a  b\n\nc\n\nd",
    "a &lt;b&gt; &amp;&#233;&nbsp;&nbsp;x < y <3": "a <b> &é  x < y <3",
    "<blockquote><p>a<p>b</blockquote><dl><dt>c<dd>d<dt>e</dl>": "  a\n\n  b\n\nc\n  d\ne",
    "<span style='display:block'>a</span><div style='display: inline'>b</div>c": "a\nbc",
    "<ul><li>a<br>b<ol start=9><li>c<li>d<li value=1><p>e</ol><li>f</ul>": (
        "* a\n  b\n  9. c\n  10. d\n\n  1. e\n\n* f"
    ),
    "<ol type=A start=26><li>a<li>b<li value=0>c<li type=i value=1994>d</ol>": (
        "Z. a\nAA. b\n0. c\nmcmxciv. d"
    ),
    "<ol reversed><li>a<li hidden>no<li>b<li>c</ol>": "3. a\n2. b\n1. c",
    "<table><tr><th>name<th>n<tr><td>a<td align=right>1<tr><td>漢字漢<td>100</table>": (
        "name    n\na         1\n漢字漢  100"
    ),
    "<table><td rowspan=2>a<td>b<br>c<td>d<tr><td colspan=2>wide one</table>": (
        "a  b  d\n   c\n   wide one"
    ),
    "<table><caption>cap<tbody><tr><td>a<td><table><td>b<td>c<tr><td>d</table></tr>stray</table>": (
        "cap\nstray\na  b  c\n   d"
    ),
    "<table><td colspan=999999>a<td>b<tr><td>c<td colspan=999998>d<td>e</table>": (
        "a     b\nc  d  e"
    ),
    "a<i style=display:table-cell>b<br>c</i> <i style=display:table-cell>d</i>e": "a\nb  d\nc\ne",
    "<p style=white-space:pre-line>a   b \n  c": "a b\nc",
    "To<input placeholder=name><input type=password value=no><input type=Submit value='Send'>": (
        "To name Send"
    ),
}
HIDDEN_CONTENT_CASES = [
    "<head><title>no</title><style>p{}</style></head>a<script>'</p><b>no'</script>b",
    "a<!-- <p>no --><?no?><!DOCTYPE no>b<!-- no",
    "a<span hidden>no<b>no</b></span><template><p>no</template><dialog>no</dialog>b",
    "a<span STYLE='color:red; DISPLAY: None !important'>no</span>b<script>no",
    "<span style='visibility:hidden'>no<i style='visibility:visible'>a</i></span>b",
    "a<img alt='no >' src=x><input type=hidden value=no><svg><title>no</title><path/></svg>b<i x='",
    "a<i style='visibility:hidden'><b style='visibility:inherit'>no</b></i>b",
    "<style>.ad, #top, U { display: none }</style>a<i class='x ad'>no</i><i id=top>no</i>b<u>no",
    "a<i class=ad>no</i>b<style>@import 'x'; /* {} */ i.ad{color:red;visibility:hidden}</style>",
    "<style>.tab.on{display:block} .tab{display:none}</style>a<i class='tab on'>b<i class=tab>no",
    "<style>i{display:none} u{display:none!important}</style>a<i style=display:inline>b"
    "<u style=display:inline>no",
]
# Stylesheets that are not guaranteed to hide the element <i class=x>.
AMBIGUOUS_STYLESHEETS = [
    "<style>nav .x, .x:hover, .x::before, .x.y, .X, b.x, body {display:none}</style>",
    "<style>@media print { .x {display:none} }</style>",
    "<style media=print>.x {display:none}</style>",
    "<style>.x {display:none} @media (min-width: 9em) { .x {display:block} }</style>",
    "<style>body > .x {display:inline} .x {display:none}</style>",
    "<template><style>.x {display:none}</style></template><!-- <style>.x {display:none} -->",
    "<style>}} .x {{ display:none</style>",
]


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_layout(html):
    assert render(html) == LAYOUT_CASES[html]


@pytest.mark.parametrize("html", HIDDEN_CONTENT_CASES)
def test_excludes_hidden_text(html):
    assert render(html) == "ab"


@pytest.mark.parametrize("sheet", AMBIGUOUS_STYLESHEETS)
def test_keeps_text_when_stylesheet_is_ambiguous(sheet):
    assert render(f"{sheet}<body>a<i class=x>b</i>") == "ab"


def test_implied_end_tag_closes_hidden_element():
    html = "<p hidden>no<p>a<ul><li hidden>no<li>b</ul><table><tr hidden><td>no<tr><td>c</table>"
    assert render(html) == "a\n\n* b\n\nc"


TAGS = "a b body br button caption dd div h1 h2 li ol option p pre select svg table tbody td tr ul"


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in TAGS.split() for slash in ("", "/")]
        )
    )
)
def test_malformed_html_never_drops_or_duplicates_words(tags):
    html = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><tr><td>", "<table>"]
)
def test_renders_deeply_nested_elements(opening):
    assert render(f"{opening}x " * 5000).count("x") == 5000


def test_unclosed_inline_tags_do_not_affect_layout():
    html = "<ol><li>a<li>b</ol><table><td>c<td>d<tr><td>eee<td>f</table><pre> g  h</pre><p>i</p>j"
    expected = "1. a\n2. b\n\nc    d\neee  f\n\n g  h\n\ni\n\nj"
    assert [render("<font>" * n + html) for n in (0, 10, 10_000)] == [expected] * 3


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(1, 3)] * 2, st.integers(0, 120)), max_size=5)
    )
)
def test_table_layout_matches_naive_grid_reference(rows):
    html, occupied, cells = "<table>", set(), []
    for y, row in enumerate(rows):
        html += "<tr>"
        for colspan, rowspan, length in row:
            html += f"<td colspan={colspan} rowspan={rowspan}>{'x' * length}"
            start = next(x for x in count() if (y, x) not in occupied)
            end = next(
                x for x in count(start) if (y, x) in occupied or x == start + colspan
            )
            occupied.update(product(range(y, y + rowspan), range(start, end)))
            cells += [(y, start, end, length)] * (length > 0)
    column_offsets = [0]
    for column in range(1, len(occupied) + 1):
        min_offsets = [
            column_offsets[start] + length + 2
            for _, start, end, length in cells
            if end == column
        ]
        column_offsets.append(max([column_offsets[-1], *min_offsets]))
    lines = defaultdict(str)
    for y, start, _, length in cells:
        lines[y] = lines[y].ljust(column_offsets[start]) + "x" * length
    assert render(html) == "\n".join(lines.values())


def test_wide_table_with_long_cell_stays_aligned():
    short_rows = f"<tr>{'<td>a' * 400}<td>end" * 50
    lines = render(f"<table><td>{'x' * 100}{'<td>bbb' * 399}<td>end{short_rows}").split(
        "\n"
    )
    assert {line.index("end") for line in lines} == {102 + 5 * 399}


@pytest.mark.parametrize("opening", ["<ul><li>x", "<table><td>y<td>x<br>"])
def test_deeply_nested_output_is_linear_in_input_size(opening):
    text = render(opening * 20_000)
    assert text.count("x") == 20_000 and len(text) <= 11 * 20_000 * len(opening)


@pytest.mark.parametrize("tag", ["div hidden", "span hidden", "template"])
def test_hidden_element_closes_despite_unclosed_children(tag):
    assert render(f"a<{tag}>{'<font>no' * 5000}</{tag.split()[0]}>b") == "ab"


def test_handles_very_long_character_references():
    assert (
        render(f"a&#{'0' * 5000}66;<i title='&#{'1' * 5000};'>&#{'1' * 5000};")
        == "aB\ufffd"
    )


@pytest.mark.parametrize("cells", [("<tr><td rowspan=99999>x", ""), ("<td>x", "x<br>")])
def test_table_output_is_linear_in_input_size(cells):
    small_html, large_html = (
        "<table>" + "".join(cell * n for cell in cells) for n in (2000, 8000)
    )
    assert render(large_html).count("x") == large_html.count("x")
    assert len(render(large_html)) < 4.5 * len(render(small_html))


def test_renders_edge_case_rows(documents, cluttered):
    long_text = generate_random_text(1, 300_000)
    pages_df = cluttered(
        documents([None, "", "<p>", "<p>a", "<p>a", f"<td>{long_text}<td>end"])
    )
    assert collect_column_values(pages_df, extract_visible_text("text")) == [
        "",
        "",
        "",
        "a",
        "a",
        f"{long_text}  end",
    ]
    assert collect_column_values(documents([]), extract_visible_text("text")) == []


def test_query_keeps_paragraphs_and_drops_scripts_and_styles(spark, corpus_dir):
    texts = {row.page_id: row.text for row in page_text(spark, corpus_dir).collect()}
    for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist():
        lines = texts[page["page_id"]].split("\n")
        paragraphs = re.findall(r"<p>([^<&]+)</p>", page["html"])
        assert all(" ".join(paragraph.split()) in lines for paragraph in paragraphs)
        code_blocks = re.findall(
            r"<(?:script|style)>(.+?)</(?:script|style)>", page["html"]
        )
        assert not any(block in line for block in code_blocks for line in lines)
