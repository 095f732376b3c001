"""Test article extraction and boilerplate removal across HTML layouts. All pages are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmart.llm.html_text import extract_main_text, extract_main_blocks
from tests.builders import frame
from tests.llm.corpus import prose, with_clashing_columns

TITLE, FIRST, SHORT, LAST = BLOCKS = ["A title", prose(1, 80), "Short.", prose(2, 60)]
OTHER_TEXT = prose(3, 25)
BODY = f"<p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
ARTICLE = f"<h1>{TITLE}</h1>{BODY}"
MENU = "<ul>" + "<li><a href='/x'>Some section</a>" * 5 + "</ul>"
USER_COMMENT = (
    f"<div><div><a href='/u'>someone</a> wrote</div><p>{OTHER_TEXT}</p></div>"
)

LAYOUTS = {
    "semantic": f"""<head><title>{OTHER_TEXT}</title><style>p{{}}</style><script>s="</p><p>{OTHER_TEXT}"</script></head>
        <header><h1>Site</h1></header><nav>{MENU}</nav><!-- <p>{OTHER_TEXT} --><p>{OTHER_TEXT}</p><article>{ARTICLE}</article>
        <aside>{OTHER_TEXT}</aside><footer>{OTHER_TEXT}</footer>""",
    "named": f"""<body class='has-sidebar'><div id='cookieNotice'>{OTHER_TEXT}</div><div class='post'>{ARTICLE}</div>
        <div class='side-bar sidebar'>{OTHER_TEXT}</div><div id='comments'><p>{prose(4, 900)}</div>""",
    "unnamed": f"""<div>{MENU}</div><div>{OTHER_TEXT}</div><div>{ARTICLE}</div><div><h3>More</h3><p>{OTHER_TEXT}</p>{MENU}</div>
        <div><h3>Readers</h3>{USER_COMMENT * 8}</div><div>{OTHER_TEXT}</div>""",
    "unnamed in wrappers": f"""<div><p>{OTHER_TEXT}</p><div>{MENU}</div><main><div>{ARTICLE}</div><div>{USER_COMMENT * 8}</div>
        </main><p>{OTHER_TEXT}</p></div>""",
    "unnamed beside a notice": f"<div><p>{OTHER_TEXT}</p><div>{ARTICLE}</div><div><h3>More</h3><p>{OTHER_TEXT}</div></div>",
    "long remarks": f"<div class='x1'>{ARTICLE}</div><div class='x2'>{f'<p>{OTHER_TEXT}' * 12}</div>",
    "same boxes": f"<div class='box'>{ARTICLE}</div><div class='box'><h3>More</h3><p>{OTHER_TEXT}</div>",
    "link bar": f"<div><h1>{TITLE}</h1><p>{' | '.join(['<a href=/>Mail</a>'] * 3)}</p>{BODY}</div>",
    "notice above": f"<div>{OTHER_TEXT}</div>{ARTICLE}",
    "lead apart": f"<div class='post-header'><h1>{TITLE}</h1><p>{FIRST}</div><div><p>{SHORT}<p>{LAST}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{OTHER_TEXT}<tr><td>{OTHER_TEXT}</table>",
    "flat": f"{MENU}{ARTICLE}{MENU}<p>{OTHER_TEXT}",
    "interrupted": f"""<article><header><h1><a href='/'>{TITLE}</a></h1></header><p>{FIRST}<div class='ad'>{OTHER_TEXT}</div>
        <form><p>{OTHER_TEXT}<input></form><p hidden>{OTHER_TEXT}<p>{SHORT}<aside>{OTHER_TEXT}</aside>{MENU}<p>{LAST}
        <article>{OTHER_TEXT}</article></article>""",
    "split": f"""<div class='text'><h1>{TITLE}</h1><p>{FIRST}</div><div>{MENU}<p>{OTHER_TEXT}</div>
        <div class='text'><p>{SHORT}<p>{LAST}</div>""",
    "headline apart": f"<div><h1>{TITLE}</h1><div>by someone</div></div><div>{BODY}</div><div>{OTHER_TEXT}</div>",
    "wrapped in a form": f"<form><nav>{MENU}</nav><div>{ARTICLE}</div><footer>{OTHER_TEXT}</footer></form>",
    "line breaks": f"<div>{OTHER_TEXT}</div><div>{TITLE}<br>{FIRST}<br><br>{SHORT}<BR/>{LAST}</div><div>{OTHER_TEXT}</div>",
    "teasers": f"<article>{ARTICLE}</article>"
    + f"<article><h2><a href='/'>Next</a></h2><p>{OTHER_TEXT}</article>" * 3,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_blocks(layout):
    assert extract_main_blocks(LAYOUTS[layout]) == BLOCKS


def test_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    html = """<P title="a > b">un<b>bro</b>ken &amp;lt; &#x41;&nbsp;&eacute;\n 1 < 2 <a href=x>a link</a> ends it<p>"""
    assert extract_main_blocks(html) == ["unbroken &lt; A é 1 < 2 a link ends it"]


def test_code_comments_are_not_treated_as_user_comments():
    assert extract_main_blocks(
        "<pre>x = 1 <span class='comment'># one</span></pre>"
    ) == ["x = 1 # one"]


def test_prefers_single_word_article_element_over_longer_surrounding_text():
    assert extract_main_blocks(
        f"<div>{OTHER_TEXT}</div><article><h1>Word</h1></article><div>{OTHER_TEXT}</div>"
    ) == ["Word"]


@pytest.mark.parametrize(
    "page", ["{teaser}<div>{story}</div>", "<div class='text'>{story}</div>{teaser}"]
)
def test_prefers_main_content_in_div_over_teaser_in_article_element(page):
    teaser = f"<article><h1>Read next</h1><p>{OTHER_TEXT}</p></article>"
    assert extract_main_blocks(page.format(teaser=teaser, story=ARTICLE)) == BLOCKS
    assert extract_main_blocks(page.format(teaser=teaser, story=BODY)) == BLOCKS[1:]


@pytest.mark.parametrize(
    "broken",
    ["<", "<a ", "<!--", "<div>x", "</p>", "<b x='", "<script>", "&#9", "<li><b>x"],
)
def test_malformed_markup_is_parsed_in_linear_time(broken):
    start_time = time.process_time()
    extract_main_blocks(broken * 50_000)
    assert time.process_time() - start_time < 10


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <![ <p> </p> <li> <a <div </div> <article> <h1> href= ' \" x &# 9 ;".split()
        )
    )
)
def test_blocks_are_trimmed_and_non_empty_for_arbitrary_markup(fragments):
    assert all(
        block and block == block.strip()
        for block in extract_main_blocks("".join(fragments))
    )


def test_handles_edge_case_and_long_pages(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        "plain": "plain",
        "<p>x" * 20_000: "x\n" * 19_999 + "x",
    }
    pages_df = with_clashing_columns(
        frame(spark, {"html": "string"}, [(html,) for html in expected] * 2), "text"
    )
    assert sorted(row.text for row in extract_main_text(pages_df).collect()) == sorted(
        [*expected.values()] * 2
    )
    assert extract_main_text(pages_df.where("false")).collect() == []
