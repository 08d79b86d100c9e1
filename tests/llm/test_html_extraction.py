"""Tests for HTML main-text extraction. All pages in this file are synthetic."""

import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listenlake.llm import layouts, queries, wrappers
from listenlake.llm.html_extraction import (
    MAX_TERMS,
    extract_main_text,
    infer_wrappers,
    main_text,
)
from listenlake.llm.html_tokens import Text, tokenize
from listenlake.llm.matching import match_page
from tests.llm.corpora import (
    index_by_id,
    prose,
    read_parquet_rows,
    with_clashing_columns,
)

MARKUP = '<p> </p> <div> </div> <li> <h2> </h2> <br> <!-- --> <script> a b < "'.split()
HTML_PAGE_STRATEGY = st.lists(st.sampled_from(MARKUP), max_size=40).map("".join)


def expression(markup: str) -> wrappers.Term:
    return wrappers.page_expression(tokenize(markup))


def make_pages_df(spark, rows: list[tuple]):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def test_generalize_turns_mismatches_into_slots_optionals_and_repeats():
    first = expression(
        "<h1>Books</h1><p>Kim</p><ul><li>A</ul><dl><dt>t<dd>1<dt>t<dd>2</dl>"
    )
    second = expression(
        "<h1>Books</h1><div>New</div><p>Lee</p><ul><li>B<li>C</ul><dl><dt>t<dd>3"
    )
    wrapper = wrappers.from_bytes(wrappers.to_bytes(wrappers.generalize(first, second)))
    assert str(wrapper) == (
        "<html><h1>#literal</> (<div>#literal</>)? <p>#slot</> <ul>(<li>#slot</>)+</>"
        " <dl>(<dt>#literal</> <dd>#slot</>)+</></>"
    )


@settings(deadline=None)
@given(HTML_PAGE_STRATEGY, HTML_PAGE_STRATEGY, HTML_PAGE_STRATEGY)
def test_match_page_preserves_all_text_tokens(first, second, page):
    wrapper = wrappers.generalize(expression(first), expression(second))
    actual = [part.text for part in match_page(list(tokenize(page)), wrapper).texts()]
    assert actual == [token.text for token in tokenize(page) if isinstance(token, Text)]
    main_text(page, wrappers.to_bytes(wrapper))


@pytest.mark.parametrize(
    "markup, expected",
    [
        ("just text", "just text"),
        (
            "<p>a &amp;lt; b&#33;\n  <b>bo</b>ld<p>1 < 2<br>end",
            "a &lt; b! bold\n1 < 2\nend",
        ),
        (
            '<script>x = "</p>"</script><P title="a>b">seen<!-- <p>no --><style>p{}',
            "seen",
        ),
        ("<nav>Home</nav><div class='ad'>Buy</div><footer>End</footer>", ""),
        (
            "<form><div class='page has-sidebar'><h1>T</h1><p>Body</p></div></form>",
            "T\nBody",
        ),
        ("<div><h1>T</h1><section><p>a</section><section><h2>b</h2><p>c", "T\na\nb\nc"),
        (
            "<header><h1>Site</h1></header><main><article><header><h1>T</h1></header><p>Body"
            "<aside>Tip</aside><ul><li>x<li>y</ul><div class='adSlot'>Buy</div>"
            "<p><a href=/>Link</a><table><tr><td>1<td>2</table><form>Name</form></article>"
            "<section id=comments><article><p>A reply that is far longer than the article",
            "T\nBody\nx\ny\nLink\n1\n2",
        ),
        ("<div>" * 5000 + "deep" + "</div>" * 9000, "deep"),
    ],
    ids=range(8),
)
def test_main_text_without_wrapper(markup, expected):
    assert main_text(markup) == expected


@pytest.mark.parametrize(
    "tag, name", [("div", "sidebar"), ("div", "comments"), ("span", "ad")]
)
def test_detects_boilerplate_class_at_end_of_long_class_list(tag, name):
    boilerplate = f"<{tag} class='{'px-2 text-sm ' * 20}{name}'>Other</{tag}>"
    assert (
        main_text(f"<article><h1>T</h1><p>Body</p>{boilerplate}</article>") == "T\nBody"
    )


@pytest.mark.parametrize("outer, inner", [(70, 0), (5000, 0), (70, 200)])
@pytest.mark.parametrize("frame", ["", "<form>"])
def test_removes_boilerplate_at_any_nesting_depth(frame, outer, inner):
    nested = "<div>" * inner + "<p>Far longer than the article"
    boilerplate = f"<nav>{nested}</nav><section id=comments>{nested}</section><footer>{nested}</footer>"
    page = f"{'<div>' * outer}{frame}<div><h1>T</h1><p>Body</p>{boilerplate}<p>End"
    assert main_text(page) == "T\nBody\nEnd"


def test_aligns_deeply_nested_pages():
    pages = ["<div>" * 5000 + f"<nav>Menu {n}</nav><p>Body {n}" for n in range(3)]
    assert extract_host_texts(pages) == ["Body 0", "Body 1", "Body 2"]


def test_page_texts_query_returns_article_text(spark, small_folder):
    actual = index_by_id(queries.page_texts(spark, small_folder))
    for page in read_parquet_rows(small_folder, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert actual[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_wrapper_finds_article_without_semantic_markup(cramped_spark):
    rng = random.Random(1)
    notice, expected, rows = prose(rng, 300), {}, []
    for n in range(40):
        blocks = [prose(rng, 25) for _ in range(rng.randint(2, 5))]
        menu = "".join(
            f"<li><a href=/{k}>{prose(rng, 2)}</a>" for k in range(rng.randint(1, 6))
        )
        replies = "".join(
            f"<div class=r><p>{prose(rng, 20)}</div>" for _ in range(n % 9)
        )
        body = "".join(f"<p>{block}" for block in blocks[1:])
        page = (
            f"<div><ul>{menu}</ul></div>{f'<div><p>{notice}</div>' * (n % 4 > 0)}"
            f"<div id=x{n}><h1>{blocks[0]}</h1><div class=k>{body}<div>Print this</div></div></div>"
            f"<div class=q>{replies}</div>"
        )
        rows.append((n, f"https://Site.example:{n}/{n}", page))
        expected[n] = "\n".join(blocks)
    pages_df = make_pages_df(cramped_spark, rows)
    wrappers_df = infer_wrappers(pages_df)
    assert [
        (row.host, wrappers.from_bytes(row.wrapper).pages)
        for row in wrappers_df.collect()
    ] == [("site.example", 40)]
    assert (
        dict(extract_main_text(pages_df, wrappers_df).drop("url").collect()) == expected
    )
    assert main_text(rows[1][2]) == notice


def make_class_name(number: int) -> str:
    return "q" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def make_divs(class_ids: range) -> str:
    return "".join(
        f"<div class={make_class_name(class_id)}></div>" for class_id in class_ids
    )


def generate_varied_hosts() -> tuple[list[tuple], dict[int, str]]:
    """Return page rows and expected text by page ID. All hosts but the last exceed MAX_TERMS."""
    rng = random.Random(3)
    notices = [prose(rng, 200) for _ in range(30)]
    page_specs = [
        ("layouts", n, make_divs(range(n * 200, (n + 1) * 200))) for n in range(30)
    ] * 4
    page_specs += [
        ("own-names", 0, make_divs(range(n * 100, (n + 1) * 100))) for n in range(60)
    ]
    page_specs += [("large-pages", 0, make_divs(range(MAX_TERMS)))] * 4 + [
        ("plain", 0, "")
    ] * 4
    rows, expected = [], {}
    for n, (host, layout, filler_divs) in enumerate(page_specs):
        title, body = prose(rng, 5), prose(rng, 30)
        page = (
            f"<div class={make_class_name(layout)}><div class=n><p>{notices[layout]}</div>"
            f"<div class=k><h1>{title}</h1><p>{body}</div>{filler_divs}</div>"
        )
        rows.append((n, f"https://{host}.example/{n}", page))
        expected[n] = f"{title}\n{body}"
    return rows, expected


@pytest.mark.parametrize("partitions", [1, 5])
def test_infer_wrappers_uses_all_pages_when_host_exceeds_max_terms(
    spark, cramped_spark, partitions
):
    session = spark if partitions == 1 else cramped_spark
    rows, expected = generate_varied_hosts()
    rows.append(rows[0])
    wrappers_df = infer_wrappers(
        make_pages_df(session, rows).repartition(partitions, "page_id")
    )
    unseen_row = (-1, rows[7][1], rows[7][2].replace("class=k", "class='k fresh'"))
    actual = (
        extract_main_text(make_pages_df(session, [*rows, unseen_row]), wrappers_df)
        .drop("url")
        .collect()
    )
    assert sorted(actual) == sorted(
        [*expected.items(), (0, expected[0]), (-1, expected[7])]
    )
    terms = [
        (r.host, wrappers.from_bytes(r.wrapper))
        for r in wrappers_df.collect()
        if r.wrapper
    ]
    assert sorted((host, term.pages) for host, term in terms) == [
        ("large-pages.example", 4),
        *[("layouts.example", 4)] * 29,
        ("layouts.example", 5),
        ("own-names.example", 60),
        ("plain.example", 4),
    ]
    assert all(
        term.size() <= MAX_TERMS
        for host, term in terms
        if host != "large-pages.example"
    )


def test_pages_with_identical_signatures_do_not_grow_wrapper():
    pages = "<h1>a</h1><p>b", "<p>c<h1>d</h1><p>e", "<h1><p>b</h1><p>"
    base, similar, different = map(expression, pages)
    assert layouts.compute_signatures(base) == layouts.compute_signatures(similar)
    assert wrappers.generalize(base, similar).size() == base.size()
    matches = [
        a == b
        for a, b in zip(
            layouts.compute_signatures(base), layouts.compute_signatures(different)
        )
    ]
    assert matches[:2] == [True, True] and not any(matches[2:])


def test_long_repeated_group_collapses_to_single_repeat():
    group = "".join(f"<div class={make_class_name(n)}>a</div>" for n in range(300))
    rendered = str(expression(f"<h1>T</h1>{group * 3}<p>End"))
    assert (
        rendered.count("(") == 1
        and rendered.count("<div") == 300
        and ")+ <p>" in rendered
    )


@settings(deadline=None)
@given(st.lists(HTML_PAGE_STRATEGY, min_size=1), st.randoms())
def test_generalize_is_independent_of_page_order(pages, rng):
    def normalize(term: wrappers.Term) -> tuple:
        return term._replace(
            tied=None, parts={k: normalize(part) for k, part in term.parts.items()}
        )

    terms = list(map(expression, pages))
    expected = reduce(wrappers.generalize, terms)
    while len(terms) > 1:
        rng.shuffle(terms)
        terms.append(wrappers.generalize(terms.pop(), terms.pop()))
    assert normalize(terms[0]) == normalize(expected)


def extract_host_texts(pages: list[str]) -> list[str]:
    wrapper = wrappers.to_bytes(reduce(wrappers.generalize, map(expression, pages)))
    return [main_text(page, wrapper) for page in pages]


LAYOUTS = {
    "title in a header of its own": (
        "<div class=header><h1>Site</h1></div><div class=post><div class=post-header>{title}"
        "<p>By {name}</p></div><div class=post-body>{body}</div></div>"
    ),
    "title in a box of its own": "<div><div class=a>{title}</div><div class=b>{body}</div></div>",
    "boxes that announce themselves": (
        "<article>{title}{body}<div class=a><h4>Advertisement</h4><p>{name}</p></div>"
        "<section><h3>{n} Comments</h3><div class=b><p>{name}</p></div></section></article>"
    ),
    "comments beside plain paragraphs": (
        "<div>{title}{body}<div><h3>Comments</h3><div><p>{name}</div></div>"
        "<div id=disqus_thread><p>{name}</div></div>"
    ),
    "comments as inner articles": (
        "<article>{title}{body}<section><article><p>{name}</article></section></article>"
    ),
    "teasers as articles": (
        "<div class=a>{title}{body}</div>"
        "<div class=b><article><p>{name} and more</article><article><p>{name}</article></div>"
    ),
    "inline adverts": (
        "<article>{title}<span class=ad><span>Buy</span> {name}</span>{body}"
        "<ins class=adsbygoogle>{name}</article>"
    ),
    "a frame named after its sidebar": (
        "<div class=content-sidebar-wrap><div>{title}{body}</div><div class=sidebar><p>{name}</div>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    rng = random.Random(2)
    articles = [[prose(rng, 20) for _ in range(rng.randint(2, 5))] for _ in range(12)]
    pages = [
        LAYOUTS[layout].format(
            title=f"<h1>{title}</h1>",
            body="<p>" + "<p>".join(body),
            name=prose(rng, 2),
            n=n,
        )
        for n, (title, *body) in enumerate(articles)
    ]
    assert extract_host_texts(pages) == list(map("\n".join, articles))


def generate_host_pages(
    layout: str, rng: random.Random, num_pages: int = 8
) -> tuple[list[str], list[str]]:
    """Generate HTML pages and their expected article texts from a layout template.

    `[n-m:...]` repeats its content n to m times. `+n` expands to about n words of article
    text, and `-n` to about n words of boilerplate that extraction should drop.
    """

    def expand_repeat(match: re.Match) -> str:
        return match[3] * (
            int(match[1]) + page_index % (int(match[2]) - int(match[1]) + 1)
        )

    def fill_placeholder(match: re.Match) -> str:
        text = prose(rng, rng.randint(int(match[2]) // 2 + 1, 3 * int(match[2]) // 2))
        articles[-1] += [text] * (match[1] == "+")
        return text

    pages, articles = [], []
    for page_index in range(num_pages):
        articles.append([])
        expanded = re.sub(r"\[(\d+)-(\d+):(.*?)\]", expand_repeat, layout)
        pages.append(re.sub(r"(?<=>)([+-])(\d+)", fill_placeholder, expanded))
    return pages, list(map("\n".join, articles))


TITLE, BODY = "<h1>+6</h1>", "[2-5:<p>+30</p>]"
ARTICLES = {
    "a body with a furniture word": f"{TITLE}<div class='prose overflow-hidden'>{BODY}</div>",
    "a body with only furniture words": f"{TITLE}<div class='share widget'>{BODY}</div>",
    "sections with furniture words": (
        f"{TITLE}{BODY}<section id=market-share><h2>+2</h2><p>+8</section>"
        "<section id=related-work><p>+25</section>"
    ),
    "intro, body and closing": (
        f"{TITLE}<div class=a><p>+15</div><div class=b>{BODY}</div><div class=c><p>+8</div>"
    ),
    "two bodies around an advert": (
        f"{TITLE}<div class=b>{BODY}</div><div class=werbung>-4</div><div class=b><p>+30</div>"
    ),
    "list items that are links": (
        f"{TITLE}{BODY}<ul><li>+4<li><a href=/>+3</a></ul><ol>[1-3:<li><a href=/>+3</a>]</ol>"
    ),
    "comments with authors": (
        f"{TITLE}{BODY}<div class=kommentare><h3>Kommentare</h3>"
        "[1-9:<div class=k><div class=wer>-2</div><p>-60</div>]</div>"
    ),
    "comments in plain boxes": f"{TITLE}{BODY}<div class=kommentare>[1-6:<div><p>-30</div>]</div>",
    "comments in a list": f"{TITLE}{BODY}<ol class=avis>[1-9:<li><div>-2</div><p>-40]</ol>",
    "comments as paragraphs": f"{TITLE}{BODY}<div class=kommentare>[0-3:<p>-30]</div>",
    "short comments on every page": f"{TITLE}{BODY}<div class=kommentare>[1-4:<p>-12]</div>",
    "comments that outweigh the body": (
        f"{TITLE}<div class=b>{BODY}</div><div class=z>[3-12:<div class=c>-50</div>]</div>"
    ),
    "steps, notes and code": (
        f"{TITLE}{BODY}[2-4:<div class=step><h4>+3</h4><p>+20</div>]<div class=notice><p>+30</div>"
        f"{BODY}[0-3:<div class=highlight><pre>+6</pre></div>]"
    ),
    "teasers amid the body": (
        f"{TITLE}{BODY}<div class=z>[2-3:<div><h3><a href=/>-5</a></h3><p>-15</div>]</div>{BODY}"
    ),
    "a lead in the header": f"<div class=q>-6</div><header>{TITLE}<p>+25</p></header>{BODY}",
    "notices among the paragraphs": (
        f"{TITLE}{BODY}<p class=x>Abonnieren Sie uns.</p><p>+30</p><p>Danke fürs Lesen.</p>"
    ),
    "tables, figures and quotes": (
        f"{TITLE}{BODY}<div class=t><table>[1-4:<tr><td>+1<td><a href=/>+1</a>]</table></div>"
        "[0-2:<figure><figcaption>+5</figure>][0-1:<blockquote><p>+9</blockquote><pre>+4</pre>]"
    ),
    "sections in boxes": f"{TITLE}<p>+20</p>[1-4:<div class=s><h2>+3</h2><p>+30<p>+30</div>]",
    "boxed paragraphs": f"{TITLE}<p>+40</p><div class=b>[2-7:<div class=p><p>+25</div>]</div>",
    "many paragraphs": f"{TITLE}[190-197:<h2>+2</h2><p>+9<p>+9]<div class=n><p>Drucken</div>",
}


@pytest.mark.parametrize("article", ARTICLES)
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_wrapper_separates_article_from_embedded_boilerplate(article, tag):
    layout = (
        f"<div class=oben><ul>[3-5:<li><a href=/>-2</a>]</ul></div><{tag} class=mitte>"
        f"{ARTICLES[article]}</{tag}><div class=unten><p>Alle Rechte vorbehalten</div>"
    )
    pages, articles = generate_host_pages(layout, random.Random(article))
    assert extract_host_texts(pages) == articles


@pytest.mark.parametrize("seed", range(60))
def test_extracts_articles_with_random_class_names_and_no_semantic_tags(seed):
    def wrap(*content: str, tag: str = "div") -> str:
        class_attr = f" class={make_class_name(rng.randrange(10**6))}" * (tag == "div")
        return f"<{tag}{class_attr}>{''.join(content)}</{tag}>"

    def sample_parts(*parts: str) -> str:
        return "".join(rng.sample(parts, rng.randint(0, len(parts))))

    def maybe_wrap(content: str) -> str:
        return rng.choice([content, wrap(content), wrap(wrap(content))])

    rng = random.Random(seed)
    heading_tag, paragraph_tag = rng.choice(
        [("h1", "p"), ("h2", "p"), ("div", "p"), ("div", "div")]
    )
    menu, teasers = (
        wrap("[3-6:", wrap(f"<a href=/>-{num_words}</a>"), "]") for num_words in (2, 9)
    )
    notice, legal, promo = (
        wrap(wrap(prose(rng, 90), tag=paragraph_tag)) for _ in range(3)
    )
    comments = wrap(
        f"[{rng.randint(0, 1)}-7:",
        wrap(wrap("-2"), wrap("-35", tag=paragraph_tag)),
        "]",
    )
    title = maybe_wrap(wrap("+6", tag=heading_tag))
    body = maybe_wrap(f"[2-6:{wrap('+35', tag=paragraph_tag)}]")
    inside, outside = rng.sample([comments, ""], 2)
    article = wrap(title, body, sample_parts(promo, inside))
    layout = (
        sample_parts(menu, notice)
        + maybe_wrap(article + sample_parts(teasers, outside))
        + sample_parts(legal)
    )
    pages, articles = generate_host_pages(maybe_wrap(layout), rng)
    assert extract_host_texts(pages) == articles


@pytest.mark.parametrize(
    "opening",
    [
        "<h1>Title</h1><p class=lead>Lead</p>",
        "<div><h1>Title</h1><p>Lead</p></div>",
        "<h1 id=cookie-recipes>Title</h1><h2 id=related-work>Lead</h2>",
    ],
)
def test_keeps_title_and_lead_outside_article_body(opening):
    page = f"<div><p>Before</p>{opening}<div class=b><p>The body is the longest part</div></div>"
    assert main_text(page) == "Title\nLead\nThe body is the longest part"


def test_keeps_static_headings_and_table_headers_that_label_content():
    page = "<article><p>Body {0}</p><section id=related-work><h2>Related work</h2><p>More {0}"
    page += (
        "</section><table><tr><th>Year<tr><td>{0}</table><h2>Follow us</h2></article>"
    )
    expected = [f"Body {n}\nRelated work\nMore {n}\nYear\n{n}" for n in range(8)]
    assert extract_host_texts([page.format(n) for n in range(8)]) == expected


def test_styled_paragraphs_in_duplicate_articles_are_not_boilerplate():
    page = "<nav>{}</nav><article><p class=lead>Same</p><p class=text><a href=/>Link</a></article>"
    assert extract_host_texts([page.format(n) for n in range(5)]) == ["Same\nLink"] * 5


def test_keeps_article_starting_with_boilerplate_keyword():
    assert main_text("<article><div><h1>Comments</h1><p>Body") == "Comments\nBody"
    assert (
        main_text("<article><div><div class=ad><h4>Advertisement</h4></div><p>Body")
        == "Body"
    )
    assert (
        main_text("<article><section><h2>Related work</h2><p>Body")
        == "Related work\nBody"
    )


def test_text_shared_by_few_duplicate_pages_is_not_boilerplate():
    duplicate_page = "<article><p>own</p><blockquote>quoted</blockquote></article>"
    pages = [duplicate_page] * 3 + [
        f"<article><p>text {n}</p></article>" for n in range(30)
    ]
    wrapper = reduce(wrappers.generalize, map(expression, pages))
    assert main_text(duplicate_page, wrappers.to_bytes(wrapper)) == "own\nquoted"


def test_handles_nulls_duplicates_and_very_long_page(spark):
    blocks = [f"block {n}" for n in range(30_000)]
    rows = [(None, None, None), (1, "", ""), (2, "::", "<p>" + "<p>".join(blocks))]
    rows += [(3, "http://copies.example/", "<div><p>always the same</div>")] * 4
    actual = extract_main_text(make_pages_df(spark, rows)).orderBy("page_id").collect()
    assert [row.text for row in actual] == ["", "", "\n".join(blocks)] + [
        "always the same"
    ] * 4


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []
