"""Round-trip tests: synthetic articles rendered into page templates must be extracted unchanged."""

import random

import pytest

from tests.llm.corpora import (
    kept_its_own_columns,
    generate_text,
    normalize_rows,
    with_conflicting_columns,
)
from wakeline.llm.html_extraction import extract_main_text, infer_wrappers
from wakeline.llm.html_tokens import Tokens
from wakeline.llm.wrappers import Term
from wakeline.sources.tables import create_literal_df

TEMPLATES = {
    "semantic": """<html><head><title>{title}</title><script>if (a<b) write("<p>x</p>")</script></head><body>
        <header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>
        <p>{note}</p></header>{body}<div class="share-bar">{note}</div><form><p>{note}</p></form></article>
        <section id="comments">{comments}</section></main><aside>{note}</aside><footer>{note}</footer>""",
    "classes": """<body class="has-sidebar"><div class="cookie-notice">{note}</div><div id="menu">{menu}</div>
        <div class="wrap with-sidebar"><div class="post post-{number}"><h1>{title}</h1><div class="entry">{body}
        <div class="ad-slot">{note}</div></div></div><div class="sidebar"><p>{note}</div></div>
        <div class="comment-list">{comments}</div>""",
    "bare": """<div>{menu}</div><div>Welcome to the site. {terms}</div><div><div>{note}</div><div><h1>{title}</h1>
        {body}<div>Please tell your friends.</div></div><div>{menu}</div></div><div><p>{terms}</p></div>""",
    "tables": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{note}<tr><td>{terms}</table></form>""",
}
TERMS_TEXT = generate_text(random.Random(0), 120)


def generate_page(rng, template, page_number):
    """Generate an HTML page and its expected article text."""
    title = generate_text(rng, 5)
    blocks = []
    body = ""
    for markup in [
        "<p>{}</p>",
        *rng.choices(["<p>{}", "<h2>{}</h2>", "<ul><li>{}<li>{}</ul>"], k=4),
    ]:
        texts = [
            generate_text(rng, rng.randint(20, 40)) for _ in range(markup.count("{}"))
        ]
        blocks += [f"{text} & more" for text in texts]
        body += markup.format(
            *[f"\n{text}  &amp; <a href='/x?a>b'>mo</a><b>re</b> " for text in texts]
        )
    html = TEMPLATES[template].format(
        title=title,
        body=body,
        number=page_number,
        terms=TERMS_TEXT,
        note=generate_text(rng, 8),
        menu="<ul>"
        + "".join(
            f"<li><a href=/>{generate_text(rng, 2)}</a>"
            for _ in range(rng.randint(2, 6))
        )
        + "</ul>",
        comments="".join(
            f"<article><p>{generate_text(rng, 150)}</article>"
            for _ in range(rng.randint(0, 3))
        ),
    )
    return html, "\n\n".join([title, *blocks])


def pages(spark, rows):
    return create_literal_df(
        spark, rows, "url STRING, html STRING, expected STRING"
    ).repartition(3)


def test_extracts_articles_from_every_template(spark, either_size):
    rng = random.Random(1)
    rows = [
        (
            f"http://{template}{n_pages}.example/{page_number}",
            *generate_page(rng, template, page_number),
        )
        for template in TEMPLATES
        for n_pages in ([1, 2, 12] if template in ("semantic", "classes") else [4, 12])
        for page_number in range(n_pages)
    ]
    rows += [
        (f"http://mixed.example/{name}", *generate_page(rng, name, 0))
        for name in [*TEMPLATES] * 4 + ["semantic"] * 30
    ]
    result = extract_main_text(pages(spark, rows)).collect()
    assert len(result) == len(rows)
    assert [row.url for row in result if row.text != row.expected] == []


def generate_distinct_blocks(rng, count):
    """Return the markup and texts of blocks that cannot be collapsed into a repeating pattern."""
    words = generate_text(rng, count, 10**9).split()
    return "".join(f"<p class={word}>{word}</p>" for word in words), words


def generate_long_bare_page(rng, n_blocks):
    (html, article), (markup, words) = generate_page(
        rng, "bare", 0
    ), generate_distinct_blocks(rng, n_blocks)
    return html.replace("<div>Please", f"{markup}<div>Please"), "\n\n".join(
        [article, *words]
    )


def test_removes_template_text_regardless_of_page_length_or_variation(
    spark, either_size
):
    rng = random.Random(2)
    typical_pages = [
        generate_page(rng, "bare", page_number) for page_number in range(12)
    ]
    (markup, words), (long_menu, _) = generate_distinct_blocks(
        rng, 3000
    ), generate_distinct_blocks(rng, 1500)
    pages_by_host = {
        "ordinary": typical_pages,
        "foreign": [*typical_pages, (markup, "\n\n".join(words))],
        "long": [*typical_pages, generate_long_bare_page(rng, 3000)],
        "various": [generate_long_bare_page(rng, 30) for _ in range(100)],
        "template": [
            (f"<nav>{long_menu}</nav>{html}", article)
            for html, article in typical_pages[:4]
        ],
    }
    rows = [
        (f"http://{host}/{index}", *page)
        for host, host_pages in pages_by_host.items()
        for index, page in enumerate(host_pages)
    ]
    result = extract_main_text(pages(spark, rows)).collect()
    assert len(result) == len(rows)
    assert [row.url for row in result if row.text != row.expected] == []


def test_infers_slots_optionals_and_repeats_regardless_of_partitioning(spark):
    htmls = [
        "<h1>Books</h1><p>Ann</p><dl><dt>a<dd>b<dt>c<dd>d</dl>",
        "<h1>Books</h1><div>New!</div><p>Bob</p><dl><dt>e<dd>f</dl>",
    ]
    pages_df = pages(spark, [("http://a/", html, None) for html in htmls * 3])
    ((_, wrapper),) = infer_wrappers(pages_df).collect()
    assert (
        str(Term.from_json(wrapper))
        == "<h1>T</>(<div>T</>)?<p>$</><dl>(<dt>$</><dd>$</>)+</>"
    )
    assert infer_wrappers(pages_df.coalesce(1)).collect() == [("a", wrapper)]


def test_handles_edge_case_pages(spark):
    long_page_blocks = [f"block {index}" for index in range(20_000)]
    distinct_words = [
        generate_text(random.Random(seed), 1, 10**9) for seed in range(3000)
    ]
    template = "<nav>Home</nav><div>Buy {}</div><article>{}</article>"
    rows = [
        (None, None, ""),
        ("no scheme", "", ""),
        (
            "http://plain/",
            "1 < 2 &#x26; &#0000000051; &bogus; <!-- never closed <p>x",
            "1 < 2 & 3 &bogus;",
        ),
        ("http://deep/", "<div>" * 5000 + "a<p>b", "a\n\nb"),
        (
            "http://long/",
            "".join(f"<p>{block}" for block in long_page_blocks),
            "\n\n".join(long_page_blocks),
        ),
        (
            "http://unlike/",
            "".join(f"<p class={word}>{word}" for word in distinct_words),
            "\n\n".join(distinct_words),
        ),
        *[("http://copies/", template.format("it", "<p>Same<br>text"), "Same text")]
        * 4,
        ("http://short/1", template.format("this wonderful thing", "<p>Hi"), "Hi"),
        ("http://short/2", template.format("that wonderful thing", ""), ""),
    ]
    result = extract_main_text(
        with_conflicting_columns(pages(spark, rows), "text", "host")
    ).collect()
    assert normalize_rows((row.url, row.text) for row in result) == normalize_rows(
        row[::2] for row in rows
    )
    assert all(map(kept_its_own_columns, result))
    assert extract_main_text(pages(spark, [])).collect() == []


def test_removes_boilerplate_at_any_nesting_depth(spark):
    def wrap_in_divs(content, depth, open_tag="<div>"):
        return open_tag * depth + content + "</div>" * depth

    def build_article(depth):
        noise = wrap_in_divs("<p>Noise</p>", depth)
        boilerplate = f"<section id=comments>{noise}</section><footer>{noise}</footer><div class=ad>{noise}</div>"
        return f"<article><h1>Title</h1><p>One</p>{boilerplate}<p>Two</p></article>"

    htmls = [
        *[
            wrap_in_divs(build_article(inner_depth), outer_depth)
            for outer_depth in (59, 60, 5000)
            for inner_depth in (0, 100)
        ],
        wrap_in_divs(build_article(100), 2000, "<div class=widget>"),
        wrap_in_divs(
            wrap_in_divs("Noise", 5000, "<div class=reply>") + build_article(0), 60
        ),
        f"<h1>Title</h1><p>One</p><div class=sidebar>{wrap_in_divs('Noise', 70)}<p>Noise</p></div><p>Two</p>",
    ]
    result_df = extract_main_text(
        pages(
            spark,
            [(f"http://deep{index}/", html, None) for index, html in enumerate(htmls)],
        )
    )
    assert [row.text for row in result_df.collect()] == ["Title\n\nOne\n\nTwo"] * len(
        htmls
    )


@pytest.mark.parametrize(
    "broken", ["<a ", '<a b="', "<!--", "<script>", "<svg ", "&#9"]
)
def test_tokenizes_unterminated_markup_in_linear_time(broken):
    assert Tokens("<p>text " + broken * 200_000).blocks[0].text.startswith("text")
