"""Main text extraction: blocks, the network's arithmetic, and pages that were made up for the tests."""

import numpy as np
import pytest

from tests.building import make_df
from tests.comparing import rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tickmood.llm import block_network
from tickmood.llm.block_network import TrainingConfig
from tickmood.llm.html_blocks import extract_leaves
from tickmood.llm.main_text import BlockLabeller, extract_main_text, fit_labeller

TITLE, *PARAGRAPHS = [
    " ".join(generate_text(seed, count).split())
    for seed, count in enumerate([6, 70, 45, 2, 90])
]
BODY = [f"<p>{text}</p>" for text in PARAGRAPHS]
LINKS = "<ul><li><a href=/>Start</a><li><a href=/w>World news</a><li><a href=/s>Sport</a></ul>"
BOILERPLATE = f"<p>{generate_text(9, 35)}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1><nav>{LINKS}</nav></header><main><article><h1>{TITLE}</h1>{BODY[0]}
        <aside>{BOILERPLATE}</aside>{"".join(BODY[1:])}</article><section id="comments"><h2>Comments</h2>
        <article>{BOILERPLATE}</article></section></main><form><label>Mail</label><button>Send</button></form>
        <footer>{BOILERPLATE}</footer>""",
    "named": f"""<body class="has-sidebar"><div class="cookieNotice">{BOILERPLATE}</div><div id="top-menu">{LINKS}</div>
        <div class="post"><h1>{TITLE}</h1><div class="post_body">{"".join(BODY[:2])}<div class="sponsored">{BOILERPLATE}
        </div>{"".join(BODY[2:])}</div></div><div class="comment">{BOILERPLATE}</div><div id="sidebar">{BOILERPLATE}</div>""",
    "nameless": f"""<div class="x1">{LINKS}</div><div class="x2"><h1>{TITLE}</h1>{"".join(BODY)}</div>
        <div class="x3"><h3>Replies</h3><div><b>kim</b>{BOILERPLATE}</div><div><b>lee</b>{BOILERPLATE}</div></div>
        <div class="x4">&copy; Example</div>""",
    "table": f"<table><tr><td>{LINKS}<td><div><h1>{TITLE}</h1>{''.join(BODY)}</div><td>{LINKS}</table>Imprint",
    "bare cell": f"<table><tr><td>{LINKS}<td><h2>{TITLE}</h2>{'<br>'.join(PARAGRAPHS)}</table><center>Imprint",
    "all in one form": f"""<form id="form1"><div class="menu">{LINKS}</div><div class="content"><h1>{TITLE}</h1>
        {"".join(BODY)}</div><div class="footer">{BOILERPLATE}</div></form>""",
    "modifier classes": f"""<nav>{LINKS}</nav><div class="layout with-sidebar"><article class="post hasComments
        category-ads"><h1>{TITLE}</h1>{"".join(BODY)}</article><div class="sidebar">{BOILERPLATE}</div></div>""",
    "wrapped paragraphs": f"""<div>{LINKS}</div><div><h1>{TITLE}</h1>
        {"".join(f"<div><div>{paragraph}</div></div>" for paragraph in BODY)}</div><div>{LINKS}Imprint</div>""",
    "byline class": f"""<nav>{LINKS}</nav><main><article class="post author-kim"><header class="entry-header">
        <h1 class="entry-title">{TITLE}</h1></header><div class="entry-content">{"".join(BODY)}</div></article></main>
        <footer>{BOILERPLATE}</footer>""",
    "wrapper named for both columns": f"""<header>{LINKS}</header><div class="content-sidebar-wrap"><main>
        <h1>{TITLE}</h1>{"".join(BODY)}</main><div class="sidebar">{BOILERPLATE}{LINKS}</div></div>""",
    "sections": f"""<nav>{LINKS}</nav><main><header><h1>{TITLE}</h1></header>
        {"".join(f"<section>{paragraph}</section>" for paragraph in BODY)}</main><footer>{BOILERPLATE}</footer>""",
    "linked title and teasers": f"""<nav>{LINKS}</nav><article><h1><a href=/a>{TITLE}</a></h1>{"".join(BODY)}</article>
        <section><h2>More</h2>{f"<article><h3><a href=/b>Another story</a></h3>{BOILERPLATE}</article>" * 3}</section>""",
    "discussion section": f"""<nav>{LINKS}</nav><article><h1>{TITLE}</h1>{"".join(BODY[:2])}<section id="discussion">
        <h2 id="related-work">{PARAGRAPHS[2]}</h2>{BODY[3]}</section></article><footer>{BOILERPLATE}</footer>""",
    "run-together names": f"""<nav>{LINKS}</nav><article><h1>{TITLE}</h1>{BODY[0]}<div class="adsbygoogle">{BOILERPLATE}
        </div>{"".join(BODY[1:])}</article><ol class="commentlist"><li>{BOILERPLATE}<li>{BOILERPLATE}</ol>""",
    "insets in a paragraph": f"""<nav>{LINKS}</nav><article><h1>{TITLE}</h1><p>{PARAGRAPHS[0]} <span hidden>not
        <span>to be</span> seen</span> {PARAGRAPHS[1]} <span class=ad>Buy it now</span> {PARAGRAPHS[2]}</p>
        <video src=a.mp4>Your browser cannot play this.</video>{BODY[3]}</article>""",
}


def pages(*given):
    return with_conflicting_columns(
        make_df("page_id bigint, url string, html string, text int", *given)
    )


@pytest.fixture(scope="module")
def labeller(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("labeller") / "weights.npz")
    fit_labeller().save(spark, path)
    return BlockLabeller.load(spark, path)


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p>a<b>b</b> c<br>d\n\t e</p><p>f<p>g", ["ab c d e", "f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy 1 < 2",
            ["<p> &amp; é😀 © 1 < 2"],
        ),
        (
            "<TITLE>t</TITLE><script>'</p>'</script ><style>p{}</style><!-- <p>x</p> -->a",
            ["a"],
        ),
        (
            "<!DOCTYPE html><div title='>' class=\"a>b\">a</span></div></div>b<hr>c<svg/><p",
            ["a", "b", "c"],
        ),
        (
            "<p>H<acronym>TM</acronym>L <span hidden>a <span>b</span> c</span> d",
            ["HTML", "a b c", "d"],
        ),
        ("a<!-- never closed <p>b", ["a"]),
        pytest.param(
            f"a&#{'9' * 5000};", ["a\N{REPLACEMENT CHARACTER}"], id="endless number"
        ),
    ],
)
def test_blocks(markup, texts):
    assert [leaf.text for leaf in extract_leaves(markup, {})] == texts


def test_a_path_holds_the_known_terms_of_all_open_elements():
    vocabulary = {"li": 0, ".side": 1, ".ad": 2}
    found = extract_leaves("<ul class='sideBar x'><li>a<li id=ad>b</ul>c", vocabulary)
    assert [leaf.path for leaf in found] == [0b011, 0b111, 0]
    inline = "<p> <b class={0}>all of it</b> <p><b class={0}>a part</b> of it<p><img class={0}>none"
    assert [
        leaf.path for leaf in extract_leaves(inline.format("side"), vocabulary)
    ] == [0b010, 0, 0]
    assert [leaf.path for leaf in extract_leaves(inline.format("ad"), vocabulary)] == [
        0b100,
        0b100,
        0,
        0,
    ]


def test_a_region_is_the_nearest_named_element_or_landmark():
    vocabulary = {"div": 0, ".side": 1, "article": 2}
    found = extract_leaves(
        "<div class=side><div>a</div><article><div class=x>b</div></article></div><div>c",
        vocabulary,
    )
    assert [(leaf.path, leaf.region) for leaf in found] == [
        (0b011, 0b011),
        (0b111, 0b100),
        (0b001, 0),
    ]


def test_text_counts_towards_the_element_beyond_nameless_wrappers():
    found = extract_leaves(
        "<section><div><div><p>one</div></div><div><p>two <a>link</a></div></section><p>six",
        {},
    )
    holders = [
        (
            leaf.element.holder.tag,
            leaf.element.holder.plain_chars,
            leaf.element.in_richest,
        )
        for leaf in found
    ]
    assert holders == [("section", 7, True), ("section", 7, True), ("", 3, False)]


def test_batched_odds_equal_those_of_a_plain_network_on_each_page():
    dice = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1])
    vectors = dice.integers(0, 256, (9, 4), np.uint8)
    shapes = block_network.initialize_weights(
        4, TrainingConfig(embedding=3, hidden=2), dice
    )
    weights = {name: dice.normal(size=value.shape) for name, value in shapes.items()}
    expected = []

    def states(inputs, direction):
        state = cell = np.zeros(2)
        for step in inputs:
            sums = (
                np.r_[step, state] @ weights["gates"][direction]
                + weights["gate_bias"][direction, 0]
            )
            admit, retain, emit = np.split(1 / (1 + np.exp(-sums[:6])), 3)
            cell = retain * cell + admit * np.tanh(sums[6:])
            yield (state := emit * np.tanh(cell))

    for page in np.split(vectors, np.cumsum(lengths)[:-1]):
        inputs = np.maximum(
            page / 255 @ weights["embedding"] + weights["embedding_bias"], 0
        )
        contexts = zip(inputs, states(inputs, 0), list(states(inputs[::-1], 1))[::-1])
        expected += [
            np.concatenate(context) @ weights["output"] + weights["output_bias"][0]
            for context in contexts
        ]
    assert block_network.predict(weights, vectors, lengths) == pytest.approx(expected)


def test_gradients_equal_finite_differences():
    dice = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1])
    vectors = dice.integers(0, 256, (9, 4), np.uint8)
    labels = dice.integers(0, 2, 9)
    shapes = block_network.initialize_weights(
        4, TrainingConfig(embedding=3, hidden=2), dice
    )
    weights = {name: dice.normal(size=value.shape) for name, value in shapes.items()}

    def loss(name, change):
        odds = block_network.predict(
            {**weights, name: weights[name] + change}, vectors, lengths
        )
        return np.mean(np.logaddexp(0, odds) - labels * odds)

    for name, slope in block_network.compute_gradients(
        weights, vectors, lengths, labels
    ).items():
        nudges = 1e-6 * np.eye(slope.size).reshape(-1, *slope.shape)
        expected = [(loss(name, step) - loss(name, -step)) / 2e-6 for step in nudges]
        assert slope.ravel() == pytest.approx(expected, abs=1e-7)


def test_a_label_can_depend_on_blocks_far_before_and_after():
    dice = np.random.default_rng(0)
    lengths = np.full(600, 10)
    marks = np.sort([dice.choice(10, 2, replace=False) for _ in lengths])
    places = np.arange(10)
    vectors = (
        (255 * (places[:, None] == marks[:, None]).any(axis=2))
        .astype(np.uint8)
        .reshape(-1, 1)
    )
    between = ((places > marks[:, :1]) & (places < marks[:, 1:])).ravel()
    weights = block_network.fit(vectors, lengths, between.astype(np.float32))
    assert (
        np.mean((block_network.predict(weights, vectors, lengths) > 0) == between)
        > 0.99
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_only_the_article_is_kept(labeller, layout):
    assert labeller.main_texts([LAYOUTS[layout]]) == [" ".join([TITLE, *PARAGRAPHS])]


def test_an_article_keeps_its_closing_table(labeller):
    table = "<h4>Prices</h4><table><thead><tr><th>Day<th>Close</thead><tbody><tr><td>Monday<td>12</tbody></table>"
    page = f"<nav>{LINKS}</nav><main><h1>{TITLE}</h1>{BODY[0]}{table}</main><footer>{BOILERPLATE}</footer>"
    assert labeller.main_texts([page]) == [
        f"{TITLE} {PARAGRAPHS[0]} Prices Day Close Monday 12"
    ]


def test_odd_pages_each_give_a_row(labeller):
    long = f"<nav>{LINKS}</nav>{'<div>' * 5000}<article>{BODY[0] * 3000}</article>"
    given = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (4, long),
        (4, long),
        (None, "<"),
    ]
    found = rows(
        extract_main_text(pages(*((n, None, html, 0) for n, html in given)), labeller),
        "page_id",
        "text",
    )
    assert found[1:] == [
        (1, ""),
        (2, ""),
        (3, ""),
        *[(4, " ".join([PARAGRAPHS[0]] * 3000))] * 2,
    ]


def test_no_pages():
    assert rows(extract_main_text(pages(), fit_labeller(layouts=20))) == []
