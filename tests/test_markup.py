"""Tests for HTML parsing. All markup is synthetic."""

import random
from html import unescape
from html.entities import html5
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions.entities import decode_entities
from shelfwatch.functions.markup import (
    ElementSelector,
    get_attribute,
    find_all,
    find_first,
    text,
    tidy_markup,
    trimmed_text,
)
from shelfwatch.plans.intake.admission import admit_pages
from shelfwatch.plans.intake.pages import (
    extract_card_records,
    extract_facet_labels,
    parse_pages,
    get_parsed_records,
)
from tests.compare import assert_same_rows
from tests.made_up import card, make_df, page


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame([(value,) for value in texts], "html string")
    return dict(df.select("html", column_fn(F.col("html"))).collect())


def random_tree(rng, depth=0):
    node = ElementTree.Element(
        rng.choice(["div", "div", "span", "divider"]),
        {"title": rng.choice(["", "a", "x>y"])},
    )
    node.set(
        rng.choice(["class", "class", "data-class"]),
        " ".join(rng.sample(["a", "b", "a-b", "ba"], 2)),
    )
    node.text, node.tail = rng.choices(["", " ", "x & y", "<div>", "é"], k=2)
    node.extend(
        random_tree(rng, depth + 1) for _ in range(rng.randrange(4) if depth < 5 else 0)
    )
    return node


@pytest.mark.parametrize("stray_tag", ["", "</div>"], ids=["paired", "broken"])
def test_selector_path_matches_tree_traversal(spark, stray_tag):
    def walk(node, has_matching_ancestor):
        classes = node.get("class", "").split()
        if has_matching_ancestor and node.tag == "div" and "b" in classes:
            yield "".join(node.itertext())
        for child in node:
            yield from walk(
                child, has_matching_ancestor or (node.tag == "div" and "a" in classes)
            )

    rng = random.Random(3)
    trees = [random_tree(rng) for _ in range(300)]
    expected = {
        stray_tag
        + ElementTree.tostring(tree, "unicode", "html"): list(walk(tree, False))
        for tree in trees
    }
    selectors = (ElementSelector("div", "a"), ElementSelector("div", "b"))
    assert (
        evaluate(
            spark,
            lambda html: F.transform(find_all(tidy_markup(html), *selectors), text),
            expected,
        )
        == expected
    )


def test_normalizes_tags_to_browser_serialization(spark):
    cases = {
        "<DIV CLASS='a \"b\"'\n id=7 hidden>X</DIV >": '<div class="a &quot;b&quot;" id="7" hidden="">X</div>',
        '<img alt="<p> & <!--" src="a"/>1 < 2': '<img alt="&lt;p&gt; & &lt;!--" src="a">1 < 2',
        "a<!-- <p> --><SCRIPT type=x>'<!--'</SCRIPT>b<style>p>a{}</style>c<script>": "abc",
        '<p class="a"id="b">': '<p class="a" id="b">',
        None: None,
    }
    assert evaluate(spark, tidy_markup, cases) == cases


def test_balanced_tags_are_not_numbered(spark):
    balanced_html = '<div id="a"><div><p>x<br></p></div><div></div></div>'
    cases = {
        balanced_html: balanced_html,
        "<p><p></p>": "<p/0><p/1></p/1>",
        "": "",
        None: None,
    }
    assert evaluate(spark, tidy_markup, cases) == cases


def test_finds_matching_end_tag_in_nested_and_malformed_html(spark):
    cases = {
        f"<div>a{'<div>' * depth}b{'</div>' * depth}c</div>d": "abc"
        for depth in range(70)
    } | {
        "<div>a<p><div>b</p></div>c</div>d": "abc",
        '<div>a<div>b</div id="x">c</div>d': "abc",
        "<div>a<p><div>b</div>c</div>d": "abc",
        "<div>a<div>b</div>c": "abc",
    }
    assert (
        evaluate(
            spark,
            lambda html: text(find_first(tidy_markup(html), ElementSelector("div"))),
            cases,
        )
        == cases
    )


def test_entities_are_decoded_once(spark):
    cases = {
        "&amp;lt; &nbsp;&quot;&apos;": "&lt; \xa0\"'",
        "&eacute;&euro;&#233;&#x1F375;&#0039;": "é€é\U0001f375'",
        "R&D; &unknown; &#; &#x; &": "R&D; &unknown; &#; &#x; &",
        "&#xD800; &#1114112; &#0; &#99999999999999999999;": "\ufffd \ufffd \ufffd \ufffd",
        "&lpar;12&rpar; 250&nbspg &#128; &#x99 &#129;&#xFEFF;": "(12) 250\xa0g € ™ \x81\ufeff",
        "&notin; &notit; &amp=1": "∉ ¬it; &=1",
        "": "",
    }
    assert evaluate(spark, decode_entities, cases) == cases


def test_decodes_all_html5_named_entities(spark):
    cases = {f"&{name}x": unescape(f"&{name}x") for name in html5}
    assert evaluate(spark, decode_entities, cases) == cases


def test_reads_exact_attribute_from_selected_element_only(spark):
    cases = {
        '<p data-id="1" title="x id=" id="2">': "2",
        '<p id="">': "",
        '<p id="?a&copy=1&region&amp;&reg">': "?a&copy=1&region&®",
        "<p id>": "",
        '<p><b id="3"></b></p>': None,
        '<pre id="4">': None,
    }
    assert (
        evaluate(
            spark,
            lambda html: get_attribute(
                find_first(tidy_markup(html), ElementSelector("p")), "id"
            ),
            cases,
        )
        == cases
    )


def test_class_selector_returns_first_whole_word_match(spark):
    cases = {
        '<p>0</p><p class="b a">1</p><p class="a b">2</p>': "1",
        '<p class=" ab\ta\n\nb ">1</p>': "1",
        '<p class="' + "x " * 50_000 + 'a b">1</p>': "1",
        '<p class="a b"></p><p class="a b">2</p>': "",
        '<p class="a\xa0b">1</p><p class="a-x b">2</p><p class="a" title=" b ">3</p>': None,
        "": None,
        None: None,
    }
    assert (
        evaluate(
            spark,
            lambda html: text(
                find_first(tidy_markup(html), ElementSelector("p", "a b"))
            ),
            cases,
        )
        == cases
    )


def test_card_extraction_skips_null_and_empty_pages_and_keeps_duplicates(spark):
    page_html = page(card("A"), card("A"), card("B", name="", without="id"))
    pages = make_df(
        spark,
        "result_pages",
        *({"html": html, "keyword": None} for html in (None, "", page_html, page_html)),
    )
    cards = extract_card_records(pages).select(
        "card_no", "keyword", "sku_id", "product"
    )
    assert_same_rows(
        cards, [(0, None, "A", "Thé"), (1, None, "A", "Thé"), (2, None, None, "")] * 2
    )


def test_deep_long_and_unclosed_elements_are_not_truncated(spark):
    nested_html = "<div>" * 20_000 + "a" + "</div>" * 20_000
    cases = {
        f"<div>{nested_html}b</div>c": "ab",
        "<div>" + "<div><b>ab</b></div>" * 100_000 + "</div>c": "ab" * 100_000,
        "</div></div><div>a<div></div>b</div>c": "ab",
        "<div>\n a <div>b\xa0 ": "a b\xa0",
    }
    assert (
        evaluate(
            spark,
            lambda html: trimmed_text(
                find_first(tidy_markup(html), ElementSelector("div"))
            ),
            cases,
        )
        == cases
    )


@pytest.mark.parametrize("levels", [33, 500])
def test_deep_nesting_does_not_affect_facet_or_card_extraction(spark, levels):
    def make_nested_tags(tag):
        return f"<{tag}>" * levels + f"</{tag}>" * levels

    baseline = page(card("A"), card("B"))
    nested = baseline.replace("<span>", f"<span>{make_nested_tags('span')}").replace(
        "<article", f"{make_nested_tags('li')}<article"
    )
    for tag_suffix in (
        '"Marque">',
        'infos">',
        'infos-product">',
        'rating">',
        'title">',
        'main">',
        'image">',
    ):
        nested = nested.replace(tag_suffix, tag_suffix + make_nested_tags("div"))
    baseline, nested = (
        make_df(spark, "result_pages", {"html": html, "brand_index": 1})
        for html in (baseline, nested)
    )

    assert [row.label for row in extract_facet_labels(nested).collect()] == [
        "Acme",
        " B & C",
    ]
    expected = extract_card_records(baseline).collect()
    assert all(None not in record for record in expected) and len(expected) == 2
    assert (
        get_parsed_records(parse_pages(nested)).collect()
        == extract_card_records(nested).collect()
        == expected
    )


def test_parses_card_into_record(spark):
    pages = make_df(
        spark,
        "result_pages",
        {"html": page(card("7", " Thé <i>vert</i>\n")), "brand_index": 1},
    )
    (record,) = get_parsed_records(
        parse_pages(pages, shop_url="https://other.example")
    ).collect()
    assert record.asDict() == {
        "page_id": 1,
        "card_no": 0,
        "keyword": "thé",
        "brand": " B & C",
        "sku_id": "7",
        "product": "Thé vert",
        "price": "1,00 €",
        "ratings": "12",
        "stars": "4,5/5",
        "create_time": "2025-01-01 00:00:00",
        "url": "https://other.example/p/7",
        "img_url": "/7.jpg?a&b",
        "base_size": " 250\xa0g",
        "data_source": "scrapping",
    }


def test_extra_image_misaligns_positional_parsing_but_not_card_extraction(spark):
    second_image = '<div class="product-card-image"><img src="extra"></div>'
    pages = make_df(
        spark, "result_pages", {"html": page(card("A", extra=second_image), card("B"))}
    )
    assert (
        get_parsed_records(parse_pages(pages)).filter("sku_id = 'B'").first().img_url
        == "extra"
    )
    assert (
        extract_card_records(pages).filter("sku_id = 'B'").first().img_url
        == "/B.jpg?a&b"
    )


def test_retains_html_only_for_pages_without_records(spark):
    unusable_htmls = [None, "", page(), page(), page(card(without="price"))]
    pages = make_df(
        spark,
        "result_pages",
        *({"html": html} for html in [*unusable_htmls, page(card(), card())]),
    )
    expected = [*((None, html) for html in unusable_htmls), (0, None), (1, None)]
    assert_same_rows(parse_pages(pages).select("card_no", "html"), expected)


def test_unusable_pages_and_cards_are_quarantined(spark, store):
    htmls = [
        None,
        page(),
        page(card(), card(without="price")),
        page(card("A"), card("B", price="?")),
    ]
    pages = make_df(
        spark,
        "result_pages",
        *({"page_id": page_id, "html": html} for page_id, html in enumerate(htmls)),
    )
    assert [row.sku_id for row in admit_pages(pages, store, "run").collect()] == ["A"]
    rejected = (
        store.read("rejected_pages")
        .orderBy("page_id")
        .select("reason", "html")
        .collect()
    )
    assert rejected == list(zip(["no_html", "empty", "short"], htmls, strict=False))
    assert store.read("rejected_cards").select(
        "page_id", "card_no", "reason"
    ).collect() == [(3, 1, "bad_price")]
