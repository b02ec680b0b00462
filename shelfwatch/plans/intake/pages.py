"""Parse product records and brand facets from saved search result pages.

Each page is a single row and is parsed in the JVM, where it is read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.defaults import DATA_SOURCE, SHOP_URL, UNKNOWN_BRAND
from shelfwatch.functions.common import first_capture
from shelfwatch.functions.listing_text import price_digits
from shelfwatch.functions.markup import (
    ElementSelector,
    get_attribute,
    find_all,
    find_first,
    text,
    tidy_markup,
    trimmed_text,
)
from shelfwatch.functions.times import format_timestamp
from shelfwatch.operators.sizes import repartition_small_input
from shelfwatch.schemas import RECORD

# Selector paths for the shop's pages, each ordered from the outer element to the inner one.
CARD = (ElementSelector("li", "product-grid-item"), ElementSelector("article"))
CARD_PARTS = {
    "title": (
        ElementSelector(
            "div", "ds-product-card__title ds-product-card__shimzone--large"
        ),
    ),
    "price": (
        ElementSelector("div", "product-price__amount product-price__amount--main"),
    ),
    "article": CARD,
    "image": (ElementSelector("div", "product-card-image"), ElementSelector("img")),
    "size": (ElementSelector("div", "main-layout__infos"),),
    "rating": (ElementSelector("div", "main-layout__infos-product"),),
}
OLD_PRICE_TEXT = (
    ElementSelector("div", "product-price__amount product-price__amount--old"),
    ElementSelector("p"),
)
SIZE_TEXT = (
    ElementSelector("div", "ds-product-card-refonte__shimzone--small"),
    ElementSelector("p"),
)
REVIEWS_TEXT = (
    ElementSelector("div", "main-layout__rating"),
    ElementSelector("div"),
    ElementSelector("p"),
)
STARS_TEXT = (
    ElementSelector("div", "main-layout__rating"),
    ElementSelector("a"),
    ElementSelector("span"),
)
BRAND_PANEL = ElementSelector("div", having=("aria-label", "Marque"))
BRAND_LABEL = ElementSelector("span", "filters-checkbox__option__label")
FULL_PROGRESS_BAR = (
    ElementSelector("div", "pagination__bar-bg"),
    ElementSelector("div", having=("style", "width: 100%;")),
)
# Every tag used in the selector paths above or looked up within their matches.
_TAG_ELEMENTS = tuple(
    map(ElementSelector, ("a", "article", "div", "h3", "img", "li", "p", "span"))
)

# Cards display the review count as "(12)" and the star rating as "Note moyenne de 4,5 sur 5".
REVIEWS_PATTERN = r"\(([0-9]+)\)"
STARS_PATTERN = r".*de\s*(.*)"

RECORD_COLUMNS = ("page_id", "card_no", *RECORD.names)


def parse_pages(pages: DataFrame, shop_url: str = SHOP_URL) -> DataFrame:
    """Parse pages in a single pass into one row per record, or one row with a null ``card_no`` if there are none.

    Titles, prices, images and other elements are zipped by position, so a page yields no records if any
    element list is shorter than its title list. A page without records retains its ``html``, and its
    ``status`` gives the reason.
    """
    zipped_parts = F.slice(F.arrays_zip(*CARD_PARTS), 1, F.size("title"))
    cards = F.when(F.expr("status IN ('aligned', 'surplus')"), zipped_parts)
    return _parse_cards(_with_part_lists(pages), cards, shop_url, "status")


def get_parsed_records(parsed_pages: DataFrame) -> DataFrame:
    """Return the raw text records from the output of ``parse_pages``."""
    return parsed_pages.filter("card_no IS NOT NULL").select(*RECORD_COLUMNS)


def get_rejected_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the pages for which ``parse_pages`` produced no records, with the rejection ``reason``."""
    rejected = parsed_pages.filter("card_no IS NULL")
    return rejected.selectExpr(
        "page_id", "keyword", "brand_index", "run_time", "html", "status AS reason"
    )


def extract_card_records(pages: DataFrame, shop_url: str = SHOP_URL) -> DataFrame:
    """Extract one raw text record per card with a title, parsing each card independently.

    Unlike in ``parse_pages``, a missing or extra element does not misalign values or reject the page.
    """

    def extract_parts(card: Column) -> Column:
        inner_parts = {
            name: find_first(card, *path)
            for name, path in CARD_PARTS.items()
            if name != "article"
        }
        return F.struct(
            card.alias("article"),
            *(part.alias(name) for name, part in inner_parts.items()),
        )

    cards = F.transform(find_all("markup", *CARD), extract_parts)
    cards_with_title = F.filter(cards, lambda parts: parts["title"].isNotNull())
    return get_parsed_records(
        _parse_cards(_with_markup(pages), cards_with_title, shop_url)
    )


def extract_strikethrough_prices(pages: DataFrame) -> DataFrame:
    """Extract ``price`` and ``old_price`` from discounted cards, dropping rows missing either price or the SKU ID."""
    cards = _with_markup(pages).select(
        "run_time", F.explode(find_all("markup", *CARD)).alias("card")
    )
    discounted_cards = cards.withColumn(
        "old", F.explode(F.slice(find_all("card", *OLD_PRICE_TEXT), 1, 1))
    )
    return discounted_cards.select(
        get_attribute("card", "id").alias("sku_id"),
        "run_time",
        price_digits(
            text(find_first("card", *CARD_PARTS["price"], ElementSelector("p")))
        ).alias("price"),
        price_digits(text("old")).alias("old_price"),
    ).dropna()


def check_list_alignment(pages: DataFrame) -> DataFrame:
    """Return each page's alignment ``status`` and the lengths of the element lists that ``parse_pages`` zips.

    The status is ``no_html``, ``empty`` (no titles), ``short`` (a list lacks entries, so the page is rejected),
    ``surplus`` (a list has extra entries, so values may be misaligned) or ``aligned``.
    """
    count_exprs = [f"size({name}) AS {name}_count" for name in CARD_PARTS]
    return _with_part_lists(pages).selectExpr("page_id", *count_exprs, "status")


def extract_facet_labels(pages: DataFrame) -> DataFrame:
    """Extract each page's brand facet labels with a zero-based index, flagging the selected label."""
    labels = F.posexplode(_extract_brand_labels()).alias("label_index", "label")
    return (
        _with_markup(pages)
        .select("page_id", "brand_index", labels)
        .selectExpr(
            "page_id",
            "label_index",
            "label",
            "label_index = brand_index AS is_selected",
        )
    )


def compute_facet_coverage(pages: DataFrame) -> DataFrame:
    """Compute, per run, the share of available brands selected and the number of pages not scrolled to the end."""
    run_keys = ("keyword", "run_time")
    return (
        _with_markup(pages)
        .withColumn("unfinished", F.size(find_all("markup", *FULL_PROGRESS_BAR)) == 0)
        .select(
            *run_keys,
            "brand_index",
            "unfinished",
            F.posexplode_outer(_extract_brand_labels()).alias("place", "label"),
        )
        # Count each page once: on its first label, or on its null row if it has no labels.
        .withColumn("is_page", F.expr("coalesce(place, 0) = 0"))
        .groupBy(*run_keys, "label")
        .agg(
            F.expr("count_if(is_page) AS pages"),
            F.expr("count_if(is_page AND unfinished) AS unfinished"),
            F.expr("bool_or(place = brand_index) AS ticked"),
        )
        .groupBy(*run_keys)
        .agg(
            F.expr("sum(pages) AS page_count"),
            F.expr("count(label) AS brands_offered"),
            F.expr("count_if(ticked) AS brands_captured"),
            F.expr("try_divide(count_if(ticked), count(label)) AS coverage"),
            F.expr("sum(unfinished) AS unfinished_pages"),
        )
    )


def _with_markup(pages: DataFrame) -> DataFrame:
    return repartition_small_input(pages).withColumn(
        "markup", tidy_markup(F.coalesce("html", F.lit("")), _TAG_ELEMENTS)
    )


def _with_part_lists(pages: DataFrame) -> DataFrame:
    sizes_sql = ", ".join(f"size({name})" for name in CARD_PARTS)
    status_sql = f"""
        CASE WHEN html IS NULL THEN 'no_html'
             WHEN size(title) = 0 THEN 'empty'
             WHEN least({sizes_sql}) < size(title) THEN 'short'
             WHEN greatest({sizes_sql}) > size(title) THEN 'surplus'
             ELSE 'aligned'
        END"""
    part_lists = {name: find_all("markup", *path) for name, path in CARD_PARTS.items()}
    return (
        _with_markup(pages)
        .withColumns(part_lists)
        .withColumn("status", F.expr(status_sql))
    )


def _find_label_elements() -> Column:
    return find_all(find_first("markup", BRAND_PANEL), BRAND_LABEL)


def _extract_brand_labels() -> Column:
    return F.transform(_find_label_elements(), text)


def _parse_cards(
    pages: DataFrame, cards: Column, shop_url: str, *extra_columns: str
) -> DataFrame:
    """Explode ``cards`` into one row per card and parse its fields. A page without cards keeps a single row."""
    page_columns = ("page_id", "keyword", "brand_index", "run_time", *extra_columns)
    selected_label = text(F.get(_find_label_elements(), F.col("brand_index")))
    with_cards = pages.select(
        *page_columns,
        "html",
        cards.alias("cards"),
        F.coalesce(selected_label, F.lit(UNKNOWN_BRAND)).alias("brand"),
        format_timestamp("run_time").alias("create_time"),
    )
    # Null out the HTML before exploding, or a task would hold a copy of the whole page for every card.
    with_cards = with_cards.withColumn(
        "html", F.expr("if(size(cards) > 0, NULL, html)")
    )
    stars = first_capture(
        trimmed_text(find_first("card.rating", *STARS_TEXT)), STARS_PATTERN
    )
    return with_cards.select(
        "*", F.posexplode_outer("cards").alias("card_no", "card")
    ).select(
        *page_columns,
        "html",
        "card_no",
        "brand",
        get_attribute("card.article", "id").alias("sku_id"),
        trimmed_text(find_first("card.title", ElementSelector("h3"))).alias("product"),
        trimmed_text(find_first("card.price", ElementSelector("p"))).alias("price"),
        first_capture(
            text(find_first("card.rating", *REVIEWS_TEXT)), REVIEWS_PATTERN
        ).alias("ratings"),
        F.replace(stars, F.lit(" sur "), F.lit("/")).alias("stars"),
        "create_time",
        F.concat(
            F.lit(shop_url),
            get_attribute(find_first("card.title", ElementSelector("a")), "href"),
        ).alias("url"),
        get_attribute("card.image", "src").alias("img_url"),
        text(find_first("card.size", *SIZE_TEXT)).alias("base_size"),
        F.lit(DATA_SOURCE).alias("data_source"),
    )
