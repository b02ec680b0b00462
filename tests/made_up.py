"""Test data builders. All data is synthetic, including the deliberately malformed texts, pages and JSON lines."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfwatch.schemas import RECORD, RECORD_KEYS, TABLES

BASE_DATE = datetime(2025, 1, 1)

_DEFAULTS = {
    "batch_id": 1,
    "page_id": 1,
    "brand_index": 0,
    "fk_brand_id": 1,
    "fk_sku_id": 1,
    "keyword": "thé",
    "brand": "Acme",
    "sku_id": "A",
    "product": "Thé vert",
    "create_time": "2025-04-01 10:00:00",
    "url": "https://www.shop.example/p/a",
    "img_url": "https://img.shop.example/a.jpg",
    "data_source": "scrapping",
    "historical_price": 100,
    "created": BASE_DATE,
    "updated": BASE_DATE,
    "run_time": BASE_DATE,
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build the named table in Arrow. Omitted required columns get defaults, and ids are numbered from 1."""
    price = "1,00 €" if name == "raw_listings" else 100
    filled_rows = [
        _DEFAULTS | {"id": row_id, "price": price} | row
        for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(filled_rows, schema=to_arrow_schema(TABLES[name]))


def make_df(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, list(rows)), TABLES[name])


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path)


def json_line(more: str = "") -> str:
    """Return a valid landing record as a JSON line, with ``more`` inserted before the closing brace."""
    return (
        '{"KeyWord": "k", "Brand": "b", "SKU_ID": "A", "Product": "p", "Price": "1,00", '
        f'"Create": "2025-06-15 08:00:00", "url": "u", "img_url": "i", "source": "s"{more}}}'
    )


def card(
    sku_id: str = "A",
    name: str = "Thé",
    price: str = "1,00 €",
    without: str = "",
    extra: str = "",
) -> str:
    """Return the HTML for a product card, omitting the part named by ``without``, if any."""
    parts = {
        "id": f' id="{sku_id}"',
        "image": f'<div class="product-card-image"><img alt="" data-src="lazy" src="/{sku_id}.jpg?a&amp;b"></div>',
        "href": f' href="/p/{sku_id}"',
        "rating": '<div class="main-layout__rating"><a href="#"><span>Note de 4,5 sur 5</span></a>'
        "<div><p>(12)</p></div></div>",
        "size": '<div class="ds-product-card-refonte__shimzone--small"><p> 250&nbsp;g</p></div>',
        "price": f'<div class="product-price__amount product-price__amount--main"><p>{price}</p></div>',
        without: "",
    }
    return (
        '<li class="product-grid-item"><article data-id="x"{id}>{image}'
        '<div class="main-layout__infos"><div class="main-layout__infos-product">'
        '<div class="ds-product-card__shimzone--large x ds-product-card__title"><a{href}><h3>{name}</h3></a></div>'
        "{rating}</div>{size}</div>{price}{extra}</article></li>"
    ).format(name=name, extra=extra, **parts)


def page(
    *cards: str,
    brands: tuple[str, ...] = ("Acme", " B &amp; <b>C</b>"),
    progress: int = 100,
) -> str:
    def render_filter_panel(title: str, labels: tuple[str, ...]) -> str:
        options = (
            f'<div><span class="filters-checkbox__option__label">{label}</span></div>'
            for label in labels
        )
        return f'<div aria-label="{title}">{"".join(options)}</div>' if labels else ""

    return (
        f"<html><script>x='{card('S')}'</script><body>{render_filter_panel('Livraison', ('Retrait',))}{render_filter_panel('Marque', brands)}"
        f'<!-- {card("C")} --><ul>{"".join(cards)}</ul>{render_filter_panel("Prix", ("Bas",))}<div class="pagination__bar-bg">'
        f'<div style="width: {progress}%;"></div></div><div style="width: 100%;"></div></body></html>'
    )


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write small tables sampled from low-cardinality values to produce ties, duplicates, edge cases and hot keys."""
    rng = random.Random(seed)
    pick = rng.choice
    sku_ids = [
        "",
        "a",
        "A",
        "a ",
        "007",
        "7",
        "é",
        "\U0001f375",
        "￮",
        *(f"c{n}" for n in range(40)),
    ]
    keywords = ["thé", "thé", "thé", "Thé", "café", "", "riz"]
    brands = [
        "Acme",
        "ACME",
        "Acmé",
        "A.C.M.E.",
        "Not Found",
        "",
        "---",
        "ﬁn²",
        "fin2",
        "Bob",
        "Bob ",
    ]
    prices = [
        0,
        1,
        50,
        80,
        90,
        90,
        100,
        100,
        100,
        101,
        110,
        200,
        301,
        65_535,
        65_536,
        200_000,
        2**31 - 1,
        -5,
    ]
    rating_counts = [None, None, 0, 1, 5, 5, 20, 70_000, -3]
    stars = [None, "", "4,5/5", "4.25/5", "5/5", "5,1/5", "3/5 ", "0/5"]
    sizes = [
        None,
        "",
        "500 g",
        "6 x 33 cL",
        "lot de 2\xa0x\xa01,5 KG\n",
        "0 g",
        "1.2.3l",
        "5 g environ",
        "x2ml",
    ]
    boundaries = [
        datetime(2025, 1, 15),
        datetime(2025, 3, 1),
        datetime(2025, 3, 30, 2, 30),
        datetime(2024, 8, 31),
    ]
    offsets = [
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(seconds=-1),
        timedelta(days=-30),
        timedelta(days=-9),
    ]
    offsets += [timedelta(days=-30, minutes=minutes) for minutes in (-1, 1, 61)]
    timestamps = [boundary + offset for boundary in boundaries for offset in offsets]

    def make_sku_id() -> str:
        return "hot" if rng.random() < 1 / 3 else pick(sku_ids)

    def make_product_name() -> str:
        words = rng.sample(
            ["Thé", "vert", "bio", "menthe", "vrac", "doux"],
            pick([0, 1, 4, 4, 5, 5, 6]),
        )
        return pick([" ", "\t", "  "]).join(words)

    def sample_ids(count: int) -> list[int]:
        return rng.sample(range(-3, 3 * count), count)

    def make_record() -> dict:
        fields = {
            "keyword": pick(keywords),
            "brand": pick([*brands, "New", "new"]),
            "sku_id": pick(
                [make_sku_id(), make_sku_id(), make_sku_id(), f"new{rng.randrange(8)}"]
            ),
            "product": pick(
                ["Thé vert", "Thé vert", "thé vert", "", make_product_name()]
            ),
            "price": pick(
                [f"{abs(pick(prices)) / 100:.2f} €"] * 12
                + ["3 €", "3,5\xa0€", "", "9" * 11, "３ €"]
            ),
            "ratings": pick(
                [None, "0", "5", "5", "+5", "-3", "70000"] * 3
                + ["", " 5", "5\n", "2147483648"]
            ),
            "stars": pick(stars),
            "create_time": pick(
                [f"{pick(timestamps):%Y-%m-%d %H:%M:%S}"] * 20
                + ["2025-02-30 10:00:00", "2025-1-1"]
            ),
            "url": pick(["u1", "u2"]),
            "img_url": pick(["i1", "i1", ""]),
            "base_size": pick([*sizes[:3], "0,45 kg"]),
            "data_source": "scrapping",
        }
        return fields | ({pick(RECORD.names): None} if rng.random() < 0.1 else {})

    def make_landing_line() -> str:
        line = json.dumps(
            dict(zip(RECORD_KEYS, make_record().values(), strict=True)),
            ensure_ascii=pick([True, False]),
        )
        return pick(
            [line] * 8
            + [
                line[:-1],
                f"{line} x",
                f"[{line}]",
                "",
                " \t",
                "{}",
                "null",
                "INFO done",
            ]
        )

    def make_result_page() -> str | None:
        omitted_parts = [""] * 12 + ["id", "image", "href", "rating", "size", "price"]
        extras = [""] * 9 + ['<div class="product-card-image"><img src="second"></div>']
        extras += [
            f'<div class="product-price__amount product-price__amount--old"><p>{pick(prices)}</p></div>'
        ] * 4
        names = ["Thé", "\n <b>Riz</b> &lt;bio&gt;&nbsp;", ""]
        cards = [
            card(
                make_sku_id(),
                pick(names),
                pick(["1,50 €", "?"]),
                pick(omitted_parts),
                pick(extras),
            )
            for _ in range(4)
        ]
        html = page(
            *cards[: rng.randrange(5)],
            brands=tuple(brands[: rng.randrange(4)]),
            progress=pick([10, 100]),
        )
        return pick([html] * 9 + [None])

    brand_rows = [{"id": id_, "brand": pick(brands)} for id_ in sample_ids(14)]
    sku_rows = [
        {
            "id": id_,
            "fk_brand_id": pick(
                [brand_rows[0]["id"]] * 3 + [pick(brand_rows)["id"]] * 2 + [999]
            ),
            "sku_id": make_sku_id(),
            "keyword": pick(keywords),
            "product": make_product_name(),
            "url": pick(["", "u1", *[f"u{rng.randrange(300)}"] * 12]),
            "img_url": pick(["", "x/placeholder.png", f"i{rng.randrange(90)}"]),
            "base_size": pick(sizes),
            "created": pick(timestamps[:4]),
        }
        for id_ in sample_ids(90)
    ]

    def make_child_rows(
        count: int, products: list[dict], **value_pools: list
    ) -> list[dict]:
        rows = []
        for id_ in sample_ids(count):
            product = products[0] if rng.random() < 1 / 3 else pick(products)
            join_keys = {
                "sku_id": product["sku_id"],
                "fk_sku_id": pick([product["id"]] * 19 + [-99]),
            }
            audit_fields = {
                "created": pick(timestamps),
                "updated": pick(timestamps[:3]),
            }
            rows.append(
                {"id": id_}
                | join_keys
                | audit_fields
                | {column: pick(pool) for column, pool in value_pools.items()}
            )
        return rows

    history = make_child_rows(
        900,
        sku_rows[:70],
        historical_price=prices,
        historical_ratings=rating_counts,
        historical_stars=stars,
    )
    records = [
        make_record() | {"batch_id": pick([-1, 2, 3, 5, 8, 2**40])} for _ in range(600)
    ]
    records += records[:40] + [
        row | {"batch_id": 9} for row in records + records[:40] if row["batch_id"] == 3
    ]
    tables = {
        "brands": brand_rows,
        "skus": sku_rows,
        "sku_prices": make_child_rows(200, sku_rows, price=prices),
        "sku_ratings": make_child_rows(
            200, sku_rows, ratings=rating_counts, stars=stars
        ),
        "sku_history": [
            row
            for row in history
            if not (row["sku_id"].startswith("c1") and row["created"] > BASE_DATE)
        ],
        "raw_listings": records,
        "search_keywords": [{"keyword": keyword} for keyword in ("thé", "café", "vin")],
        "landing_lines": [
            {"batch_id": n % 3, "line_no": n, "json_text": make_landing_line()}
            for n in range(150)
        ],
        "result_pages": [
            {
                "page_id": id_,
                "brand_index": pick([-1, 0, 1, 2]),
                "run_time": pick(timestamps),
                "html": make_result_page(),
            }
            for id_ in sample_ids(60)
        ],
    }
    for table, rows in tables.items():
        write_table(output_dir / f"{table}.parquet", table, rows)
