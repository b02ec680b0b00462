"""Product and brand market shares per keyword, with revenue estimated as review count times price."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.revenue import percentage, revenue_index
from shelfwatch.functions.times import (
    month_start,
    descending_time_key,
    time_literal,
    year_month,
)
from shelfwatch.operators.groups import union_by_name, with_group_aggregates
from shelfwatch.operators.ordered import total, with_running_aggregates
from shelfwatch.plans.catalog.current import with_brand_name
from shelfwatch.plans.history.observations import closing_values, previous_month_value
from shelfwatch.schemas import TABLES
from shelfwatch.sources.database import Database
from shelfwatch.sources.scratch import materialize
from shelfwatch.sources.store import Store, make_timestamped_write_id

REPORT_TABLES = ("skus", "sku_ratings", "sku_prices")


def compute_product_revenues(
    skus: DataFrame, ratings: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute ``revenue_index`` per SKU and stored price, excluding products that lack a price or a rating row.

    Deduplication prefers the latest product row, then the lowest keyword and name, then the highest review count.
    Ratings and prices are deduplicated first to avoid join fan-out.
    """
    max_review_counts = ratings.groupBy(F.expr("fk_sku_id AS id")).agg(
        F.expr("max(coalesce(ratings, 0)) AS ratings")
    )
    distinct_prices = prices.selectExpr("fk_sku_id AS id", "price").distinct()
    dedup_order = F.struct(
        descending_time_key("created"),
        "keyword",
        "product",
        F.expr("-bigint(ratings)"),
        "id",
        "ratings",
        "fk_brand_id",
    )
    return (
        skus.join(max_review_counts, "id")
        .join(distinct_prices, "id")
        .groupBy("sku_id", "price")
        .agg(F.min(dedup_order).alias("best"))
        .select(
            "best.keyword",
            "sku_id",
            "best.product",
            "best.ratings",
            "price",
            "best.fk_brand_id",
        )
        .withColumn("revenue_index", revenue_index())
    )


def with_market_share(
    df: DataFrame, spread_by: Sequence[str], market: Sequence[str] = ("keyword",)
) -> DataFrame:
    """Add the ``total_revenue`` of each row's market and the row's percentage share as ``proportion``."""
    with_totals = with_group_aggregates(
        df, market, spread_by, total_revenue=F.sum("revenue_index")
    )
    return with_totals.withColumn(
        "proportion", percentage("revenue_index", "total_revenue")
    )


def build_share_report(
    skus: DataFrame, ratings: DataFrame, prices: DataFrame, report_time: datetime
) -> DataFrame:
    """Compute each product's market share within its keyword, timestamped with ``report_time``."""
    shares = with_market_share(
        materialize(compute_product_revenues(skus, ratings, prices)),
        spread_by=["sku_id", "price"],
    )
    return shares.withColumn("created", time_literal(report_time)).select(
        *TABLES["market_share"].names
    )


def publish_report(store: Store, report_time: datetime) -> DataFrame:
    """Append the report to ``market_share`` and return its rows. The write is idempotent per ``report_time``."""
    table = store.table("market_share")
    write_id = make_timestamped_write_id("report", report_time)
    if not table.has_write(write_id):
        table.append(
            build_share_report(*store.read_all(*REPORT_TABLES), report_time), write_id
        )
    return table.written_by(write_id)


def publish_report_to_database(database: Database, report_time: datetime) -> None:
    """Build the report from a database's catalog tables and append it to its ``market_share`` table.

    The write is idempotent per ``report_time``. The table is created if it doesn't exist.
    """
    write_id = make_timestamped_write_id("report", report_time)
    if database.has_write(write_id):
        return
    skus = database.read(
        "skus", "id", "fk_brand_id", "sku_id", "keyword", "product", "created"
    )
    ratings = database.read("sku_ratings", "fk_sku_id", "ratings")
    prices = database.read("sku_prices", "fk_sku_id", "price")
    database.create("market_share")
    with database.inserting(
        "market_share", build_share_report(skus, ratings, prices, report_time)
    ) as statement:
        database.execute_once(write_id, statement)


def compute_share_changes(
    previous_report: DataFrame, current_report: DataFrame
) -> DataFrame:
    """Return each SKU's share of a keyword in two reports and the change in percentage points.

    Shares are summed across a SKU's prices. The share is 0 if a report lacks the SKU or its keyword had no revenue.
    """
    combined = union_by_name(
        [
            previous_report.selectExpr(
                "keyword", "sku_id", "coalesce(proportion, 0) AS earlier"
            ),
            current_report.selectExpr(
                "keyword", "sku_id", "coalesce(proportion, 0) AS later"
            ),
        ]
    )
    return (
        combined.groupBy("keyword", "sku_id")
        .agg(
            F.expr("count(earlier) = 0 AS is_new"),
            F.expr("coalesce(sum(earlier), 0) AS previous_proportion"),
            F.expr("coalesce(sum(later), 0) AS proportion"),
        )
        .withColumn("change_points", F.expr("proportion - previous_proportion"))
    )


def get_top_products(revenues: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` rows per keyword by revenue from the output of ``compute_product_revenues``.

    Each task shuffles only its local top rows for the ranking.
    """
    revenues = materialize(revenues)
    rank_window = Window.partitionBy("keyword").orderBy(
        F.desc("revenue_index"), "sku_id", "price"
    )
    totals = revenues.groupBy("keyword").agg(
        F.sum("revenue_index").alias("total_revenue")
    )
    return (
        revenues.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .withColumn("revenue_so_far", F.sum("revenue_index").over(rank_window))
        .join(totals, "keyword")
        .select(
            *(
                "keyword",
                "place",
                "sku_id",
                "product",
                "price",
                "ratings",
                "revenue_index",
            ),
            percentage("revenue_index", "total_revenue").alias("proportion"),
            percentage("revenue_so_far", "total_revenue").alias(
                "cumulative_proportion"
            ),
        )
    )


def compute_brand_shares(revenues: DataFrame, brands: DataFrame) -> DataFrame:
    """Aggregate ``compute_product_revenues`` output by brand name and rank within each keyword. Ties share a rank."""
    ranked = with_group_aggregates(
        _rank_brands(revenues, brands),
        ["keyword", "revenue_index"],
        ["brand"],
        share_rank=F.min("place"),
    )
    return ranked.selectExpr(
        "keyword",
        "brand",
        "sku_count",
        "revenue_index",
        "proportion",
        "int(share_rank) AS share_rank",
    )


def compute_market_concentration(revenues: DataFrame, brands: DataFrame) -> DataFrame:
    """Compute each keyword's top brand, top-three share, Herfindahl index and brand count to reach 80% of revenue."""
    reaches_80_percent = "5 * CAST(revenue_ahead + revenue_index AS DECIMAL(19)) >= 4 * CAST(total_revenue AS DECIMAL(19))"
    metrics = {
        "leader": "max(if(place = 1, brand, NULL))",
        "top_three_proportion": "sum(if(place <= 3, proportion, 0))",
        "hhi": "sum(proportion * proportion)",
        "brands_for_80": f"min(if({reaches_80_percent}, place, NULL))",
    }
    return (
        _rank_brands(revenues, brands)
        .groupBy("keyword", "total_revenue")
        .agg(
            F.count("*").alias("brand_count"),
            *(
                F.expr(f"if(total_revenue > 0, {expr}, NULL) AS {name}")
                for name, expr in metrics.items()
            ),
        )
        .select("keyword", "brand_count", "total_revenue", *metrics)
    )


def compute_monthly_brand_shares(
    brands: DataFrame, skus: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute each brand's share per keyword and month, using each product's last observation in that month."""
    products = (
        closing_values(
            history,
            "fk_sku_id",
            month_start("created").alias("month"),
            "ratings",
            "price",
        )
        .withColumnRenamed("fk_sku_id", "id")
        .join(with_brand_name(skus, brands), "id")
    )
    monthly_revenues = products.groupBy("keyword", "brand", "month").agg(
        F.count("*").alias("product_count"),
        F.sum(revenue_index()).alias("revenue_index"),
    )
    return with_market_share(
        materialize(monthly_revenues), spread_by=["brand"], market=["keyword", "month"]
    ).select(
        "keyword",
        "brand",
        year_month("month").alias("year_month"),
        "product_count",
        "revenue_index",
        "proportion",
        previous_month_value("proportion", "keyword", "brand").alias(
            "previous_proportion"
        ),
    )


def _rank_brands(revenues: DataFrame, brands: DataFrame) -> DataFrame:
    """Compute revenue, share and rank (``place``) per keyword and brand.

    ``revenue_ahead`` is the cumulative revenue of all higher-ranked brands.
    """
    brand_revenues = (
        with_brand_name(materialize(revenues), brands, spread_by="sku_id")
        .groupBy("keyword", "brand")
        .agg(
            F.count_distinct("sku_id").alias("sku_count"),
            F.sum("revenue_index").alias("revenue_index"),
        )
    )
    revenue = F.col("revenue_index")
    return with_running_aggregates(
        brand_revenues,
        ["keyword"],
        [-revenue, "brand"],
        group_totals={"total_revenue": revenue},
        brands_ahead=total(F.lit(1)),
        revenue_ahead=total(revenue),
    ).withColumns(
        {
            "place": F.expr("brands_ahead + 1"),
            "proportion": percentage(revenue, "total_revenue"),
        }
    )
