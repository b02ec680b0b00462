"""Load a batch of listings into the catalog tables of a Parquet store."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.defaults import SHOP_URL
from shelfwatch.operators.groups import skew_safe_join, union_by_name
from shelfwatch.operators.hot_keys import is_hot_counted_now
from shelfwatch.operators.ids import get_max_id, with_surrogate_ids
from shelfwatch.operators.sizes import has_small_input, is_broadcastable
from shelfwatch.plans.catalog import changes
from shelfwatch.plans.catalog.summary import load_summary
from shelfwatch.plans.intake.admission import admit_pages, admit_records
from shelfwatch.schemas import CATALOG_TABLES, FOREIGN_KEYS
from shelfwatch.sources.inputs import read_input
from shelfwatch.sources.scratch import scratch_table
from shelfwatch.sources.store import Store, Table, make_timestamped_write_id

IngestFunction = Callable[[DataFrame, Store, str], DataFrame]

# Generated ids will never reach a foreign key beyond this limit, and starting above such a key could overflow.
_ID_IN_RANGE = f"id < {2**62}"


@dataclass(frozen=True)
class CatalogLoad:
    """An idempotent, incremental load of ingested ``listings``.

    Each table is written in one step under ``load_id``, and completed steps are skipped. Rerunning an
    interrupted load therefore resumes it, and rerunning a completed load is a no-op. Only rows for the
    SKUs in the batch are written, regardless of catalog size.
    """

    store: Store
    listings: DataFrame
    load_time: datetime
    load_id: str

    @classmethod
    def begin(
        cls,
        raw_df: DataFrame,
        store: Store,
        load_time: datetime,
        load_id: str | None = None,
        admit: IngestFunction = admit_records,
    ) -> CatalogLoad:
        """Ingest ``raw_df`` and create the load. A retry reuses the listings from the first attempt.

        ``admit`` is the ingest function for the input format: text records, saved pages or JSON lines. ``load_id``
        defaults to an id derived from ``load_time``. Reusing an id with different input raises an error.
        """
        load_id = load_id or make_timestamped_write_id("load", load_time)
        return cls(store, admit(raw_df, store, load_id), load_time, load_id)

    def run(self, tables: Collection[str] = tuple(CATALOG_TABLES)) -> CatalogLoad:
        """Write ``tables`` in dependency order. A failed step raises and leaves its table unchanged."""
        pending = [
            name
            for name in CATALOG_TABLES
            if name in tables and not self._table(name).has_write(self.load_id)
        ]
        if "brands" in pending:
            self._append(
                "brands",
                changes.find_new_brands(self.listings, self._before("brands")),
                ["brand"],
            )
        if "skus" in pending:
            existing_skus = self._relevant("skus", before=self.load_id)
            new_skus = changes.find_new_skus(
                self.listings, existing_skus, self.store.read("brands"), self._hot_codes
            )
            self._append("skus", new_skus, ["sku_id"])

        current_tables = {
            name: self._relevant(name, before=self.load_id)
            for name in pending
            if name in changes.CURRENT_VALUE_COLUMNS
        }
        if current_tables or "sku_history" in pending:
            with scratch_table(
                changes.aggregate_listed_codes(
                    self.listings, self._relevant("skus"), **current_tables
                )
            ) as sku_lookup:
                for name, existing in current_tables.items():
                    self._merge(name, existing, sku_lookup)
                if "sku_history" in pending:
                    history = changes.history_rows(
                        self.listings, sku_lookup, self._hot_codes
                    )
                    self._append("sku_history", history, ["listing_no"])
        return self

    def written(self, table_name: str) -> DataFrame:
        """Return the rows this load appended to the brand, product or history table."""
        return self._table(table_name).written_by(self.load_id)

    def summary(self) -> DataFrame:
        """Return row counts and value totals for the five tables before and after the completed load."""
        before = {name: self._before(name) for name in CATALOG_TABLES}
        after = {
            name: self._table(name).read_after(self.load_id) for name in CATALOG_TABLES
        }
        return load_summary(before, after, self.listings)

    def outcomes(self, table_name: str) -> DataFrame:
        """Return the price or rating table after the load, with each row's ``outcome``: inserted, updated or kept."""
        batch_skus = self.listings.selectExpr(
            "sku_id", "'updated' AS outcome"
        ).distinct()
        outcome = F.when(
            F.col("id") > self._highest_id(table_name), "inserted"
        ).otherwise(F.expr("nvl(outcome, 'kept')"))
        df = self._table(table_name).read_after(self.load_id)
        return skew_safe_join(df, batch_skus, ["sku_id"], spread_by=["id"]).select(
            *df.columns, outcome.alias("outcome")
        )

    @cached_property
    def _hot_codes(self) -> Column | None:
        """The hot-key predicate for ``sku_id``, computed once and shared by all steps of the load."""
        return (
            None
            if has_small_input(self.listings)
            else is_hot_counted_now(self.listings, ["sku_id"])
        )

    def _append(self, table_name: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        self._table(table_name).append(
            with_surrogate_ids(df, key_cols, above=self._highest_id(table_name)),
            self.load_id,
        )

    def _merge(
        self, table_name: str, existing: DataFrame, sku_lookup: DataFrame
    ) -> None:
        updates = changes.build_current_updates(
            table_name, existing, sku_lookup, self.load_time
        )
        new_rows = changes.build_current_inserts(
            table_name, self.listings, sku_lookup, self._hot_codes
        )
        inserts = with_surrogate_ids(
            new_rows, new_rows.columns, above=self._highest_id(table_name)
        )
        self._table(table_name).upsert(updates.unionByName(inserts), self.load_id)

    def _table(self, table_name: str) -> Table:
        return self.store.table(table_name)

    def _before(self, table_name: str) -> DataFrame:
        return self._table(table_name).read(before=self.load_id)

    def _relevant(self, table_name: str, before: str | None = None) -> DataFrame:
        """Read the table. If it is large and the batch is small, filter it to the batch's SKUs without a shuffle."""
        table = self._table(table_name)
        batch_skus = self.listings.select("sku_id")
        df = table.read(before)
        return (
            table.read(before, matching=batch_skus)
            if not has_small_input(df) and is_broadcastable(batch_skus)
            else df
        )

    def _on_disk(self, table_name: str) -> DataFrame:
        """Read the table like ``_before``, but include superseded row versions to avoid a join."""
        table = self._table(table_name)
        return table.read_paths(table.paths(before=self.load_id))

    def _highest_id(self, table_name: str) -> Column:
        """Return the high-water mark above which this load assigns ids.

        It also covers foreign keys, so that an orphaned row can't end up referencing a new row. Once a load has
        appended rows, they hold the maximum id, so later loads avoid scanning the full history.
        """
        last_appended = self._table(table_name).last_appended(before=self.load_id)
        if last_appended is not None:
            return get_max_id(last_appended)
        max_id = get_max_id(self._on_disk(table_name))
        if table_name not in FOREIGN_KEYS:
            return max_id
        foreign_key, child_tables = FOREIGN_KEYS[table_name]
        referenced_ids = union_by_name(
            self._on_disk(child).selectExpr(f"{foreign_key} AS id")
            for child in child_tables
        )
        # A literal enables predicate pushdown, so the Parquet reader skips row groups with no higher foreign key.
        max_id_literal = F.lit(
            self.store.spark.range(1, numPartitions=1).select(max_id).first()[0]
        )
        return F.greatest(
            max_id_literal,
            get_max_id(
                referenced_ids.filter(F.col("id") > max_id_literal).filter(_ID_IN_RANGE)
            ),
        )


def load_batch(
    raw_df: DataFrame,
    store: Store,
    load_time: datetime,
    load_id: str | None = None,
    admit: IngestFunction = admit_records,
) -> CatalogLoad:
    """Ingest ``raw_df`` and write brands, products, prices, ratings and history, creating missing tables."""
    return CatalogLoad.begin(raw_df, store, load_time, load_id, admit).run()


def load_saved_pages(
    path: str,
    store: Store,
    load_time: datetime,
    load_id: str | None = None,
    shop_url: str = SHOP_URL,
) -> CatalogLoad:
    """Load the pages scraped from ``shop_url`` and saved at ``path``. This is the scheduler's post-scrape entry point."""
    pages = read_input(store.spark, path, "result_pages")
    return load_batch(
        pages, store, load_time, load_id, partial(admit_pages, shop_url=shop_url)
    )
