"""Build the core analysis tables from a shared set of inputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastledger.functions.channels import CHANNELS
from roastledger.models import two_stage
from roastledger.operators.months import monthly_totals
from roastledger.operators.sizing import materialize
from roastledger.plans import customers, matching, series, skus
from roastledger.plans.catalog import describe_products, list_products
from roastledger.plans.revisions import apply_delivery
from roastledger.plans.sales import (
    analysed_lines,
    build_fact,
    select_channel,
    split_channels,
)
from roastledger.plans.summaries import monthly_summaries, summarise_totals
from roastledger.plans.totals import total_lines, join_unit_weights
from roastledger.settings import DEFAULTS, Settings
from roastledger.sources.feeds import (
    CUSTOMERS,
    SKU_DETAIL,
    SKU_HEADER,
    SKU_LIST,
    TRANSACTIONS,
    Feed,
    InputError,
)
from roastledger.sources.inputs import read_input
from roastledger.sources.parallel import run_concurrently, parallel_map


class SalesAnalysis:
    """Analysis tables as DataFrame properties, each built lazily from only the inputs it needs.

    Pass a precomputed `dimension`, `fact` or `totals` to avoid rebuilding it.
    """

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[Feed], DataFrame],
        settings: Settings = DEFAULTS,
        dimension: DataFrame | None = None,
        fact: DataFrame | None = None,
        totals: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self._read = cache(read)
        self._given_dimension = dimension
        self._given_fact = fact
        self._given_totals = totals

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str | None, settings: Settings = DEFAULTS
    ) -> SalesAnalysis:
        """Read inputs from `<folder>/<table>.parquet`, `<feed>.csv` or the paths in `settings`."""
        return cls(
            spark, lambda feed: read_input(spark, folder, feed, settings), settings
        )

    @classmethod
    def from_frames(
        cls, spark: SparkSession, settings: Settings = DEFAULTS, **frames: DataFrame
    ) -> SalesAnalysis:
        """Create an analysis from input DataFrames keyed by feed name."""

        def read(feed: Feed) -> DataFrame:
            if feed.name not in frames:
                raise InputError(f"No DataFrame was given for {feed.name}")
            return feed.check(frames[feed.name])

        return cls(spark, read, settings)

    def using(
        self,
        dimension: DataFrame | None = None,
        fact: DataFrame | None = None,
        totals: DataFrame | None = None,
    ) -> SalesAnalysis:
        """Return an analysis with the same inputs and settings and the given precomputed tables."""
        return SalesAnalysis(
            self.spark, self.input, self.settings, dimension, fact, totals
        )

    def with_attributes(self, *attributes: str) -> SalesAnalysis:
        """Return an analysis that joins only these dimension attributes to the sales lines.

        The dimension's size is checked before the join, so pruning columns lets several times
        as many SKUs fit under the broadcast threshold.
        """
        if self._given_fact is not None:
            return self
        return self.using(
            self._dimension_for_lines.select("sku", "unit_lbs", *attributes)
        )

    def with_deliveries(self, deliveries: Mapping[Feed, DataFrame]) -> SalesAnalysis:
        """Return an analysis of the raw inputs with the incoming deliveries applied."""

        def read(feed: Feed) -> DataFrame:
            if feed not in deliveries:
                return self.input(feed)
            return apply_delivery(feed, self.input(feed), deliveries[feed])

        return SalesAnalysis(self.spark, read, self.settings)

    def input(self, feed: Feed) -> DataFrame:
        """Return a raw input, loading and validating it on first access."""
        return self._read(feed)

    def inputs(self, *feeds: Feed) -> list[DataFrame]:
        """Load and validate several inputs concurrently."""
        return parallel_map(self.spark, self.input, feeds)

    @cached_property
    def _products(self) -> DataFrame:
        return materialize(list_products(self.input(SKU_HEADER)))

    @cached_property
    def catalog(self) -> DataFrame:
        """One row per product key."""
        return describe_products(
            self._products, self.input(SKU_DETAIL), self.settings.rules
        )

    @cached_property
    def _keyed_skus(self) -> DataFrame:
        """Listed SKUs with product keys. Also builds the catalog, which downstream steps need."""
        key_args = (self.input(SKU_LIST), self._products, self.settings.rules)
        keyed_skus, _ = run_concurrently(
            self.spark,
            lambda: materialize(skus.assign_keys(*key_args)),
            lambda: self.catalog,
        )
        return keyed_skus

    @cached_property
    def product_keys(self) -> DataFrame:
        """One row per product key in the SKU list, including undocumented keys."""
        return skus.describe_keys(self._keyed_skus, self.catalog, self.settings.rules)

    @cached_property
    def decoded_skus(self) -> DataFrame:
        """One row per listed SKU, including all intermediate decoding columns."""
        self.inputs(SKU_HEADER, SKU_DETAIL, SKU_LIST)
        return skus.decode_skus(
            self._keyed_skus, self.product_keys, self.settings.rules
        )

    @cached_property
    def dimension(self) -> DataFrame:
        """One row per listed SKU: its attributes, package weight and product key."""
        if self._given_dimension is not None:
            return self._given_dimension
        return self.decoded_skus.select(*skus.DIMENSION_COLUMNS, "sku_index")

    @cached_property
    def _dimension_for_lines(self) -> DataFrame:
        """The SKU dimension, built only after the transactions input passes validation."""
        if self._given_dimension is None and self._given_totals is None:
            self.inputs(SKU_HEADER, SKU_DETAIL, SKU_LIST, TRANSACTIONS)
        return self.dimension

    @cached_property
    def weighed_skus(self) -> DataFrame:
        """Listed SKUs with their unit weights, from the source that is cheapest to compute."""
        if self._given_dimension is not None:
            return self._given_dimension
        return skus.with_unit_weights(self.input(SKU_LIST), self.settings.rules)

    @cached_property
    def marked_lines(self) -> DataFrame:
        """Cleaned sales lines in the date window, flagged as matched or unmatched."""
        lines = self.input(TRANSACTIONS)
        return matching.match_lines(lines, self.weighed_skus, self.settings.window)

    @cached_property
    def coverage(self) -> DataFrame:
        """Single-row join coverage: total, matched and unmatched lines and percent matched."""
        if (counts := self._given_totals) is None:
            lines = analysed_lines(self.input(TRANSACTIONS), self.settings.window)
            counts = lines.groupBy("sku").agg(F.count("*").alias("lines"))
        listing_counts = matching.count_listings(self.weighed_skus)
        return matching.join_coverage(counts.join(listing_counts, "sku", "left"))

    @cached_property
    def totals(self) -> DataFrame:
        """The analysed sales lines aggregated by SKU, month and channel."""
        if self._given_totals is not None:
            return self._given_totals
        return total_lines(self.input(TRANSACTIONS), self.settings.window)

    @cached_property
    def fact(self) -> DataFrame:
        """The sales fact table, with one row per sales line and matching SKU list entry."""
        if self._given_fact is not None:
            return self._given_fact
        dimension = self._dimension_for_lines
        return build_fact(self.input(TRANSACTIONS), dimension, self.settings.window)

    @cached_property
    def sales(self) -> DataFrame:
        """The fact rows that belong to a channel."""
        return split_channels(self.fact)

    def channel(self, name: str) -> DataFrame:
        """Return the fact rows for `b2c`, `b2b` or `retail`."""
        return select_channel(self.fact, name)

    @cached_property
    def summaries(self) -> DataFrame:
        """Monthly pounds and mean price per pound by channel and product attributes."""
        if self._given_fact is not None:
            return monthly_summaries(self.sales)
        return summarise_totals(*self._beside_dimension(lambda: self.totals)).drop(
            "fact_rows"
        )

    @cached_property
    def customer_growth(self) -> DataFrame:
        """New and cumulative customers per month."""
        first_seen = customers.first_sightings(
            self.input(CUSTOMERS), self.settings.window
        )
        return customers.customer_growth(first_seen)

    @cached_property
    def wholesale_series(self) -> DataFrame:
        """Monthly b2b pounds joined with the cumulative customer count."""
        return series.join_pounds_and_customers(
            self._monthly_lbs("b2b"), self.customer_growth
        )

    @cached_property
    def wholesale_forecast(self) -> DataFrame:
        """Predicted b2b pounds for each month of the forecast year."""
        return two_stage.forecast(self.wholesale_series, self.settings)

    @cached_property
    def origin_series(self) -> DataFrame:
        """Monthly pounds by channel and origin."""
        monthly = self._monthly_lbs(keys=series.ORIGIN_SERIES)
        return series.origin_series(monthly, self.settings.window)

    def _monthly_lbs(
        self, channel: str | None = None, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Sum monthly pounds for one or all channels, using totals unless `fact` was provided."""
        if self._given_fact is not None:
            return monthly_totals(
                self.channel(channel) if channel else self.sales, "lbs", keys
            )
        columns = ("sku", "month_end", "channel", "quantity")
        join_inputs = self._beside_dimension(
            lambda: self._channel_totals(channel).select(*columns)
        )
        return monthly_totals(join_unit_weights(*join_inputs), "lbs", keys, "month_end")

    def _channel_totals(self, channel: str | None) -> DataFrame:
        """Return channel totals, pushing a single-channel filter down to the scan if possible."""
        if channel is None or self._given_totals is not None:
            return self.totals.where(F.col("channel").isin(channel or list(CHANNELS)))
        return total_lines(
            select_channel(self.input(TRANSACTIONS), channel), self.settings.window
        )

    def _beside_dimension(self, totals: Callable[[], DataFrame]) -> list[DataFrame]:
        """Return totals and dimension, aggregating while the dimension's small jobs run."""
        if self._given_dimension is not None or self._given_totals is not None:
            return [totals(), self.dimension]
        self.inputs(SKU_HEADER, SKU_DETAIL, SKU_LIST, TRANSACTIONS)
        return run_concurrently(
            self.spark, lambda: materialize(totals()), lambda: self.dimension
        )
