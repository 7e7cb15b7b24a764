"""Build the prepared and feature tables: clean lines with row indexes, price and cadence features, and the churn label."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywatch.concurrency import locked_cached_property, run_concurrently
from staywatch.defaults import CHURN_THRESHOLD, REPORTING_DATE
from staywatch.functions.numbers import nested_literal, bisect_right, sum_where
from staywatch.functions.parsing import as_whole_number, named
from staywatch.operators import cadence, pricing, ranking
from staywatch.operators.cleaning import join_clients, filter_by_client_ids
from staywatch.operators.encoding import (
    CATEGORY_COLUMNS,
    FeatureEncoder,
    fit_encoder,
    get_numeric_feature_names,
)
from staywatch.operators.histories import (
    Histories,
    is_short_history,
    index_long_histories,
    index_short_histories,
)
from staywatch.operators.ledger import Ledger
from staywatch.operators.ordering import (
    get_history_sort_columns,
    add_ranges_from_counts,
    sort_transactions,
)
from staywatch.operators.skew import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    get_hot_key_hashes,
    join_group_summary,
    join_salted,
    keys_larger_than,
    get_largest_groups,
    materialize_hot_keys,
    make_unique_prefix,
)
from staywatch.sources.clients import ClientIds, client_ids_to_df
from staywatch.workspace import stage

# Columns that the feature table appends to each line, in output order.
FEATURE_COLUMNS = (
    "item_price",
    "mean_item_price",
    "median_item_price",
    "mean_order_freq",
    "median_order_freq",
    "unbiased_mean_price",
    "relative_price",
    "unbiased_client_specific_mean_price",
    "client_specific_relative_price",
    "days_since_last_order",
    "days_with_order",
    "order_count",
    "q100_order_freq",
    "churned",
)
_CLIENT_FEATURES = [name for name in FEATURE_COLUMNS if name in cadence.PROFILE_COLUMNS]

# Minimum lines per partition of the sorted table to justify more tasks than there are cores.
MIN_PARTITION_LINES = 100_000

# Above this many lines, a product has enough duplicate prices that pre-aggregating them justifies a shuffle.
POPULAR_LINES = 20_000

# Spark's size estimate for a product id plus three prices, and the maximum number of products whose prices are broadcast.
PRICE_BYTES = 40
BEST_SELLERS = 500_000


def add_features(
    lines: DataFrame,
    as_of: date | str = REPORTING_DATE,
    threshold: float = CHURN_THRESHOLD,
) -> DataFrame:
    """Append :data:`FEATURE_COLUMNS` to any table of sales lines, keeping every row.

    ``lines`` is scanned several times, so it should be materialized. Given a :class:`Ledger`,
    :class:`Preparation` computes the same features with fewer shuffles.
    """
    lines = lines.drop(*FEATURE_COLUMNS)
    profile = cadence.build_client_profile(lines, as_of, threshold).select(
        "client_id", *_CLIENT_FEATURES
    )
    features_df = pricing.client_weighted_mean_price(lines)
    prices = pricing.build_product_price_profile(lines, census=lines).drop(
        "n_lines", "n_priced"
    )
    features_df = join_group_summary(features_df, prices, pricing.PRODUCT_KEYS)
    features_df = _add_relative_prices(
        join_group_summary(features_df, profile, ["client_id"])
    )
    return features_df.select(*map(named, lines.columns), *FEATURE_COLUMNS)


class Preparation:
    """Builds the line-level tables of a dataset from its materialized client profiles and product prices.

    Clients with short histories need one shuffle by client, which every join and window reuses. The few
    histories too long for a single task are indexed once using range partitioning, then materialized.

    Use ``only`` to restrict a table to a subset of clients. The filter is applied before the shuffle,
    and the lines still get the same indexes and prices as in the full table.
    """

    def __init__(self, dataset: Ledger) -> None:
        self.ledger = dataset
        self._order = get_history_sort_columns(dataset.lines, dataset.clients)
        self._buyers = buyers = stage(dataset.buyers(), "buyers")
        self.profile = buyers.filter("is_clean").drop("is_clean")
        # Include buyers that cleaning drops, or a large one would skew the shuffle by client before being filtered out.
        self._large = materialize_hot_keys(
            buyers.filter(~is_short_history("order_count")).select("client_id")
        )
        self._ordinary, large_dataset = dataset.split(self._large)
        self._ordinary_lines = self._ordinary.candidate_lines
        self._large_lines = large_dataset and large_dataset.candidate_lines

    def numbered_lines(self, only: ClientIds | None = None) -> DataFrame:
        """Return the clean lines with ``index``, ``first`` and ``last``, in no particular order."""
        short_df = index_short_histories(
            self._by_client(self._short_lines(only)), self._order
        )
        histories = Histories(
            short_df, self._long_lines(only), self._long_steps, self._order
        )
        return histories.join(self._ranges).rows().select(*self._numbered_columns())

    def sorted_lines(self) -> DataFrame:
        """Return :meth:`numbered_lines` sorted by ``index``, shuffling the lines only once.

        The index range is split into equal partitions. Each short history is routed by client id to the
        partition containing its first index, then joined and indexed there. Long histories are already indexed.
        """
        total_lines = self.profile.agg(F.sum("order_count")).first()[0] or 0
        n_cores = self.profile.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            n_cores,
            min(
                get_shuffle_partitions(self.profile), total_lines // MIN_PARTITION_LINES
            ),
        )
        partition_size = total_lines // n_partitions + 1
        short_ranges = self._ranges.filter(is_short_history("order_count")).select(
            "client_id", "first", "last"
        )
        boundaries = sorted(
            short_ranges.groupBy(F.expr(f"first div {partition_size}"))
            .agg(F.min("client_id"))
            .collect()
        )
        boundary_index = bisect_right(
            [client_id for _, client_id in boundaries], F.col("client_id")
        )
        partition_id = nested_literal(
            [0, *(partition for partition, _ in boundaries)], "array<int>"
        )[boundary_index]
        lines = self._ordinary_lines.withColumn("_part", partition_id)
        clients = join_clients(self.ledger.clients, short_ranges).withColumn(
            "_part", partition_id
        )
        join_keys = ["_part", "client_id"]
        precomputed_cols = [
            name for name in (*clients.columns, "step") if name not in join_keys
        ]
        if (long_df := self._all_long_lines) is not None:
            long_df = (
                Histories(long_df.limit(0), long_df, self._long_steps)
                .join(self._ranges)
                .long
            )
            long_df = long_df.withColumn(
                "_part", F.expr(f"int((first + step) div {partition_size})")
            )
            long_df = long_df.select(
                *map(named, lines.columns),
                F.struct(*map(named, precomputed_cols)).alias("_known"),
            )
            lines = lines.unionByName(long_df, allowMissingColumns=True)

        lines, clients = (
            df.repartitionById(n_partitions, "_part") for df in (lines, clients)
        )
        joined_df = lines.join(
            clients, join_keys, "inner" if long_df is None else "left"
        )
        indexed_df = joined_df.withColumn(
            "step",
            F.row_number().over(Window.partitionBy(*join_keys).orderBy(*self._order))
            - 1,
        )
        if long_df is not None:
            indexed_df = indexed_df.withColumns(
                {
                    name: F.coalesce(F.col("_known")[name], named(name))
                    for name in precomputed_cols
                }
            )
            indexed_df = indexed_df.dropna(subset="first").sortWithinPartitions(
                "client_id", "step"
            )
        return indexed_df.select(*self._numbered_columns())

    def feature_histories(self, only: ClientIds | None = None) -> Histories:
        """Return the clean lines with their features, as one history per client."""
        columns = [
            *self._line_columns(),
            *FEATURE_COLUMNS,
            "step",
            F.col("order_count").alias("n_steps"),
        ]
        profile = self.profile.select("client_id", *_CLIENT_FEATURES)
        return self._featured(profile, only).transform(lambda df: df.select(*columns))

    def feature_table(self, only: ClientIds | None = None) -> DataFrame:
        """Return the indexed clean lines with their features."""
        ranges, _ = run_concurrently(
            self.profile.sparkSession, lambda: self._ranges, lambda: self._hot_products
        )
        return (
            self._featured(ranges, only)
            .rows()
            .select(*self._numbered_columns(), *FEATURE_COLUMNS)
        )

    def feature_extremes(self, before: date | None = None) -> DataFrame:
        """Return rows with the same numeric feature maxima as the feature table, without sorting any lines.

        Client and product features come from the materialized summaries, and the rest from an aggregation by
        client and product. For short histories, that aggregation and the join to clean clients share one shuffle.
        ``before`` keeps only rows with an earlier order date. Their features are still computed from all lines.
        """
        lines = self.ledger.candidate_lines.drop(*FEATURE_COLUMNS)
        price = F.col("item_price")
        line_cols, client_cols = (
            list(map(named, get_numeric_feature_names(df)))
            for df in (lines, self.ledger.clients)
        )

        def build_extreme_aggs(condition: Column) -> list[Column]:
            maxima = [
                F.max(F.when(condition, named(name))).alias(name)
                for name in get_numeric_feature_names(lines)
            ]
            # Keep the minimum too: if the mean price is negative, the lowest unit price gives the highest relative price.
            return [
                *maxima,
                F.array(
                    F.min(F.when(condition, price)), F.max(F.when(condition, price))
                ).alias("item_price"),
            ]

        def aggregate_by_client_product(df: DataFrame) -> DataFrame:
            grouped = pricing.item_price(df.drop(*FEATURE_COLUMNS)).groupBy(
                *pricing.CLIENT_PRODUCT_KEYS
            )
            in_period = _is_before(before, "date_order")
            client_price = pricing.weighted_price().alias(pricing.CLIENT_PRICE_COLUMN)
            return grouped.agg(
                *build_extreme_aggs(in_period),
                client_price,
                F.bool_or(in_period).alias("_counted"),
            ).filter("_counted")

        clean_ids = self.profile.select("client_id")
        client_products = aggregate_by_client_product(
            self._ordinary_lines.repartition("client_id")
        ).join(clean_ids, "client_id")
        if self._large_lines is not None:
            client_products = client_products.unionByName(
                join_group_summary(
                    aggregate_by_client_product(self._large_lines),
                    clean_ids,
                    ["client_id"],
                )
            )
        client_products = pricing.client_relative_price(
            client_products.withColumn("item_price", F.explode(price))
        )
        client_price_aggs = [
            F.max(name).alias(name)
            for name in (pricing.CLIENT_PRICE_COLUMN, "client_specific_relative_price")
        ]
        products = client_products.groupBy(*pricing.PRODUCT_KEYS).agg(
            *build_extreme_aggs(F.lit(True)), *client_price_aggs
        )
        products = join_group_summary(
            products, self._prices, pricing.PRODUCT_KEYS
        ).withColumn("item_price", F.explode(price))
        clients = self.profile.filter(_is_before(before, "first_order")).select(
            "client_id", *_CLIENT_FEATURES
        )
        clients = join_clients(self.ledger.clients, clients) if client_cols else clients
        extremes_df = pricing.relative_price(products).unionByName(
            clients, allowMissingColumns=True
        )
        return extremes_df.select(*line_cols, *client_cols, *FEATURE_COLUMNS)

    def encoder(
        self, exclude: Collection[str] = (), before: date | None = None
    ) -> FeatureEncoder:
        """Fit an encoder for the feature table, optionally using only rows with an order date earlier than ``before``.

        Uses aggregates only, but gives the same result as fitting on the table itself.
        """
        dataset = self.ledger
        if before is not None:
            dataset = replace(
                dataset, source=dataset.lines.filter(_is_before(before, "date_order"))
            )

        def fit_numeric() -> FeatureEncoder:
            return fit_encoder(
                self.feature_extremes(before), (), set(exclude) - set(CATEGORY_COLUMNS)
            )

        def fit_categorical() -> FeatureEncoder:
            combinations = dataset.totals(
                *CATEGORY_COLUMNS, members=self.profile.select("client_id")
            )
            return fit_encoder(
                combinations.select(*CATEGORY_COLUMNS),
                exclude=set(exclude) & set(CATEGORY_COLUMNS),
            )

        numeric_encoder, categorical_encoder = run_concurrently(
            self.profile.sparkSession, fit_numeric, fit_categorical
        )
        return FeatureEncoder(
            numeric_encoder.inputs + categorical_encoder.inputs,
            numeric_encoder.maxima,
            categorical_encoder.table,
        )

    def _featured(self, profile: DataFrame, only: ClientIds | None) -> Histories:
        client_price = pricing.weighted_price(
            Window.partitionBy(*pricing.CLIENT_PRODUCT_KEYS)
        )
        short_df = self._priced_by_client(only).withColumn(
            pricing.CLIENT_PRICE_COLUMN, client_price
        )
        short_df = index_short_histories(short_df, self._order)
        if (long_df := self._long_lines(only)) is not None:
            long_df = join_group_summary(
                long_df, self._long_prices, pricing.CLIENT_PRODUCT_KEYS
            )
        return (
            Histories(short_df, long_df, self._long_steps, self._order)
            .join(profile)
            .transform(_add_relative_prices)
        )

    def _priced_by_client(self, only: ClientIds | None) -> DataFrame:
        """Return the clean lines of short histories joined to product prices and partitioned by client.

        If the full price table is too large to broadcast, only the best sellers' prices are broadcast. Their
        lines skip the shuffle by product and are joined to prices after the shuffle by client.
        """
        if (best_sellers := self._best_sellers) is None:
            priced_lines = join_salted(
                self._short_lines(only),
                self._prices,
                pricing.PRODUCT_KEYS,
                self._hot_products,
            )
            return self._by_client(priced_lines)
        other_lines, best_seller_lines = (
            subset.candidate_lines
            for subset in self._ordinary.split(
                best_sellers.select(*pricing.PRODUCT_KEYS)
            )
        )
        if only is not None:
            only = client_ids_to_df(best_sellers.sparkSession, only)
            other_lines = filter_by_client_ids(other_lines, only)
            best_seller_lines = filter_by_client_ids(best_seller_lines, only)
        other_lines = join_salted(
            other_lines, self._prices, pricing.PRODUCT_KEYS, self._hot_products
        )
        lines = self._by_client(
            other_lines.unionByName(best_seller_lines, allowMissingColumns=True)
        )
        prefix = make_unique_prefix("_best_", lines.columns)
        aliases = {
            name: prefix + name
            for name in best_sellers.drop(*pricing.PRODUCT_KEYS).columns
        }
        lines = join_group_summary(
            lines,
            best_sellers.withColumnsRenamed(aliases),
            pricing.PRODUCT_KEYS,
            "left",
        )
        return lines.withColumns(
            {name: F.coalesce(name, alias) for name, alias in aliases.items()}
        ).drop(*aliases.values())

    def _short_lines(self, only: ClientIds | None) -> DataFrame:
        return (
            self._ordinary_lines
            if only is None
            else filter_by_client_ids(self._ordinary_lines, only)
        )

    def _long_lines(self, only: ClientIds | None) -> DataFrame | None:
        if self._large is None or only is None:
            return self._all_long_lines
        selected_ids = materialize_hot_keys(filter_by_client_ids(self._large, only))
        return (
            None
            if selected_ids is None
            else filter_by_client_ids(self._all_long_lines, selected_ids)
        )

    def _by_client(self, lines: DataFrame) -> DataFrame:
        return lines.repartition("client_id").join(
            self._listed(is_short_history("order_count")), "client_id"
        )

    def _listed(self, condition: Column) -> DataFrame:
        """Return the client table rows of the clean clients whose profile matches ``condition``."""
        client_ids = self.profile.filter(condition).select("client_id")
        return join_group_summary(
            self.ledger.clients, client_ids, ["client_id"], "left_semi"
        )

    @locked_cached_property
    def _ranges(self) -> DataFrame:
        return add_ranges_from_counts(
            self.profile.select("client_id", *_CLIENT_FEATURES)
        )

    @locked_cached_property
    def _products(self) -> DataFrame:
        """Product price profiles. Except for popular products, all steps share a single shuffle by product."""
        source = self.ledger.source
        clients = self._listed(F.lit(True))
        product_ids = source.select(
            as_whole_number(source.schema["product_id"]).alias("product_id")
        )
        popular_ids = keys_larger_than(
            product_ids, pricing.PRODUCT_KEYS, min(POPULAR_LINES, ranking.WINDOW_ROWS)
        )
        other_sales, popular_sales = self.ledger.split(popular_ids)
        other_sales = join_clients(
            other_sales.candidate_lines, clients, self._hot_clients
        ).repartition(*pricing.PRODUCT_KEYS)
        profiles = pricing.build_product_price_profile(
            other_sales, product_ids.limit(0)
        )
        if popular_sales is not None:
            popular_sales = join_clients(
                popular_sales.candidate_lines, clients, self._hot_clients
            )
            profiles = profiles.union(
                pricing.build_product_price_profile(popular_sales)
            )
        return stage(profiles, "product-prices")

    @locked_cached_property
    def _prices(self) -> DataFrame:
        return self._products.drop("n_lines", "n_priced")

    @locked_cached_property
    def _best_sellers(self) -> DataFrame | None:
        """Prices of the top products by line count, up to the broadcast limit. ``None`` if none or all of them fit."""
        max_products = min(
            BEST_SELLERS, get_broadcast_threshold(self.profile) // PRICE_BYTES
        )
        top_products = get_largest_groups(self._products, "n_lines", max_products)
        return (
            None
            if top_products is None
            else F.broadcast(top_products.select(*self._prices.columns))
        )

    @locked_cached_property
    def _hot_products(self) -> list[int]:
        return get_hot_key_hashes(self._products, ["product_id"], "n_lines")

    @locked_cached_property
    def _hot_clients(self) -> list[int]:
        return (
            []
            if self._large is None
            else get_hot_key_hashes(self._buyers, ["client_id"], "order_count")
        )

    @locked_cached_property
    def _long_steps(self) -> int:
        if self._large is None:
            return 0
        return self.profile.agg(
            sum_where(~is_short_history("order_count"), F.col("order_count"))
        ).first()[0]

    @locked_cached_property
    def _all_long_lines(self) -> DataFrame | None:
        if self._large_lines is None:
            return None
        clients = stage(self._listed(~is_short_history("order_count")), "large-clients")
        return index_long_histories(
            join_clients(self._large_lines, clients, self._hot_clients), self._order
        )

    @locked_cached_property
    def _long_prices(self) -> DataFrame:
        """Client-specific and product-level prices for each (large client, product) pair."""
        by_client_product = self._all_long_lines.groupBy(*pricing.CLIENT_PRODUCT_KEYS)
        client_prices = by_client_product.agg(
            pricing.weighted_price().alias(pricing.CLIENT_PRICE_COLUMN)
        )
        return stage(
            join_group_summary(client_prices, self._prices, pricing.PRODUCT_KEYS),
            "large-client-prices",
        )

    def _line_columns(self) -> list[Column]:
        return [
            named(name)
            for name in dict.fromkeys(
                [*self.ledger.lines.columns, *self.ledger.clients.columns]
            )
        ]

    def _numbered_columns(self) -> list[Column | str]:
        return [
            (F.col("first") + F.col("step")).alias("index"),
            *self._line_columns(),
            "first",
            "last",
        ]


def prepare_transactions(
    dataset: Ledger, *, sort: bool = True, number: bool = True, ranges: bool = True
) -> DataFrame:
    """Join, clean, sort and index the dataset's lines. The dataset's settings determine whether cleaning is applied.

    ``ranges`` adds each client's ``first`` and ``last`` index, and therefore implies ``number``.
    """
    if not (number or ranges):
        return (
            sort_transactions(dataset.clean_lines()) if sort else dataset.clean_lines()
        )
    pipeline = Preparation(dataset)
    indexed_df = pipeline.sorted_lines() if sort else pipeline.numbered_lines()
    return indexed_df if ranges else indexed_df.drop("first", "last")


def _is_before(cutoff: date | None, column: str) -> Column:
    return F.lit(True) if cutoff is None else F.col(column) < F.lit(cutoff)


def _add_relative_prices(lines: DataFrame) -> DataFrame:
    return pricing.client_relative_price(
        pricing.relative_price(pricing.item_price(lines))
    )
