"""DuckDB reference queries for the feature jobs with default parameters."""

from staywatch.plans.preparation_sql import LINE_COLUMNS_SQL, PREPARATION_CTES

PROFILE_COLUMNS_SQL = """client_id, first_order, last_order, order_count, days_with_order, mean_order_freq, median_order_freq,
       q100_order_freq, days_since_last_order, churned"""

FEATURE_CTES = f"""{PREPARATION_CTES},
days AS (
    SELECT *, (date_order - lag(date_order) OVER (PARTITION BY client_id ORDER BY date_order))::INTEGER AS gap
    FROM (SELECT DISTINCT client_id, date_order FROM clean)
), gaps AS (
    SELECT client_id, list(gap ORDER BY gap) AS sorted FROM days WHERE gap IS NOT NULL GROUP BY 1
), profile AS (
    SELECT * EXCLUDE (sorted), sorted[len(sorted) // 2 + 1] AS median_order_freq, sorted[-1] AS q100_order_freq,
           (last_order - first_order) / days_with_order AS mean_order_freq,
           (DATE '2019-09-22' - last_order)::INTEGER AS days_since_last_order,
           (days_since_last_order > 1.5 * q100_order_freq)::INTEGER AS churned
    FROM (
        SELECT client_id, min(date_order) AS first_order, max(date_order) AS last_order, count(*) AS order_count,
               count(DISTINCT date_order)::INTEGER AS days_with_order, sum(sales_net) AS revenue
        FROM clean GROUP BY 1
    ) JOIN gaps USING (client_id)
), priced AS (
    SELECT *, sales_net / nullif(quantity, 0) AS item_price FROM prepared
), products AS (
    SELECT product_id, count(*) AS n_lines, count(item_price) AS n_priced, avg(item_price) AS mean_item_price,
           list(item_price ORDER BY item_price) FILTER (item_price IS NOT NULL) AS sorted,
           sum(sales_net) / nullif(sum(quantity), 0) AS unbiased_mean_price
    FROM priced GROUP BY 1
), product_profile AS (
    SELECT * EXCLUDE (sorted, unbiased_mean_price), sorted[n_priced // 2 + 1] AS median_item_price, unbiased_mean_price
    FROM products
), own_priced AS (
    SELECT *, sum(sales_net) OVER pair / nullif(sum(quantity) OVER pair, 0) AS own_price
    FROM priced WINDOW pair AS (PARTITION BY client_id, product_id)
), features AS (
    SELECT line.* EXCLUDE (own_price), mean_item_price, median_item_price, mean_order_freq, median_order_freq,
           unbiased_mean_price, (item_price - unbiased_mean_price) / nullif(unbiased_mean_price, 0) AS relative_price,
           own_price AS unbiased_client_specific_mean_price,
           (item_price - own_price) / nullif(own_price, 0) AS client_specific_relative_price,
           days_since_last_order, days_with_order, order_count, q100_order_freq, churned
    FROM own_priced line
    JOIN product_profile ON line.product_id IS NOT DISTINCT FROM product_profile.product_id
    JOIN profile ON line.client_id = profile.client_id
)"""


def _build_clean_lines_query(columns: str) -> str:
    return f"{FEATURE_CTES} SELECT {LINE_COLUMNS_SQL}, quali_relation, {columns} FROM features"


FEATURE_TABLE = f"{FEATURE_CTES} SELECT * FROM features"

ITEM_PRICE = _build_clean_lines_query("item_price")
MEAN_ITEM_PRICE = _build_clean_lines_query("item_price, mean_item_price")
WEIGHTED_MEAN_PRICE = _build_clean_lines_query("unbiased_mean_price")
CLIENT_WEIGHTED_MEAN_PRICE = _build_clean_lines_query(
    "unbiased_client_specific_mean_price"
)
RELATIVE_PRICE = _build_clean_lines_query(
    "item_price, unbiased_mean_price, relative_price"
)
CLIENT_RELATIVE_PRICE = _build_clean_lines_query(
    "item_price, unbiased_client_specific_mean_price, client_specific_relative_price"
)
MEAN_ORDER_FREQ = _build_clean_lines_query("mean_order_freq")
DAYS_WITH_ORDER = _build_clean_lines_query("days_with_order")
ORDER_COUNT = _build_clean_lines_query("order_count")
DAYS_SINCE_LAST_ORDER = _build_clean_lines_query("days_since_last_order")
CHURN_LABEL = _build_clean_lines_query(
    "days_since_last_order, q100_order_freq, churned"
)

CLIENT_PROFILE = f"""{FEATURE_CTES}
SELECT {PROFILE_COLUMNS_SQL}, "first", "last"
FROM profile JOIN (SELECT DISTINCT client_id, "first", "last" FROM prepared) USING (client_id)
"""

UNCLEANED_CLIENT_PROFILE = f"""{PREPARATION_CTES},
days AS (
    SELECT *, (date_order - lag(date_order) OVER (PARTITION BY client_id ORDER BY date_order))::INTEGER AS gap
    FROM (SELECT DISTINCT client_id, date_order FROM joined WHERE date_order IS NOT NULL)
), gaps AS (
    SELECT client_id, list(gap ORDER BY gap) AS sorted FROM days WHERE gap IS NOT NULL GROUP BY 1
), totals AS (
    SELECT client_id, min(date_order) AS first_order, max(date_order) AS last_order, count(*) AS order_count,
           count(DISTINCT date_order)::INTEGER AS days_with_order
    FROM joined GROUP BY 1
)
SELECT totals.*, (last_order - first_order) / nullif(days_with_order, 0) AS mean_order_freq,
       sorted[len(sorted) // 2 + 1] AS median_order_freq, sorted[-1] AS q100_order_freq,
       (DATE '2019-09-22' - last_order)::INTEGER AS days_since_last_order,
       coalesce(days_since_last_order > 1.5 * q100_order_freq, false)::INTEGER AS churned
FROM totals LEFT JOIN gaps USING (client_id)
"""

GAP_QUANTILES = f"""{FEATURE_CTES}
SELECT client_id, unnest([0.25, 0.5, 0.75, 1]::DOUBLE[]) AS quantile, len(sorted)::INTEGER AS n_gaps,
       sorted[floor((n_gaps - 1) * quantile + 0.5)::BIGINT + 1] AS gap_days
FROM gaps
"""

PRODUCT_PRICE_PROFILE = f"{FEATURE_CTES} SELECT * FROM product_profile"

PRICE_QUANTILES = f"""{FEATURE_CTES}
SELECT product_id, unnest([0, 0.25, 0.5, 0.75, 1]::DOUBLE[]) AS quantile, n_priced,
       sorted[floor((n_priced - 1) * quantile + 0.5)::BIGINT + 1] AS item_price
FROM products
"""

CLIENT_PRODUCT_PRICES = f"""{FEATURE_CTES}
SELECT client_id, product_id, count(*) AS n_lines,
       min(unbiased_client_specific_mean_price) AS unbiased_client_specific_mean_price,
       min(unbiased_mean_price) AS unbiased_mean_price,
       min(unbiased_client_specific_mean_price / unbiased_mean_price) AS price_ratio
FROM features GROUP BY 1, 2
"""
