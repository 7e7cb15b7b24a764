"""DuckDB reference queries for the output of the incremental jobs once all lines have been processed."""

from staywatch.plans.features_sql import FEATURE_CTES, PROFILE_COLUMNS_SQL
from staywatch.plans.preparation_sql import PREPARATION_CTES

VALID_JOINED_LINES = f"{PREPARATION_CTES} SELECT * FROM valid_joined"

CURRENT_PROFILES = f"{FEATURE_CTES} SELECT {PROFILE_COLUMNS_SQL} FROM profile"

CURRENT_PRODUCT_PRICES = f"""{PREPARATION_CTES}
SELECT product_id, count(*) AS n_lines, sum(sales_net) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units,
       avg(sales_net / nullif(quantity, 0)) AS mean_item_price, revenue / nullif(units, 0) AS unbiased_mean_price
FROM valid GROUP BY 1
"""

DAILY_CHANNEL_REVENUE = f"""{PREPARATION_CTES}
SELECT date_order, order_channel, count(*) AS n_lines, count(DISTINCT client_id) AS n_clients, sum(sales_net) AS revenue
FROM valid GROUP BY 1, 2
"""

PRICE_ALERTS = f"""{PREPARATION_CTES},
usual AS (
    SELECT product_id, sum(sales_net) / nullif(sum(quantity), 0) AS usual_price
    FROM valid WHERE date_invoice < DATE '2019-01-01' GROUP BY 1
)
SELECT valid.*, usual_price, (sales_net / quantity - usual_price) / usual_price AS relative_price
FROM valid JOIN usual USING (product_id)
WHERE date_invoice >= DATE '2019-01-01' AND quantity > 0 AND abs(round(relative_price, 6)) > 0.5
"""

MERGED_PROFILES = f"""{FEATURE_CTES},
deliveries AS (
    SELECT client_id, count(DISTINCT date_order) FILTER (date_invoice <= DATE '2019-08-31') AS earlier_days,
           bool_or(date_invoice > DATE '2019-08-31') AS gained
    FROM clean GROUP BY 1
)
SELECT {PROFILE_COLUMNS_SQL}, CASE WHEN earlier_days < 2 THEN 'inserted' WHEN gained THEN 'updated' ELSE 'kept' END AS change
FROM profile JOIN deliveries USING (client_id)
"""
