"""DuckDB reference queries for the revenue and churn reports with their default settings."""

from staywatch.plans.features_sql import FEATURE_CTES

_CHURN_AGGREGATES = "count(*) AS n_clients, sum(churned)::BIGINT AS n_churned, avg(churned) AS churn_rate"
_CHURNED_REVENUE = "sum(revenue * churned) AS churned_revenue"

_RANKED_CTES = f"""{FEATURE_CTES},
rounded AS (SELECT client_id, round(revenue, 2) AS revenue, churned FROM profile),
ranked AS (
    SELECT *, row_number() OVER largest AS place, sum(revenue) OVER largest AS reached, count(*) OVER () AS n,
           sum(revenue) OVER () AS total
    FROM rounded WINDOW largest AS (ORDER BY revenue DESC, client_id)
)"""

REVENUE_RANKING = f"""{_RANKED_CTES}
SELECT client_id, revenue, place AS revenue_rank, 100 * reached / total AS cumulative_percent FROM ranked
"""

CLIENTS_FOR_REVENUE_SHARE = f"""{_RANKED_CTES}
SELECT quantile, n AS n_clients, min(place) FILTER (reached >= quantile * total) AS clients_needed,
       (clients_needed - 1) / n * 100 AS percent_of_clients, clients_needed / n * 100 AS percent_inclusive
FROM (SELECT *, unnest([0.5, 0.8, 0.9, 0.99]::DOUBLE[]) AS quantile FROM ranked) GROUP BY quantile, n
"""

REVENUE_SHARE_OF_TOP_CLIENTS = f"""{_RANKED_CTES}
SELECT quantile, n AS n_clients, floor(quantile * n)::BIGINT AS n_top,
       100 * sum(if(place <= floor(quantile * n), revenue, 0)) / sum(revenue) AS percent_of_revenue
FROM (SELECT *, unnest([0.01, 0.1, 0.2, 0.5]::DOUBLE[]) AS quantile FROM ranked) GROUP BY quantile, n
"""

BRANCH_CONCENTRATION = f"""{FEATURE_CTES},
ranked AS (
    SELECT *, row_number() OVER largest AS place, sum(amount) OVER largest AS reached, count(*) OVER branch AS n,
           sum(amount) OVER branch AS total
    FROM (SELECT branch_id, client_id, sum(sales_net) AS amount FROM clean GROUP BY 1, 2)
    WINDOW branch AS (PARTITION BY branch_id), largest AS (PARTITION BY branch_id ORDER BY amount DESC, client_id)
)
SELECT branch_id, n AS n_clients, sum(amount) AS revenue, min(place) FILTER (reached >= 0.8 * total) AS clients_needed,
       (clients_needed - 1) / n * 100 AS percent_of_clients,
       100 * sum(if(place <= n // 10, amount, 0)) / sum(amount) AS percent_of_revenue
FROM ranked GROUP BY branch_id, n
"""

GROUPED_METRICS = f"""{FEATURE_CTES},
by_x AS (
    SELECT *, unnest(['order_channel', 'quali_relation']) AS x_column,
           unnest([order_channel, quali_relation]) AS x_value
    FROM priced
), by_y AS (
    SELECT x_column, x_value, unnest(['sales_net', 'quantity', 'item_price']) AS y_column,
           unnest([sales_net, quantity, item_price]) AS y
    FROM by_x
)
SELECT x_column, x_value, y_column, count(y) AS y_count, count(DISTINCT y) AS y_n_unique, sum(y) AS y_sum,
       avg(y) AS y_mean, min(y) AS y_min, max(y) AS y_max, median(y) AS y_median, var_samp(y) AS y_var,
       stddev_samp(y) AS y_std
FROM by_y GROUP BY 1, 2, 3
"""

VALUE_SUMMARIES = FEATURE_CTES + " UNION ALL ".join(
    f"""
SELECT '{x}' AS x_column, {x} AS x_value, '{y}' AS y_column, count({y}) AS y_count,
       count(DISTINCT {y}) AS y_n_unique, min({y})::VARCHAR AS y_min, max({y})::VARCHAR AS y_max
FROM clean GROUP BY {x}"""
    for x in ("order_channel", "quali_relation")
    for y in (
        "client_id",
        "product_id",
        "date_order",
        "order_channel",
        "quali_relation",
    )
    if x != y
)

EXACT_ACTIVE_CLIENTS = f"""{FEATURE_CTES}
SELECT ['branch_month', 'branch', 'month', 'all'][grouping(branch_id, order_month) + 1] AS level, branch_id,
       order_month, count(*) AS n_lines, count(DISTINCT client_id) AS active_clients
FROM (SELECT *, date_trunc('month', date_order)::DATE AS order_month FROM clean)
GROUP BY CUBE (branch_id, order_month) HAVING count(*) > 0
"""

CHURN_BY_RELATIONSHIP = f"""{FEATURE_CTES}
SELECT quali_relation, {_CHURN_AGGREGATES}
FROM (SELECT DISTINCT client_id, quali_relation FROM clean) JOIN profile USING (client_id) GROUP BY 1
"""

CHURN_BY_CHANNEL = f"""{FEATURE_CTES}
SELECT order_channel, count(*) AS n_lines, count(DISTINCT client_id) AS n_clients, avg(churned) AS line_churn_rate,
       count(DISTINCT client_id) FILTER (churned = 1) / n_clients AS client_churn_rate,
       sum(sales_net * churned) / sum(sales_net) AS revenue_churn_rate
FROM clean JOIN profile USING (client_id) GROUP BY 1
"""

CHURN_BY_HOME_BRANCH = f"""{FEATURE_CTES},
homes AS (
    SELECT client_id, branch_id AS home_branch_id FROM clean WHERE branch_id IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, branch_id) = 1
)
SELECT home_branch_id, {_CHURN_AGGREGATES}, {_CHURNED_REVENUE} FROM profile LEFT JOIN homes USING (client_id) GROUP BY 1
"""

CHURN_BY_PRODUCT = f"""{FEATURE_CTES}
SELECT product_id, {_CHURN_AGGREGATES}, avg(churned) / (SELECT nullif(avg(churned), 0) FROM profile) AS lift
FROM (SELECT DISTINCT client_id, product_id FROM clean) JOIN profile USING (client_id) GROUP BY 1
"""

CHURN_BY_REVENUE_DECILE = f"""{_RANKED_CTES}
SELECT (10 * (place - 1) // n + 1)::INTEGER AS decile, {_CHURN_AGGREGATES}, sum(revenue) AS revenue, {_CHURNED_REVENUE}
FROM ranked GROUP BY 1
"""

CHURN_BY_PRICE_PAID = f"""{FEATURE_CTES}
SELECT CASE WHEN premium IS NULL THEN 'unknown' WHEN premium < -0.1 THEN 'much_lower' WHEN premium < -0.03 THEN 'lower'
            WHEN premium < 0.03 THEN 'usual' WHEN premium < 0.1 THEN 'higher' ELSE 'much_higher' END AS price_band,
       {_CHURN_AGGREGATES}
FROM (SELECT client_id, churned, round(avg(relative_price), 6) AS premium FROM features GROUP BY 1, 2) GROUP BY 1
"""

CHURN_BY_THRESHOLD = f"""{FEATURE_CTES},
judged AS (
    SELECT revenue, unnest([1, 1.25, 1.5, 2, 3, 4]::DOUBLE[]) AS threshold,
           (days_since_last_order > threshold * q100_order_freq)::INTEGER AS churned
    FROM profile
)
SELECT threshold, {_CHURN_AGGREGATES}, {_CHURNED_REVENUE} FROM judged GROUP BY 1
"""


def _build_churn_rule_sql(dates_sql: str) -> str:
    """Build a query that evaluates the churn rule as of each date in ``dates_sql``, ignoring later orders."""
    return f"""
    SELECT day, client_id, day - max(date_order) > 1.5 * max(gap) AS flagged
    FROM ({dates_sql}) JOIN days ON date_order <= day GROUP BY 1, 2 HAVING count(*) > 1"""


MONTHLY_CHURN = f"""{FEATURE_CTES},
months AS (
    SELECT DISTINCT last_day(date_order) AS month_end, date_trunc('month', date_order)::DATE - 1 AS previous FROM days
), rated AS ({_build_churn_rule_sql("SELECT month_end AS day FROM months UNION SELECT previous FROM months")}
)
SELECT month_end, count(now.client_id) AS n_clients, count(*) FILTER (now.flagged) AS n_churned,
       count(*) FILTER (now.flagged AND NOT coalesce(earlier.flagged, false)) AS n_newly_churned,
       count(*) FILTER (earlier.flagged AND NOT now.flagged) AS n_returned
FROM months LEFT JOIN rated now ON now.day = month_end
LEFT JOIN rated earlier ON earlier.day = previous AND earlier.client_id = now.client_id
GROUP BY 1
"""

CHURN_SPELLS = f"""{FEATURE_CTES},
waits AS (
    SELECT client_id, date_order AS last_order, max(gap) OVER so_far AS longest_gap,
           date_order + floor(1.5 * longest_gap)::INTEGER + 1 AS churned_from,
           lead(date_order) OVER so_far AS returned_on
    FROM days WINDOW so_far AS (PARTITION BY client_id ORDER BY date_order)
)
SELECT * FROM waits WHERE churned_from <= DATE '2019-09-22' AND (returned_on IS NULL OR churned_from < returned_on)
"""

CHURN_RULE_BACKTEST = f"""{FEATURE_CTES},
cutoffs AS (SELECT unnest(['2018-09-22', '2018-12-22', '2019-03-22']::DATE[]) AS day),
rated AS ({_build_churn_rule_sql("SELECT day FROM cutoffs")}
), outcomes AS (
    SELECT *, NOT EXISTS (FROM days WHERE days.client_id = rated.client_id AND date_order - day BETWEEN 1 AND 180)
           AS silent
    FROM rated
)
SELECT day AS cutoff, count(client_id) AS n_clients, count(*) FILTER (flagged) AS n_flagged,
       count(*) FILTER (silent) AS n_silent, count(*) FILTER (flagged AND silent) AS n_both,
       n_both / nullif(n_flagged, 0) AS flag_precision, n_both / nullif(n_silent, 0) AS flag_recall
FROM cutoffs LEFT JOIN outcomes USING (day) GROUP BY 1
"""
