"""DuckDB reference queries for the preparation jobs. ``PREPARATION_CTES`` defines their shared CTEs."""

LINE_COLUMNS_SQL = "date_order, date_invoice, product_id, client_id, sales_net, quantity, order_channel, branch_id"

PREPARATION_CTES = f"""
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_order, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND date_order >= '0001'
                THEN try_cast(date_order AS DATE) END AS ordered,
           CASE WHEN regexp_full_match(date_invoice, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND date_invoice >= '0001'
                THEN try_cast(date_invoice AS DATE) END AS invoiced
    FROM transaction_lines
), screened AS (
    SELECT *,
           coalesce((date_order IS NOT NULL AND ordered IS NULL) OR (date_invoice IS NOT NULL AND invoiced IS NULL)
                    OR product_id < 0 OR client_id < 0 OR branch_id < 0 OR quantity < 0 OR NOT isfinite(sales_net),
                    false) AS malformed
    FROM parsed
), loaded AS (
    SELECT ordered AS date_order, invoiced AS date_invoice, product_id, client_id, sales_net, quantity,
           order_channel, branch_id
    FROM screened WHERE NOT malformed
), joined AS (
    SELECT loaded.*, quali_relation FROM loaded JOIN client_relations USING (client_id)
), valid AS (
    SELECT * FROM loaded WHERE sales_net > 0 AND date_invoice >= date_order
), valid_joined AS (
    SELECT * FROM joined WHERE sales_net > 0 AND date_invoice >= date_order
), clean AS (
    SELECT * FROM valid_joined
    WHERE client_id IN (SELECT client_id FROM valid_joined GROUP BY client_id HAVING count(DISTINCT date_order) > 1)
), numbered AS (
    SELECT row_number() OVER (
               ORDER BY client_id, date_order, product_id NULLS FIRST, date_invoice, branch_id NULLS FIRST,
                        quantity NULLS FIRST, sales_net, order_channel NULLS FIRST, quali_relation NULLS FIRST
           ) - 1 AS "index", *
    FROM clean
), prepared AS (
    SELECT *, min("index") OVER client AS "first", max("index") OVER client AS "last"
    FROM numbered WINDOW client AS (PARTITION BY client_id)
)"""

LOADED_LINES = f"{PREPARATION_CTES} SELECT * FROM loaded"

REQUESTED_IDS = "SELECT client_id FROM score_requests"

JOINED_LINES = f"{PREPARATION_CTES} SELECT * FROM joined"

VALID_LINES = f"{PREPARATION_CTES} SELECT * FROM valid"

REPEAT_CLIENT_LINES = f"""{PREPARATION_CTES}
SELECT * FROM valid WHERE client_id IN (SELECT client_id FROM valid GROUP BY 1 HAVING count(DISTINCT date_order) > 1)
"""

CLEAN_LINES = f"{PREPARATION_CTES} SELECT * FROM clean"

NUMBERED_LINES = f"{PREPARATION_CTES} SELECT * FROM numbered"

PREPARED_LINES = f"{PREPARATION_CTES} SELECT * FROM prepared"

CLIENT_RANGES = (
    f'{PREPARATION_CTES} SELECT DISTINCT client_id, "first", "last" FROM prepared'
)

REQUESTED_LINES = f"{PREPARATION_CTES} SELECT * FROM prepared WHERE client_id IN (SELECT client_id FROM score_requests)"

REJECTED_LINES = f"""{PREPARATION_CTES}
SELECT {LINE_COLUMNS_SQL},
       CASE WHEN malformed THEN 'malformed'
            WHEN NOT EXISTS (FROM client_relations c WHERE c.client_id = screened.client_id) THEN 'unknown_client'
            WHEN sales_net IS NULL OR sales_net <= 0 THEN 'no_positive_amount'
            WHEN ordered IS NULL OR invoiced IS NULL THEN 'missing_date'
            WHEN invoiced < ordered THEN 'invoice_before_order'
            WHEN client_id NOT IN (SELECT client_id FROM clean) THEN 'single_order_day' END AS reason
FROM screened WHERE reason IS NOT NULL
"""

_STAGE_TOTALS = """count(*) AS n_lines, count(DISTINCT client_id) AS n_clients,
       coalesce(sum(sales_net) FILTER (isfinite(sales_net)), 0) AS revenue"""

CLEANING_FUNNEL = f"""{PREPARATION_CTES}
SELECT 'raw' AS stage, {_STAGE_TOTALS} FROM transaction_lines
UNION ALL SELECT 'loaded', {_STAGE_TOTALS} FROM loaded
UNION ALL SELECT 'joined', {_STAGE_TOTALS} FROM joined
UNION ALL SELECT 'valid', {_STAGE_TOTALS} FROM valid_joined
UNION ALL SELECT 'clean', {_STAGE_TOTALS} FROM clean
"""

CLIENT_JOIN_AUDIT = """
WITH lines AS (SELECT client_id, count(*) AS lines FROM transaction_lines GROUP BY 1),
listed AS (
    SELECT client_id, count(*) AS listings, count(DISTINCT [quali_relation]) AS grades FROM client_relations GROUP BY 1
)
SELECT client_id, coalesce(lines, 0) AS n_lines, coalesce(listings, 0) AS n_client_rows,
       coalesce(grades, 0) AS n_grades, n_lines * n_client_rows AS joined_lines,
       CASE WHEN n_client_rows = 0 THEN 'not_listed' WHEN n_grades > 1 THEN 'conflicting'
            WHEN n_client_rows > 1 THEN 'repeated' WHEN n_lines = 0 THEN 'no_lines' ELSE 'ok' END AS status
FROM lines FULL JOIN listed USING (client_id) WHERE client_id IS NOT NULL
"""

REQUEST_STATUS = f"""{PREPARATION_CTES},
asked AS (SELECT client_id, count(*) AS n_requests FROM score_requests GROUP BY 1)
SELECT asked.client_id, n_requests, count(date_order) AS n_valid_lines,
       count(DISTINCT date_order)::INTEGER AS n_order_days,
       CASE WHEN asked.client_id IS NULL THEN 'null_id'
            WHEN NOT EXISTS (FROM client_relations c WHERE c.client_id = asked.client_id) THEN 'unknown_client'
            WHEN n_valid_lines = 0 THEN 'no_valid_lines'
            WHEN n_order_days = 1 THEN 'single_order_day' ELSE 'scorable' END AS status
FROM asked LEFT JOIN valid ON asked.client_id = valid.client_id GROUP BY asked.client_id, n_requests
"""
