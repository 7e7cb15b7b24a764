"""DuckDB reference queries for the encoding jobs with default parameters."""

from staywatch.plans.features_sql import FEATURE_CTES

# Numeric features in model input order.
NUMERIC_FEATURES = (
    "sales_net",
    "quantity",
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
)


def _format_per_feature(template: str, separator: str = ", ") -> str:
    return separator.join(
        template.format(name=name, position=position)
        for position, name in enumerate(NUMERIC_FEATURES)
    )


def _build_encoding_ctes(fit_predicate: str = "true") -> str:
    scale_template = "{name} / (SELECT maximum FROM maxima WHERE feature = '{name}' AND abs(maximum) > 1e-9) AS {name}"
    max_template = (
        "SELECT '{name}' AS feature, {position} AS position, max({name})::DOUBLE AS maximum, "
        "count(*) - count({name}) AS n_null FROM fitted"
    )
    return f"""{FEATURE_CTES},
fitted AS (SELECT * FROM features WHERE {fit_predicate}),
maxima AS ({_format_per_feature(max_template, " UNION ALL ")}),
levels AS (
    SELECT source_column, category,
           (row_number() OVER (ORDER BY source_column, category NULLS FIRST) - 1)::INTEGER AS position,
           count(*) AS n_lines, min("index") AS first_index
    FROM (SELECT 'order_channel' AS source_column, order_channel AS category, "index" FROM fitted
          UNION ALL SELECT 'quali_relation', quali_relation, "index" FROM fitted)
    GROUP BY 1, 2
), codes AS (
    SELECT order_channel AS channel, quali_relation AS grade,
           (SELECT coalesce(list((category IS NOT DISTINCT FROM
                                  if(source_column = 'order_channel', order_channel, quali_relation))::INTEGER
                                 ORDER BY position), [])
            FROM levels) AS indicators
    FROM (SELECT DISTINCT order_channel, quali_relation FROM features)
), coded AS (
    SELECT features.*, indicators
    FROM features JOIN codes ON order_channel IS NOT DISTINCT FROM channel AND quali_relation IS NOT DISTINCT FROM grade
), encoded AS (
    SELECT * REPLACE ({_format_per_feature(scale_template)}) FROM coded
)"""


_MATRIX_SELECT = f'SELECT "index", client_id, "first", "last", churned, {_format_per_feature("{name}")}, indicators FROM encoded'

MODEL_COLUMNS = f'{FEATURE_CTES} SELECT "index", client_id, [{_format_per_feature("{name}::DOUBLE")}] AS features, churned FROM features'

MAXIMA = f"{_build_encoding_ctes()} SELECT * FROM maxima"

SCALED_FEATURES = f"{_build_encoding_ctes()} SELECT * EXCLUDE (indicators) FROM encoded"

CATEGORY_LEVELS = f"{_build_encoding_ctes()} SELECT * FROM levels"

LINES_WITH_INDICATORS = f"""{_build_encoding_ctes()}
SELECT date_order, date_invoice, product_id, client_id, sales_net, quantity, branch_id, indicators FROM coded
"""

MODEL_MATRIX = f"{_build_encoding_ctes()} {_MATRIX_SELECT}"

FIRST_CLIENTS_MATRIX = f"""{_build_encoding_ctes()}
{_MATRIX_SELECT} WHERE client_id IN (SELECT client_id FROM profile ORDER BY client_id LIMIT 100)
"""

MATRIX_FROM_EARLIER_FIT = f"""{_build_encoding_ctes("date_order < DATE '2019-07-01'")}
SELECT "index", client_id, {_format_per_feature("{name}")}, indicators, (2 - coalesce(list_sum(indicators), 0))::INTEGER AS n_unseen
FROM encoded
"""

SEQUENCE_STEPS = f"""{_build_encoding_ctes()}
SELECT client_id, "index" - "first" AS step, "last" - "first" + 1 AS n_steps, churned,
       [{_format_per_feature("coalesce({name}, 0)")}] || indicators::DOUBLE[] AS features
FROM encoded
"""

MODEL_CONTENT = f"""{_build_encoding_ctes()}
SELECT 'weight' AS kind, tensor_name AS name, generate_subscripts(tensor_values, 1) - 1 AS position,
       NULL::VARCHAR AS category, unnest(tensor_values)::DOUBLE AS value
FROM network_weights
UNION ALL
SELECT 'shape', tensor_name, generate_subscripts(tensor_shape, 1) - 1, NULL, unnest(tensor_shape) FROM network_weights
UNION ALL
SELECT 'input', source_column, input_position, category, maximum
FROM network_inputs LEFT JOIN maxima ON feature = source_column
"""
