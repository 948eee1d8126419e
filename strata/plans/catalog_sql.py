"""Reference SQL for the catalog queries, in DuckDB's dialect.

Each constant states, independently of the Spark code, what one query in
:mod:`strata.plans.catalog` returns when the input tables are registered
as views under their table names.  The tests run both and compare.
DuckDB spelling notes: its ``upper`` maps ``ß`` to ``ẞ`` (Spark gives
``SS``), its ``trim`` also strips other blanks, and its ``count_if`` is
NULL on empty input, so the SQL spells those out.
"""

# Shared steps, composed into the query constants below.
_STD = "trim(upper(replace({c}, 'ß', 'SS')), ' ')"
_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN TRY_CAST({c} AS DATE) END"
)

FILTERED_RECORDS_CTE = f"""
filtered AS (
  SELECT order_id, customer_id, {_STD.format(c='product')} AS product, category, quantity,
         unit_price, {_DATE.format(c='order_date')} AS order_date,
         {_STD.format(c='country')} AS country, {_STD.format(c='status')} AS status,
         batch_date, ingested_at
  FROM order_records
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product IS NOT NULL
    AND status IN ('Completed', 'Pending', 'Cancelled')
)"""

SURVIVOR_ORDER = (
    "ingested_at DESC, customer_id ASC NULLS LAST, product ASC NULLS LAST, category ASC NULLS LAST, "
    "quantity ASC NULLS LAST, unit_price ASC NULLS LAST, order_date ASC NULLS LAST, "
    "country ASC NULLS LAST, status ASC NULLS LAST, batch_date ASC NULLS LAST"
)

CLEANED_CTE = f"""{FILTERED_RECORDS_CTE},
cleaned AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {SURVIVOR_ORDER}) AS rn
    FROM filtered) WHERE rn = 1
)"""

PRICED_CTE = f"""{CLEANED_CTE},
priced_dec AS (
  SELECT *, CAST(quantity AS DECIMAL(10,0))
            * CAST(CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS DECIMAL(18,4))
            AS total_revenue
  FROM cleaned
),
priced_dec2 AS (
  SELECT *, CASE WHEN category = 'Electronics' THEN total_revenue * 0.10 ELSE 0 END AS discount
  FROM priced_dec
),
priced AS (
  SELECT *, CAST(round(total_revenue - discount, 2) AS DECIMAL(18,2)) AS net_revenue FROM priced_dec2
)"""

# Gold over a CTE named ``priced`` with decimal net_revenue.
GOLD_FROM_PRICED = """
gold_cents AS (
  SELECT country, product, category,
         CAST(sum(CAST(net_revenue * 100 AS BIGINT)) AS BIGINT) AS cents,
         CAST(sum(quantity) AS BIGINT) AS units_sold,
         count(*) AS order_count
  FROM priced WHERE status = 'COMPLETED'
  GROUP BY country, product, category
),
gold AS (
  SELECT country, product, category,
         CAST(cents AS DOUBLE) / 100 AS total_revenue, units_sold, order_count,
         CAST(sign(cents) * ((2 * abs(cents) + order_count) // (2 * order_count)) AS DOUBLE) / 100
           AS avg_order_value
  FROM gold_cents
)"""

CLEANED_ORDERS_SQL = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"

PRICED_ORDERS_SQL = f"""WITH {PRICED_CTE}
SELECT * REPLACE (CAST(total_revenue AS DOUBLE) AS total_revenue, CAST(discount AS DOUBLE) AS discount,
                  CAST(net_revenue AS DOUBLE) AS net_revenue)
FROM priced"""

GOLD_SUMMARY_SQL = f"WITH {PRICED_CTE}, {GOLD_FROM_PRICED} SELECT * FROM gold"

SUMMARY_BY_REVENUE_SQL = f"""WITH {PRICED_CTE}, {GOLD_FROM_PRICED}
SELECT *, row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, country ASC NULLS LAST,
                                      product ASC NULLS LAST, category ASC NULLS LAST) AS position
FROM gold"""

CLEANING_AUDIT_SQL = """
SELECT count(*) AS rows_before,
       count(DISTINCT CASE WHEN order_id IS NOT NULL AND customer_id IS NOT NULL AND product IS NOT NULL
                            AND status IN ('Completed', 'Pending', 'Cancelled') THEN order_id END) AS rows_after,
       count(*) - count(DISTINCT CASE WHEN order_id IS NOT NULL AND customer_id IS NOT NULL
                            AND product IS NOT NULL AND status IN ('Completed', 'Pending', 'Cancelled')
                            THEN order_id END) AS rows_dropped
FROM order_records"""

INPUT_TABLE_PROFILE_SQL = """
SELECT 'order_records' AS table_name, count(*) AS row_count, 11 AS column_count FROM order_records
UNION ALL SELECT 'order_csv_lines', count(*), 3 FROM order_csv_lines
UNION ALL SELECT 'order_changes', count(*), 12 FROM order_changes
UNION ALL SELECT 'quality_rules', count(*), 7 FROM quality_rules"""

RAW_STATUS_VALUES_SQL = "SELECT status, count(*) AS row_count FROM order_records GROUP BY status"

STATUS_OFFENDERS_SQL = """
SELECT status, count(*) AS row_count FROM order_records
WHERE status IS NOT NULL AND status NOT IN ('Completed', 'Pending', 'Cancelled')
GROUP BY status"""

RAW_CHECK_REPORT_SQL = """
WITH m AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE order_id IS NULL) AS n_oid,
         count(*) FILTER (WHERE customer_id IS NULL) AS n_cid,
         count(*) FILTER (WHERE product IS NULL) AS n_prod,
         count(*) FILTER (WHERE status IS NULL) AS n_status,
         count(*) - count(DISTINCT coalesce(CAST(order_id AS VARCHAR), '<null>')) AS dup,
         count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('Completed', 'Pending', 'Cancelled')) AS bad,
         count(*) FILTER (WHERE quantity < 0) AS neg
  FROM order_records
), r AS (
  SELECT 1 AS position, 'min_rows' AS check_name, NULL AS column_name, n AS observed, 100 AS threshold FROM m
  UNION ALL SELECT 2, 'not_null', 'order_id', n_oid, NULL FROM m
  UNION ALL SELECT 3, 'not_null', 'customer_id', n_cid, NULL FROM m
  UNION ALL SELECT 4, 'not_null', 'product', n_prod, NULL FROM m
  UNION ALL SELECT 5, 'not_null', 'status', n_status, NULL FROM m
  UNION ALL SELECT 6, 'unique_key', 'order_id', dup, NULL FROM m
  UNION ALL SELECT 7, 'accepted_values', 'status', bad, NULL FROM m
  UNION ALL SELECT 8, 'non_negative', 'quantity', neg, NULL FROM m
)
SELECT position, check_name, column_name, observed, threshold,
       CASE WHEN check_name = 'min_rows' THEN observed >= threshold ELSE observed = 0 END AS passed
FROM r"""

SILVER_QUALITY_SUITE_SQL = f"""WITH {PRICED_CTE},
m AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE order_id IS NULL) AS n_oid,
         count(*) FILTER (WHERE customer_id IS NULL) AS n_cid,
         count(*) FILTER (WHERE product IS NULL) AS n_prod,
         count(*) FILTER (WHERE status IS NULL) AS n_status,
         count(*) - count(DISTINCT coalesce(CAST(order_id AS VARCHAR), '<null>')) AS dup,
         count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('COMPLETED', 'PENDING', 'CANCELLED')) AS bad,
         count(*) FILTER (WHERE net_revenue < 0) AS neg
  FROM priced
), r AS (
  SELECT 1 AS position, 'min_rows' AS check_name, NULL AS column_name, n AS observed, 100 AS threshold FROM m
  UNION ALL SELECT 2, 'not_null', 'order_id', n_oid, NULL FROM m
  UNION ALL SELECT 3, 'not_null', 'customer_id', n_cid, NULL FROM m
  UNION ALL SELECT 4, 'not_null', 'product', n_prod, NULL FROM m
  UNION ALL SELECT 5, 'not_null', 'status', n_status, NULL FROM m
  UNION ALL SELECT 6, 'unique_key', 'order_id', dup, NULL FROM m
  UNION ALL SELECT 7, 'accepted_values', 'status', bad, NULL FROM m
  UNION ALL SELECT 8, 'non_negative', 'net_revenue', neg, NULL FROM m
)
SELECT position, check_name, column_name, observed, threshold,
       CASE WHEN check_name = 'min_rows' THEN observed >= threshold ELSE observed = 0 END AS passed
FROM r"""

RULE_TABLE_REPORT_SQL = f"""WITH {PRICED_CTE},
rules AS (SELECT * FROM quality_rules),
obs AS (
  SELECT r.rule_id, r.rule_set, r.position, r.check_name, r.column_name,
    CASE WHEN r.check_name <> 'min_rows' AND r.column_name IS NULL THEN NULL ELSE CASE r.check_name
      WHEN 'min_rows' THEN (SELECT count(*) FROM priced)
      WHEN 'not_null' THEN (SELECT count(*) FROM priced p
          WHERE CASE r.column_name WHEN 'order_id' THEN p.order_id IS NULL
                WHEN 'customer_id' THEN p.customer_id IS NULL WHEN 'product' THEN p.product IS NULL
                WHEN 'status' THEN p.status IS NULL WHEN 'country' THEN p.country IS NULL
                WHEN 'category' THEN p.category IS NULL WHEN 'net_revenue' THEN p.net_revenue IS NULL
                WHEN 'quantity' THEN p.quantity IS NULL WHEN 'order_date' THEN p.order_date IS NULL END)
      WHEN 'unique_key' THEN (SELECT count(*) - count(DISTINCT coalesce(CAST(order_id AS VARCHAR), '<null>'))
          FROM priced)
      WHEN 'accepted_values' THEN (SELECT count(*) FROM priced p
          WHERE CASE r.column_name WHEN 'status' THEN p.status WHEN 'country' THEN p.country
                WHEN 'category' THEN p.category WHEN 'product' THEN p.product END IS NOT NULL
            AND NOT list_contains(r.accepted_values, CASE r.column_name WHEN 'status' THEN p.status
                WHEN 'country' THEN p.country WHEN 'category' THEN p.category WHEN 'product' THEN p.product END))
      WHEN 'non_negative' THEN (SELECT count(*) FROM priced p
          WHERE CASE r.column_name WHEN 'net_revenue' THEN CAST(p.net_revenue AS DOUBLE)
                WHEN 'quantity' THEN p.quantity WHEN 'unit_price' THEN p.unit_price END < 0)
      WHEN 'any_match' THEN (SELECT count(*) FROM priced p
          WHERE list_contains(r.accepted_values, CASE r.column_name WHEN 'status' THEN p.status
                WHEN 'country' THEN p.country WHEN 'category' THEN p.category WHEN 'product' THEN p.product END))
    END END AS observed,
    r.threshold
  FROM rules r
),
evaluated AS (
  SELECT *, coalesce(CASE WHEN check_name = 'min_rows' THEN observed >= threshold
                 WHEN check_name = 'any_match' THEN observed > 0 ELSE observed = 0 END, false) AS passed
  FROM obs
)
SELECT rule_id, rule_set, position, check_name, column_name, observed, passed,
       coalesce(NOT passed AND position = min(CASE WHEN NOT passed THEN position END)
                OVER (PARTITION BY rule_set), false) AS first_failure
FROM evaluated"""

MONTHLY_REVENUE_BY_COUNTRY_SQL = f"""WITH {PRICED_CTE}
SELECT strftime(order_date, '%Y-%m') AS order_month, country,
       CAST(sum(CAST(net_revenue * 100 AS BIGINT)) AS DOUBLE) / 100 AS total_revenue,
       count(*) AS order_count
FROM priced WHERE status = 'COMPLETED' AND order_date IS NOT NULL
GROUP BY 1, 2"""

TOP_PRODUCTS_PER_COUNTRY_SQL = f"""WITH {PRICED_CTE}, {GOLD_FROM_PRICED}
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY total_revenue DESC,
         product ASC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank
  FROM gold WHERE total_revenue IS NOT NULL) WHERE rank <= 5"""

CUSTOMER_REVENUE_SUMMARY_SQL = f"""WITH {PRICED_CTE}
SELECT customer_id, count(*) AS order_count,
       CAST(sum(CAST(net_revenue * 100 AS BIGINT)) AS DOUBLE) / 100 AS total_revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM priced WHERE status = 'COMPLETED' GROUP BY customer_id"""

DISCOUNT_BY_CATEGORY_SQL = f"""WITH {PRICED_CTE}
SELECT category, status, count(*) AS row_count,
       CAST(sum(total_revenue) AS DOUBLE) AS gross_revenue, CAST(sum(discount) AS DOUBLE) AS discount,
       CAST(sum(net_revenue) AS DOUBLE) AS net_revenue
FROM priced GROUP BY category, status"""

COUNTRY_STATUS_MATRIX_SQL = f"""WITH {PRICED_CTE}
SELECT country, count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE status = 'PENDING') AS pending,
       count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled
FROM priced GROUP BY country"""

REVENUE_ROLLUP_SQL = f"""WITH {PRICED_CTE},
c AS (SELECT country, category, CAST(net_revenue * 100 AS BIGINT) AS cents FROM priced WHERE status = 'COMPLETED')
SELECT 'country_category' AS level, country, category, CAST(sum(cents) AS DOUBLE) / 100 AS total_revenue,
       count(*) AS order_count FROM c GROUP BY country, category
UNION ALL
SELECT 'country', country, NULL, CAST(sum(cents) AS DOUBLE) / 100, count(*) FROM c GROUP BY country
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(cents) AS DOUBLE) / 100, count(*) FROM c"""

HOT_CUSTOMERS_SQL = """
WITH c AS (SELECT customer_id, count(*) AS row_count FROM order_records WHERE customer_id IS NOT NULL
           GROUP BY customer_id),
t AS (SELECT count(*) AS n FROM order_records WHERE customer_id IS NOT NULL)
SELECT customer_id, row_count, row_count / n AS share FROM c, t WHERE row_count >= 0.01 * n"""

COLUMN_NULL_PROFILE_SQL = """
SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count, 0 AS nan_count, 0 AS blank_count FROM order_records
UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), 0, 0 FROM order_records
UNION ALL SELECT 'product', count(*) FILTER (WHERE product IS NULL), 0, count(*) FILTER (WHERE trim(product, ' ') = '') FROM order_records
UNION ALL SELECT 'category', count(*) FILTER (WHERE category IS NULL), 0, count(*) FILTER (WHERE trim(category, ' ') = '') FROM order_records
UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL), 0, 0 FROM order_records
UNION ALL SELECT 'unit_price', count(*) FILTER (WHERE unit_price IS NULL), count(*) FILTER (WHERE isnan(unit_price)), 0 FROM order_records
UNION ALL SELECT 'order_date', count(*) FILTER (WHERE order_date IS NULL), 0, count(*) FILTER (WHERE trim(order_date, ' ') = '') FROM order_records
UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL), 0, count(*) FILTER (WHERE trim(country, ' ') = '') FROM order_records
UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL), 0, count(*) FILTER (WHERE trim(status, ' ') = '') FROM order_records
UNION ALL SELECT 'batch_date', count(*) FILTER (WHERE batch_date IS NULL), 0, 0 FROM order_records
UNION ALL SELECT 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL), 0, 0 FROM order_records"""

DUPLICATE_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_records WHERE order_id IS NOT NULL),
n AS (SELECT order_id, count(*) AS row_count FROM order_records WHERE order_id IS NOT NULL GROUP BY order_id),
v AS (SELECT order_id, count(*) AS distinct_rows, count(DISTINCT status) AS status_values FROM d GROUP BY order_id),
o AS (SELECT order_id, count(*) AS variants FROM (SELECT DISTINCT order_id, customer_id, product, category,
        quantity, unit_price, order_date, country, status FROM d) GROUP BY order_id)
SELECT n.order_id, n.row_count, v.distinct_rows, v.status_values, o.variants > 1 AS conflicting
FROM n JOIN v USING (order_id) JOIN o USING (order_id) WHERE n.row_count > 1"""

BATCH_PROFILE_SQL = f"""
WITH r AS (SELECT *, min(batch_date) OVER (PARTITION BY order_id) AS first_batch FROM order_records)
SELECT batch_date, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
       count(*) FILTER (WHERE order_id IS NOT NULL AND batch_date > first_batch) AS resent_rows,
       count(*) FILTER (WHERE order_date IS NOT NULL AND ({_DATE.format(c='order_date')}) IS NULL) AS bad_dates
FROM r GROUP BY batch_date"""

ARRIVAL_LAG_HISTOGRAM_SQL = f"""
SELECT CAST(batch_date - d AS INTEGER) AS lag_days, count(*) AS row_count
FROM (SELECT batch_date, {_DATE.format(c='order_date')} AS d FROM order_records) WHERE d IS NOT NULL
GROUP BY 1"""

REJECTED_ORDERS_SQL = f"""
WITH t AS (
  SELECT *, CASE WHEN order_id IS NULL OR customer_id IS NULL OR product IS NULL THEN 'missing_required'
                 WHEN status IS NULL OR status NOT IN ('Completed', 'Pending', 'Cancelled')
                   THEN 'status_not_allowed' END AS reason
  FROM order_records
),
c AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC,
      customer_id ASC NULLS LAST, {_STD.format(c='product')} ASC NULLS LAST, category ASC NULLS LAST,
      quantity ASC NULLS LAST, unit_price ASC NULLS LAST, {_DATE.format(c='order_date')} ASC NULLS LAST,
      {_STD.format(c='country')} ASC NULLS LAST, {_STD.format(c='status')} ASC NULLS LAST,
      batch_date ASC NULLS LAST, product ASC NULLS LAST, order_date ASC NULLS LAST,
      country ASC NULLS LAST, status ASC NULLS LAST) AS rn
  FROM t WHERE reason IS NULL
)
SELECT * FROM t WHERE reason IS NOT NULL
UNION ALL
SELECT * EXCLUDE (rn, reason), 'duplicate' AS reason FROM c WHERE rn > 1"""

# Queries that write and read layers return what their SQL here computes
# without the round trip.
RECORDS_TO_BRONZE_SQL = "SELECT * FROM order_records"

GOLD_LAYER_READ_SQL = f"""WITH {PRICED_CTE}, {GOLD_FROM_PRICED}
SELECT nullif(country, '') AS country, product, category, total_revenue, units_sold, order_count,
       avg_order_value FROM gold"""

GOLD_PRUNED_READ_SQL = f"""WITH {PRICED_CTE}, {GOLD_FROM_PRICED}
SELECT * FROM gold WHERE country = 'INDIA'"""

GOLD_FOLDER_COUNTS_SQL = f"""WITH {PRICED_CTE}, {GOLD_FROM_PRICED}
SELECT nullif(country, '') AS country, count(*) AS row_count FROM gold GROUP BY 1"""

STORED_SILVER_CHECKS_SQL = f"""WITH {PRICED_CTE},
m AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE order_id IS NULL) AS n_oid,
         count(*) FILTER (WHERE product IS NULL) AS n_prod,
         count(*) FILTER (WHERE status IS NULL) AS n_status,
         count(*) FILTER (WHERE net_revenue < 0) AS neg
  FROM priced
), r AS (
  SELECT 1 AS position, 'min_rows' AS check_name, NULL AS column_name, n AS observed, 100 AS threshold FROM m
  UNION ALL SELECT 2, 'not_null', 'order_id', n_oid, NULL FROM m
  UNION ALL SELECT 3, 'not_null', 'product', n_prod, NULL FROM m
  UNION ALL SELECT 4, 'not_null', 'status', n_status, NULL FROM m
  UNION ALL SELECT 5, 'non_negative', 'net_revenue', neg, NULL FROM m
)
SELECT position, check_name, column_name, observed, threshold,
       CASE WHEN check_name = 'min_rows' THEN observed >= threshold ELSE observed = 0 END AS passed
FROM r"""

CURRENT_ORDER_STATE_CTE = """
current_state AS (
  SELECT order_id, customer_id, product, category, quantity, unit_price, order_date, country, status,
         change_id, changed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM order_changes)
  WHERE rn = 1 AND op <> 'delete'
)"""

APPLY_ORDER_CHANGES_SQL = f"WITH {CURRENT_ORDER_STATE_CTE} SELECT * FROM current_state"

GOLD_FROM_CHANGES_SQL = f"""WITH {CURRENT_ORDER_STATE_CTE},
priced_src AS (
  SELECT order_id, customer_id, {_STD.format(c='product')} AS product, category, quantity, unit_price,
         {_DATE.format(c='order_date')} AS order_date, {_STD.format(c='country')} AS country,
         {_STD.format(c='status')} AS status
  FROM current_state
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product IS NOT NULL
    AND status IN ('Completed', 'Pending', 'Cancelled')
),
priced AS (
  SELECT *, CAST(round(t - d, 2) AS DECIMAL(18,2)) AS net_revenue FROM (
    SELECT *, CASE WHEN category = 'Electronics' THEN t * 0.10 ELSE 0 END AS d FROM (
      SELECT *, CAST(quantity AS DECIMAL(10,0))
                * CAST(CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS DECIMAL(18,4)) AS t
      FROM priced_src))
),
{GOLD_FROM_PRICED}
SELECT * FROM gold"""

STATUS_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_records WHERE order_id IS NOT NULL),
s AS (
  SELECT order_id, {std} AS to_status,
         lag({std}) OVER w AS from_status, row_number() OVER w AS n
  FROM d
  WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at, customer_id NULLS LAST, product NULLS LAST,
               category NULLS LAST, quantity NULLS LAST, unit_price NULLS LAST, order_date NULLS LAST,
               country NULLS LAST, status NULLS LAST, batch_date NULLS LAST)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM s WHERE n > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status""".replace("{std}", _STD.format(c="status"))

CUSTOMER_COHORTS_SQL = f"""WITH {PRICED_CTE},
m AS (
  SELECT customer_id, strftime(order_date, '%Y-%m') AS order_month,
         sum(CAST(net_revenue * 100 AS BIGINT)) AS cents, count(*) AS n
  FROM priced WHERE status = 'COMPLETED' AND order_date IS NOT NULL
  GROUP BY 1, 2
),
t AS (SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM m)
SELECT cohort_month, order_month, count(*) AS customers, CAST(sum(n) AS BIGINT) AS order_count,
       CAST(sum(cents) AS DOUBLE) / 100 AS total_revenue
FROM t GROUP BY 1, 2"""

# Single-operator queries (strata.plans.operator_queries).
REQUIRED_PRESENT_SQL = """
SELECT * FROM order_records WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product IS NOT NULL"""

ALLOWED_STATUS_SQL = "SELECT * FROM order_records WHERE status IN ('Completed', 'Pending', 'Cancelled')"

COMPLETED_PRICED_SQL = f"""WITH {PRICED_CTE}
SELECT * REPLACE (CAST(total_revenue AS DOUBLE) AS total_revenue, CAST(discount AS DOUBLE) AS discount,
                  CAST(net_revenue AS DOUBLE) AS net_revenue)
FROM priced WHERE status = 'COMPLETED'"""

STANDARDIZED_RECORDS_SQL = f"""
SELECT * REPLACE ({_STD.format(c='product')} AS product, {_STD.format(c='country')} AS country,
                  {_STD.format(c='status')} AS status)
FROM order_records"""

PARSED_DATES_SQL = f"SELECT * REPLACE ({_DATE.format(c='order_date')} AS order_date) FROM order_records"

GROSS_REVENUE_SQL = f"""WITH {PRICED_CTE}
SELECT order_id, quantity, unit_price, CAST(total_revenue AS DOUBLE) AS total_revenue FROM priced"""

CATEGORY_DISCOUNT_SQL = f"""WITH {PRICED_CTE}
SELECT order_id, category, CAST(total_revenue AS DOUBLE) AS total_revenue, CAST(discount AS DOUBLE) AS discount
FROM priced"""

NET_REVENUE_SQL = f"""WITH {PRICED_CTE}
SELECT order_id, CAST(total_revenue AS DOUBLE) AS total_revenue, CAST(discount AS DOUBLE) AS discount,
       CAST(net_revenue AS DOUBLE) AS net_revenue
FROM priced"""

LATEST_PER_ORDER_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {SURVIVOR_ORDER}) AS rn FROM order_records)
WHERE rn = 1"""

SALES_SUMMARY_SQL = f"""WITH {PRICED_CTE}, {GOLD_FROM_PRICED}
SELECT country, product, category, total_revenue, units_sold, order_count FROM gold"""

AVERAGE_ORDER_VALUE_SQL = f"""WITH {PRICED_CTE}, {GOLD_FROM_PRICED}
SELECT country, product, category, avg_order_value FROM gold"""

MIN_ROWS_CHECK_SQL = """
SELECT 1 AS position, 'min_rows' AS check_name, NULL AS column_name, count(*) AS observed, 100 AS threshold,
       count(*) >= 100 AS passed
FROM order_records"""

NOT_NULL_CHECK_SQL = """
SELECT * , observed = 0 AS passed FROM (
  SELECT 1 AS position, 'not_null' AS check_name, 'order_id' AS column_name,
         count(*) FILTER (WHERE order_id IS NULL) AS observed, NULL AS threshold FROM order_records
  UNION ALL SELECT 2, 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), NULL FROM order_records
  UNION ALL SELECT 3, 'not_null', 'product', count(*) FILTER (WHERE product IS NULL), NULL FROM order_records
  UNION ALL SELECT 4, 'not_null', 'status', count(*) FILTER (WHERE status IS NULL), NULL FROM order_records)"""

UNIQUE_KEY_CHECK_SQL = """
SELECT 1 AS position, 'unique_key' AS check_name, 'order_id' AS column_name,
       count(*) - count(DISTINCT coalesce(CAST(order_id AS VARCHAR), '<null>')) AS observed, NULL AS threshold,
       count(*) - count(DISTINCT coalesce(CAST(order_id AS VARCHAR), '<null>')) = 0 AS passed
FROM order_records"""

ACCEPTED_VALUES_CHECK_SQL = """
SELECT 1 AS position, 'accepted_values' AS check_name, 'status' AS column_name, n AS observed, NULL AS threshold,
       n = 0 AS passed
FROM (SELECT count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('Completed', 'Pending', 'Cancelled')) AS n
      FROM order_records)"""

NON_NEGATIVE_CHECK_SQL = """
SELECT *, observed = 0 AS passed FROM (
  SELECT 1 AS position, 'non_negative' AS check_name, 'quantity' AS column_name,
         count(*) FILTER (WHERE quantity < 0) AS observed, NULL AS threshold FROM order_records
  UNION ALL SELECT 2, 'non_negative', 'unit_price', count(*) FILTER (WHERE unit_price < 0 AND NOT isnan(unit_price)),
         NULL FROM order_records)"""

ANY_MATCH_CHECK_SQL = """
SELECT 1 AS position, 'any_match' AS check_name, 'status' AS column_name, n AS observed, NULL AS threshold,
       n > 0 AS passed
FROM (SELECT count(*) FILTER (WHERE status = 'Completed') AS n FROM order_records)"""
