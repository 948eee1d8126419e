"""Reference SQL, in DuckDB's dialect, for reports that compare several states or sources of the orders.

The cleaning and pricing steps are those of :mod:`strata.plans.catalog_sql`,
applied to other rows or once per month end.
"""

from strata.plans.catalog_sql import (
    APPLY_ORDER_CHANGES_SQL,
    GOLD_FROM_PRICED,
    GOLD_SUMMARY_SQL,
    MONTHLY_REVENUE_BY_COUNTRY_SQL,
    PRICED_CTE,
    SURVIVOR_ORDER,
    _DATE,
    _STD,
)

_PRICED_PER_MONTH_END = (
    PRICED_CTE.replace("SELECT order_id,", "SELECT as_of, order_id,")
    .replace("FROM order_records", "FROM known_records")
    .replace("PARTITION BY order_id", "PARTITION BY as_of, order_id")
)

REVENUE_AS_REPORTED_SQL = f"""
WITH month_ends AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(batch_date)), max(batch_date), INTERVAL 1 MONTH)) AS DATE)) AS as_of
  FROM order_records
),
known_records AS (SELECT as_of, r.* FROM month_ends JOIN order_records r ON batch_date <= as_of),
{_PRICED_PER_MONTH_END}
SELECT as_of, strftime(order_date, '%Y-%m') AS order_month,
       CAST(sum(CAST(net_revenue * 100 AS BIGINT)) AS DOUBLE) / 100 AS total_revenue, count(*) AS order_count
FROM priced WHERE status = 'COMPLETED' AND order_date IS NOT NULL GROUP BY ALL"""

ORDER_HISTORY_SQL = """
WITH counting AS (
  SELECT DISTINCT * FROM order_changes
  QUALIFY rank() OVER (PARTITION BY order_id, changed_at ORDER BY change_id DESC) = 1
),
lasting AS (SELECT *, lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at) AS valid_to FROM counting)
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY changed_at) AS INTEGER) AS version,
       changed_at AS valid_from, valid_to, change_id, customer_id, product, category, quantity, unit_price,
       order_date, country, status
FROM lasting WHERE op <> 'delete'"""

_STANDARD_COLUMNS = (
    f"{_STD.format(c='product')} AS product, {_DATE.format(c='order_date')} AS order_date, "
    f"{_STD.format(c='country')} AS country, {_STD.format(c='status')} AS status"
)
_COMPARED = ("customer_id", "product", "category", "quantity", "unit_price", "order_date", "country", "status")
_DIFFERING = ", ".join(f"CASE WHEN e.{c} IS DISTINCT FROM f.{c} THEN '{c}' END" for c in _COMPARED)

SOURCE_RECONCILIATION_SQL = f"""
WITH extract AS (
  SELECT * FROM (SELECT * REPLACE ({_STANDARD_COLUMNS}) FROM order_records WHERE order_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {SURVIVOR_ORDER}) = 1
),
feed AS (SELECT * REPLACE ({_STANDARD_COLUMNS}) FROM ({APPLY_ORDER_CHANGES_SQL})),
paired AS (
  SELECT coalesce(e.order_id, f.order_id) AS order_id, e.order_id IS NULL AS not_extracted, f.order_id IS NULL AS not_fed,
         list_filter([{_DIFFERING}], lambda c: c IS NOT NULL) AS differing
  FROM extract e FULL JOIN feed f ON e.order_id = f.order_id
)
SELECT order_id,
       CASE WHEN not_extracted THEN 'only_feed'
            WHEN not_fed AND order_id IN (SELECT order_id FROM order_changes) THEN 'deleted_in_feed'
            WHEN not_fed THEN 'only_extract' WHEN len(differing) > 0 THEN 'different' ELSE 'equal' END AS result,
       CASE WHEN NOT not_extracted AND NOT not_fed THEN differing END AS differing_columns
FROM paired"""

_ON_TIME_GOLD = f"WITH {PRICED_CTE.replace('FROM order_records', 'FROM on_time_records')}, {GOLD_FROM_PRICED} SELECT * FROM gold"

LATE_ROW_IMPACT_SQL = f"""
WITH on_time_records AS (
  SELECT * FROM order_records WHERE coalesce(batch_date - {_DATE.format(c='order_date')} <= 30, TRUE)
),
with_late AS ({GOLD_SUMMARY_SQL}),
on_time AS ({_ON_TIME_GOLD}),
sides AS (
  SELECT coalesce(a.country, b.country) AS country, coalesce(a.product, b.product) AS product,
         coalesce(a.category, b.category) AS category, a.total_revenue, a.units_sold, coalesce(a.order_count, 0) AS order_count,
         b.total_revenue AS on_time_revenue, b.units_sold AS on_time_units, coalesce(b.order_count, 0) AS on_time_order_count
  FROM with_late a FULL JOIN on_time b ON a.country IS NOT DISTINCT FROM b.country
   AND a.product IS NOT DISTINCT FROM b.product AND a.category IS NOT DISTINCT FROM b.category
)
SELECT * FROM sides
WHERE (total_revenue, units_sold, order_count) IS DISTINCT FROM (on_time_revenue, on_time_units, on_time_order_count)"""

_REPLAYED_GOLD = f"WITH {PRICED_CTE.replace('FROM order_records', 'FROM renamed_records')}, {GOLD_FROM_PRICED} SELECT * FROM gold"

STATUS_RULE_REPLAY_SQL = f"""
WITH renamed_records AS (
  SELECT * REPLACE (CASE {_STD.format(c='status')} WHEN 'COMPLETED' THEN 'Completed' WHEN 'PENDING' THEN 'Pending'
                    WHEN 'CANCELLED' THEN 'Cancelled' END AS status)
  FROM order_records
),
live AS ({GOLD_SUMMARY_SQL}),
replayed AS ({_REPLAYED_GOLD})
SELECT coalesce(a.country, b.country) AS country, coalesce(a.product, b.product) AS product,
       coalesce(a.category, b.category) AS category, a.total_revenue, coalesce(a.order_count, 0) AS order_count,
       b.total_revenue AS live_revenue, coalesce(b.order_count, 0) AS live_order_count
FROM replayed a FULL JOIN live b ON a.country IS NOT DISTINCT FROM b.country
 AND a.product IS NOT DISTINCT FROM b.product AND a.category IS NOT DISTINCT FROM b.category"""

MISSED_DISCOUNTS_SQL = f"""WITH {PRICED_CTE},
electronics AS (
  SELECT product FROM priced GROUP BY product HAVING 2 * count(*) FILTER (category = 'Electronics') > count(*)
)
SELECT order_id, product, category, status, CAST(net_revenue AS DOUBLE) AS net_revenue,
       CAST(total_revenue * 0.10 AS DOUBLE) AS missed_discount,
       CAST(round(total_revenue - total_revenue * 0.10, 2) AS DOUBLE) AS corrected_net_revenue
FROM priced WHERE product IN (FROM electronics) AND category IS DISTINCT FROM 'Electronics' AND total_revenue IS NOT NULL"""

COUNTRY_REVENUE_TREND_SQL = f"""
WITH monthly AS ({MONTHLY_REVENUE_BY_COUNTRY_SQL}),
paired AS (
  SELECT m.order_month, m.country, m.total_revenue, p.total_revenue AS previous_revenue,
         round(m.total_revenue - p.total_revenue, 2) AS revenue_change
  FROM monthly m LEFT JOIN monthly p ON m.country IS NOT DISTINCT FROM p.country
   AND p.order_month = strftime(CAST(m.order_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
)
SELECT *, revenue_change / nullif(previous_revenue, 0) AS change_ratio FROM paired"""

STALE_DELIVERIES_SQL = f"""
WITH versions AS ({ORDER_HISTORY_SQL}),
matched AS (
  SELECT r.order_id, r.batch_date, r.ingested_at, r.status AS delivered_status, v.status AS feed_status, v.valid_from AS feed_since
  FROM order_records r JOIN versions v ON r.order_id = v.order_id AND v.valid_from <= r.ingested_at
   AND (v.valid_to IS NULL OR r.ingested_at < v.valid_to)
  WHERE {_STD.format(c='r.status')} IS DISTINCT FROM {_STD.format(c='v.status')}
)
SELECT m.*, CASE WHEN EXISTS (
    SELECT 1 FROM versions e WHERE e.order_id = m.order_id AND e.valid_from < m.feed_since
    AND {_STD.format(c='e.status')} IS NOT DISTINCT FROM {_STD.format(c='m.delivered_status')}
  ) THEN 'outdated' ELSE 'unexpected' END AS reason
FROM matched m"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {PRICED_CTE},
bought AS (SELECT DISTINCT customer_id, product FROM priced WHERE status = 'COMPLETED' AND customer_id <> 1),
buyers AS (SELECT product, count(*) AS n FROM bought GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS customers_both
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product < b.product GROUP BY ALL
)
SELECT product_a, product_b, customers_both, a.n AS customers_a, b.n AS customers_b,
       customers_both * CAST((SELECT count(DISTINCT customer_id) FROM bought) AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN buyers a ON a.product = product_a JOIN buyers b ON b.product = product_b"""
