"""DuckDB reference queries that compute the expected results of the quality checks in tests."""

from tillbook.operators.duckdb_sql import (
    CONSOLIDATION_CTES,
    SALES_CTES,
    parse_iso_timestamp,
    total,
)

_RULES = [
    ("customers", "customer_id", "not_null"),
    ("customers", "is_active", "not_null"),
    ("customers", "customer_id", "unique"),
    ("refunds", "refund_id", "not_null"),
    ("refunds", "order_id", "not_null"),
    ("refunds", "amount", "not_null"),
    ("refunds", "created_at", "not_null"),
    ("refunds", "refund_id", "unique"),
]
_VIOLATIONS = {
    "not_null": "count(*) - count({0})",
    "unique": "count({0}) - count(DISTINCT {0})",
}
_ACTIVE_ROW_COUNT = (
    "(SELECT count(*) FROM customers WHERE customer_id = f.customer_id AND is_active)"
)
_CUSTOMER_EXISTS = (
    "EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = f.customer_id)"
)

AUDIT_SOURCE_CONSTRAINTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
               {_VIOLATIONS[rule].format(column)} AS violations, count(*) AS rows_checked
        FROM {table}""" for table, column, rule in _RULES
)

FEED_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT batch_date, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
               max(length({column})) AS max_length,
               first({column} ORDER BY copies DESC, {column}) AS top_value, max(copies) AS top_count
        FROM (SELECT *, count({column}) OVER (PARTITION BY batch_date, {column}) AS copies
              FROM order_feed)
        GROUP BY batch_date"""
    for column in ("order_id", "customer_id", "channel", "created_at", "payment_status")
)

LINE_DISPOSITION = f"""
    WITH {CONSOLIDATION_CTES}
    SELECT batch_date, fate, count(*) AS line_count, {total("qty")}::BIGINT AS units,
           {total("qty * unit_price")}::DOUBLE AS line_value
    FROM (SELECT *, CASE WHEN payment_status IS DISTINCT FROM 'paid' THEN 'unpaid'
                         WHEN unit_price < 0 THEN 'negative_price'
                         WHEN unit_price IS NULL THEN 'null_price'
                         WHEN NOT {_CUSTOMER_EXISTS} THEN 'unknown_customer'
                         WHEN {_ACTIVE_ROW_COUNT} = 0 THEN 'inactive_customer'
                         WHEN order_id IS NULL THEN 'null_order_id' ELSE 'counted' END AS fate
          FROM items f)
    GROUP BY batch_date, fate"""

DUPLICATE_ORDER_INFLATION = f"""
    WITH paid AS (
        SELECT batch_date, {_ACTIVE_ROW_COUNT} AS active_rows,
               list_sum([i.qty * i.unit_price FOR i IN items IF i.unit_price >= 0]) AS basket,
               CASE WHEN order_pos > min(order_pos) OVER (PARTITION BY batch_date, order_id)
                    THEN 'same'
                    WHEN batch_date > min(batch_date) OVER (PARTITION BY order_id) THEN 'later'
                    ELSE 'first' END AS kind
        FROM order_feed f WHERE payment_status = 'paid' AND order_id IS NOT NULL)
    SELECT batch_date, count(*) FILTER (kind = 'same') AS same_file_copies,
           count(*) FILTER (kind = 'later') AS later_file_copies,
           {total("value", "kind = 'first'")}::DOUBLE AS first_gross,
           {total("value", "kind = 'same'")}::DOUBLE AS same_file_gross,
           {total("value", "kind = 'later'")}::DOUBLE AS later_file_gross,
           {total("value * (active_rows - 1)")}::DOUBLE AS customer_repeat_gross,
           {total("value * active_rows")}::DOUBLE AS published_gross
    FROM (SELECT *, if(active_rows > 0, basket, 0) AS value FROM paid)
    GROUP BY batch_date"""

_DIFFERING_FIELDS = ", ".join(
    f"if(count(DISTINCT to_json([{name}])) > 1, '{name}', NULL)"
    for name in ("customer_id", "channel", "created_at", "payment_status", "items")
)

DUPLICATE_ORDER_CONFLICTS = f"""
    SELECT order_id, count(*) AS copies, count(*) FILTER (payment_status = 'paid') AS paid_copies,
           count(DISTINCT batch_date) AS files, min(batch_date) AS first_batch,
           max(batch_date) AS last_batch, concat_ws(',', {_DIFFERING_FIELDS}) AS differing_fields
    FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""

RESUBMITTED_ORDERS = f"""
    WITH {SALES_CTES}
    SELECT order_id, lag(order_id) OVER twins AS previous_order_id, customer_id, created_at,
           date_diff('second', lag(created_at) OVER twins, created_at) AS gap_seconds,
           gross::DOUBLE AS gross
    FROM timed_sales
    WINDOW twins AS (
        PARTITION BY customer_id, to_json(list_sort(items)) ORDER BY created_at, order_id)
    QUALIFY gap_seconds <= 600"""

PAYMENT_STATUS_TRANSITIONS = """
    WITH steps AS (
        SELECT order_id, lag(payment_status) OVER rows_of_order AS from_status,
               payment_status AS to_status, batch_date - lag(batch_date) OVER rows_of_order AS days
        FROM order_feed WHERE order_id IS NOT NULL
        WINDOW rows_of_order AS (PARTITION BY order_id ORDER BY batch_date, order_pos))
    SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
           count(*) FILTER (days <> 0) AS across_files, avg(days) AS mean_days,
           count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
    FROM steps WHERE days IS NOT NULL GROUP BY from_status, to_status"""

LATE_ORDER_ARRIVALS = f"""
    WITH first_rows AS (
        SELECT *, ({parse_iso_timestamp("created_at")})::DATE AS order_date
        FROM order_feed WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date, order_pos) = 1)
    SELECT *, sum(orders) OVER (PARTITION BY order_date ORDER BY lag_days)
              / sum(orders) OVER (PARTITION BY order_date) AS cumulative_share
    FROM (SELECT order_date, batch_date - order_date AS lag_days, count(*) AS orders,
                 count(*) FILTER (payment_status = 'paid') AS paid_orders
          FROM first_rows WHERE order_date IS NOT NULL GROUP BY ALL)"""

EXCLUDED_CUSTOMER_REVENUE = f"""
    WITH {SALES_CTES}
    SELECT customer_id, cause, count(DISTINCT order_id) AS orders, sum(value)::DOUBLE AS gross,
           min(batch_date) AS first_batch, max(batch_date) AS last_batch
    FROM (SELECT *, CASE WHEN customer_id IS NULL THEN 'missing_id'
                         WHEN {_CUSTOMER_EXISTS} THEN 'inactive' ELSE 'unknown' END AS cause
          FROM first_paid f WHERE {_ACTIVE_ROW_COUNT} = 0)
    JOIN first_paid_lines USING (order_id)
    GROUP BY customer_id, cause"""

REFUND_RECONCILIATION = f"""
    WITH {CONSOLIDATION_CTES},
    judged AS (
        SELECT *, (SELECT count(*) FROM history h WHERE h.order_id = r.order_id) AS bookings,
               (SELECT count(*) FROM order_feed f WHERE f.order_id = r.order_id) AS feed_rows,
               (SELECT count(*) FROM order_feed f
                WHERE f.order_id = r.order_id AND payment_status = 'paid') AS paid_rows
        FROM refunds r)
    SELECT created_at::DATE AS refund_date,
           CASE WHEN order_id IS NULL THEN 'no_order_id' WHEN feed_rows = 0 THEN 'unknown_order'
                WHEN paid_rows = 0 THEN 'unpaid_order' WHEN bookings = 0 THEN 'excluded_order'
                WHEN bookings = 1 THEN 'booked_once' ELSE 'booked_repeatedly' END AS outcome,
           count(*) AS refund_rows, {total("amount")}::DOUBLE AS amount,
           {total("amount * bookings")}::DOUBLE AS booked_amount
    FROM judged GROUP BY refund_date, outcome"""

OVER_REFUNDED_ORDERS = f"""
    WITH {SALES_CTES},
    so_far AS (
        SELECT order_id, created_at,
               sum(coalesce(amount, 0)) OVER (PARTITION BY order_id ORDER BY created_at) AS amount
        FROM refunds WHERE created_at IS NOT NULL)
    SELECT order_id, customer_id, gross::DOUBLE AS gross, refund_rows, net::DOUBLE AS net,
           (SELECT min(r.created_at) FROM so_far r
            WHERE r.order_id = s.order_id AND s.gross + r.amount < 0) AS negative_since
    FROM sales s WHERE refund_rows > 0 AND net < 0"""

DUPLICATE_REFUND_SUSPECTS = """
    SELECT refund_id, order_id, amount::DOUBLE AS amount, created_at,
           lag(refund_id) OVER alike AS previous_refund_id,
           date_diff('microsecond', lag(created_at) OVER alike, created_at) / 1e6 AS gap_seconds
    FROM (SELECT DISTINCT refund_id, order_id, amount, created_at FROM refunds)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW alike AS (PARTITION BY order_id, amount ORDER BY created_at, refund_id)
    QUALIFY previous_refund_id <> refund_id AND gap_seconds <= 600"""

PRICE_OUTLIER_LINES = f"""
    WITH {CONSOLIDATION_CTES},
    priced AS (
        SELECT * FROM items WHERE payment_status = 'paid' AND sku IS NOT NULL AND unit_price > 0),
    usual AS (
        SELECT sku, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual
        FROM priced GROUP BY sku HAVING count(*) >= 5)
    SELECT batch_date, order_pos, item_pos, order_id, sku, unit_price::DOUBLE AS unit_price,
           usual::DOUBLE AS usual_price, if(priced.unit_price > usual, 'high', 'low') AS direction
    FROM priced JOIN usual USING (sku) WHERE unit_price > 3 * usual OR 3 * unit_price < usual"""

ORDER_AUDIT_SAMPLE = f"""
    WITH {SALES_CTES}
    SELECT order_id, city, channel, gross::DOUBLE AS gross, net::DOUBLE AS net,
           count(*) OVER (PARTITION BY city, channel) AS stratum_orders,
           stratum_orders / ceil(stratum_orders / 100) AS weight
    FROM sales
    QUALIFY row_number() OVER (PARTITION BY city, channel ORDER BY sha256(order_id))
            <= ceil(stratum_orders / 100)"""
