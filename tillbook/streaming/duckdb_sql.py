"""DuckDB reference queries for testing the streaming tables after all input is processed."""

from tillbook.operators.duckdb_sql import CONSOLIDATION_CTES, parse_iso_timestamp, total

STREAM_ORDER_DEDUP = f"""
    SELECT order_id, batch_date, order_pos, customer_id, channel,
           {parse_iso_timestamp("created_at")} AS created_at, coalesce(len(items), 0) AS item_count,
           count(*) OVER (PARTITION BY order_id) AS paid_copies
    FROM order_feed WHERE payment_status = 'paid' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date, order_pos) = 1"""

STREAM_HOURLY_CITY_SALES = f"""
    WITH {CONSOLIDATION_CTES}
    SELECT date_trunc('hour', {parse_iso_timestamp("created_at")})::TIMESTAMP AS hour_start, city, channel,
           count(DISTINCT (batch_date, order_pos)) AS order_rows,
           {total("qty")}::BIGINT AS items_sold, {total("qty * unit_price")}::DOUBLE AS gross
    FROM items
    JOIN (SELECT customer_id, min(city) AS city FROM customers WHERE is_active GROUP BY ALL)
        USING (customer_id)
    WHERE payment_status = 'paid' AND order_id IS NOT NULL AND unit_price >= 0
          AND hour_start IS NOT NULL AND city IS NOT NULL AND channel IS NOT NULL
    GROUP BY hour_start, city, channel"""

STREAM_REJECT_RATE_ALERTS = f"""
    WITH {CONSOLIDATION_CTES},
    windowed AS (
        SELECT unit_price, time_bucket(INTERVAL 2 HOUR, {parse_iso_timestamp("created_at")})
                           - to_hours(unnest([0, 2, 4])) AS window_start
        FROM items WHERE payment_status = 'paid')
    SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, count(*) AS line_count,
           count(*) FILTER (unit_price < 0) AS rejected_lines,
           rejected_lines / line_count AS reject_rate
    FROM windowed WHERE window_start IS NOT NULL
    GROUP BY window_start HAVING rejected_lines >= 3 AND 20 * rejected_lines > line_count"""

STREAM_ORDER_REFUND_MATCH = f"""
    SELECT order_id, batch_date, order_pos, ordered_at, refund_id, amount::DOUBLE AS amount,
           r.created_at AS refunded_at
    FROM (SELECT *, {parse_iso_timestamp("created_at")} AS ordered_at FROM order_feed)
    JOIN refunds r USING (order_id)
    WHERE payment_status = 'paid'
          AND r.created_at BETWEEN ordered_at AND ordered_at + INTERVAL 168 HOUR"""

STREAM_REFUND_TOTALS_UPSERT = f"""
    SELECT order_id, count(*) AS refund_rows, count(DISTINCT refund_id) AS distinct_refunds,
           {total("amount")}::DOUBLE AS refunds_amount, min(created_at) AS first_refund_at,
           max(created_at) AS last_refund_at
    FROM refunds WHERE order_id IS NOT NULL GROUP BY order_id"""

STREAM_UNPAID_ORDERS = """
    WITH pending AS (
        SELECT order_id, min(batch_date) AS pending_since, min(batch_date) + 2 AS deadline
        FROM order_feed WHERE payment_status = 'pending' AND order_id IS NOT NULL GROUP BY ALL),
    settled AS (
        SELECT order_id, batch_date AS settled_on, payment_status AS settled_as
        FROM order_feed WHERE payment_status IN ('paid', 'cancelled')
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date, order_pos) = 1)
    SELECT * FROM pending LEFT JOIN settled USING (order_id)
    WHERE deadline <= (SELECT max(batch_date) FROM order_feed)
          AND (settled_on IS NULL OR settled_on > deadline)"""
