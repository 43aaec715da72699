"""DuckDB SQL reference implementations of the exact reports, used by the tests."""

from tillbook.operators.duckdb_sql import (
    CONSOLIDATION_CTES,
    SALES_CTES,
    parse_iso_timestamp,
    total,
)

SALES_CUBE = f"""
    WITH {CONSOLIDATION_CTES}
    SELECT month, city, channel, count(*) AS orders_count,
           count(DISTINCT customer_id) AS unique_customers, sum(items_sold)::BIGINT AS items_sold,
           sum(gross_revenue)::DOUBLE AS gross_revenue_eur,
           sum(refunds_amount)::DOUBLE AS refunds_eur, sum(net_revenue)::DOUBLE AS net_revenue_eur
    FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM history)
    WHERE month IS NOT NULL AND city IS NOT NULL AND channel IS NOT NULL
    GROUP BY CUBE (month, city, channel) HAVING count(*) > 0"""

CITY_REVENUE_TREND = f"""
    WITH {SALES_CTES},
    daily AS (
        SELECT city, date AS day, sum(net) AS amount
        FROM timed_sales JOIN calendar USING (date) WHERE city IS NOT NULL GROUP BY ALL)
    SELECT city, date, {total("amount", "day = date")}::DOUBLE AS net,
           {total("amount", "day BETWEEN date - 6 AND date")}::DOUBLE AS net_7d,
           {total("amount", "day BETWEEN date_trunc('month', date) AND date")}::DOUBLE
               AS net_month_to_date,
           if(date - 7 >= min(first_day),
              {total("amount", "day = date")} - {total("amount", "day = date - 7")},
              NULL)::DOUBLE AS week_change
    FROM daily, calendar, span GROUP BY city, date"""

_SAME_WEEKDAY_BEFORE = "date - day IN (7, 14, 21, 28)"

DAILY_REVENUE_ANOMALIES = f"""
    WITH {SALES_CTES},
    daily AS (
        SELECT city, date AS day, sum(gross) AS amount, count(*) AS sale_count
        FROM timed_sales WHERE city IS NOT NULL GROUP BY ALL),
    judged AS (
        SELECT city, date, {total("amount", "day = date")} AS today,
               {total("amount", _SAME_WEEKDAY_BEFORE)} AS earlier,
               {total("sale_count", _SAME_WEEKDAY_BEFORE)} AS earlier_sales
        FROM daily, calendar, span WHERE date >= first_day + 28 GROUP BY city, date)
    SELECT city, date, today::DOUBLE AS gross, earlier::DOUBLE / 4 AS baseline,
           if(2 * today > earlier, 'spike', 'drop') AS direction
    FROM judged
    WHERE earlier > 0 AND earlier_sales >= 10 AND (2 * today > earlier OR 8 * today < earlier)"""

CHANNEL_MIX_BY_CITY = f"""
    WITH {SALES_CTES}
    SELECT week, city, {total("gross", "channel = 'app'")}::DOUBLE AS app_gross,
           {total("gross", "channel = 'web'")}::DOUBLE AS web_gross,
           {total("gross", "coalesce(channel, '') NOT IN ('app', 'web')")}::DOUBLE AS other_gross,
           app_gross / nullif(sum(gross), 0) AS app_share, count(DISTINCT customer_id) AS customers,
           count(DISTINCT customer_id) FILTER (channel = 'app')
           + count(DISTINCT customer_id) FILTER (channel = 'web')
           - count(DISTINCT customer_id) FILTER (channel IN ('app', 'web'))
               AS both_channel_customers
    FROM timed_sales WHERE city IS NOT NULL GROUP BY week, city"""

ORDER_VALUE_PERCENTILES = f"""
    WITH {SALES_CTES}
    SELECT date_trunc('month', date)::DATE AS month, channel, count(*) AS orders,
           sum(net)::DOUBLE / count(*) AS mean_net, quantile_cont(net::DOUBLE, 0.25) AS p25,
           quantile_cont(net::DOUBLE, 0.5) AS p50, quantile_cont(net::DOUBLE, 0.9) AS p90,
           quantile_cont(net::DOUBLE, 0.99) AS p99
    FROM timed_sales GROUP BY month, channel"""

REVENUE_BY_BOOKING_DATE = f"""
    WITH {SALES_CTES},
    granted AS (
        SELECT s.date AS sold_on, coalesce(r.created_at::DATE, s.date) AS granted_on, amount
        FROM timed_sales s JOIN refunds r USING (order_id)),
    daily AS (
        SELECT date, (SELECT {total("gross")} FROM timed_sales s WHERE s.date = d.date) AS sold,
               (SELECT {total("amount")} FROM granted WHERE sold_on = date) AS owed,
               (SELECT {total("amount")} FROM granted WHERE granted_on = date) AS paid
        FROM (SELECT date FROM timed_sales UNION SELECT granted_on FROM granted) d)
    SELECT date, sold::DOUBLE AS gross, owed::DOUBLE AS refunds_by_order_date,
           paid::DOUBLE AS refunds_by_refund_date, (sold + paid)::DOUBLE AS cash_net,
           (sum(owed - paid) OVER (ORDER BY date))::DOUBLE AS timing_balance
    FROM daily"""

REFUND_REASON_DELAYS = f"""
    WITH placed AS (
        SELECT order_id, min({parse_iso_timestamp("created_at")}) AS ordered_at FROM order_feed GROUP BY ALL),
    delays AS (
        SELECT order_id, amount,
               coalesce(nullif(lower(trim(reason, ' ')), ''), 'unknown') AS reason,
               date_diff('microsecond', ordered_at, created_at) / 3600e6 AS hours
        FROM refunds LEFT JOIN placed USING (order_id))
    SELECT reason, count(*) AS refund_rows, count(DISTINCT order_id) AS orders,
           {total("amount")}::DOUBLE AS amount, count(hours) AS timed_rows,
           count(*) FILTER (hours > 168) AS after_7_days, median(hours) AS median_hours
    FROM delays GROUP BY reason"""

TOP_SKUS_BY_CITY_WEEK = f"""
    WITH {SALES_CTES}
    SELECT week, city,
           row_number() OVER (PARTITION BY week, city ORDER BY sum(value) DESC, sku) AS place,
           sku, sum(value)::DOUBLE AS gross, {total("qty")}::BIGINT AS units,
           count(DISTINCT order_id) AS orders
    FROM timed_sales JOIN first_paid_lines USING (order_id)
    WHERE city IS NOT NULL AND sku IS NOT NULL GROUP BY week, city, sku QUALIFY place <= 5"""

SKU_NET_REVENUE = f"""
    WITH {SALES_CTES},
    shares AS (
        SELECT sku, qty, value,
               (net - gross)::DOUBLE
               * if(gross > 0, value::DOUBLE / gross, 1 / count(*) OVER (PARTITION BY order_id))
                   AS share
        FROM sales JOIN first_paid_lines USING (order_id))
    SELECT sku, {total("qty")}::BIGINT AS units, sum(value)::DOUBLE AS gross, sum(share) AS refunds,
           gross + sum(share) AS net, if(gross > 0, -sum(share) / gross, NULL) AS refund_rate
    FROM shares GROUP BY sku"""

SKU_PRICE_PERIODS = f"""
    WITH {CONSOLIDATION_CTES},
    daily AS (
        SELECT sku, date, unit_price
        FROM (SELECT *, ({parse_iso_timestamp("created_at")})::DATE AS date FROM items)
        WHERE payment_status = 'paid' AND sku IS NOT NULL AND unit_price > 0 AND date IS NOT NULL
        GROUP BY sku, date, unit_price
        QUALIFY row_number() OVER (PARTITION BY sku, date ORDER BY count(*) DESC, unit_price) = 1),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY sku ORDER BY date)
                  - row_number() OVER (PARTITION BY sku, unit_price ORDER BY date) AS run
        FROM daily)
    SELECT sku, min(date) AS first_date, max(date) AS last_date, unit_price::DOUBLE AS unit_price,
           count(*) AS selling_days,
           lag(unit_price::DOUBLE) OVER (PARTITION BY sku ORDER BY min(date)) AS previous_price
    FROM runs GROUP BY sku, unit_price, run"""


def _quintile_score(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INTEGER"


CUSTOMER_RFM_SCORES = f"""
    WITH {SALES_CTES}
    SELECT customer_id, max(max(date)) OVER () - max(date) AS recency_days, count(*) AS orders,
           sum(s.net)::DOUBLE AS net, {_quintile_score("max(date)")} AS r_score,
           {_quintile_score("count(*)")} AS f_score, {_quintile_score("sum(s.net)")} AS m_score
    FROM timed_sales s GROUP BY customer_id"""

COHORT_RETENTION = f"""
    WITH {SALES_CTES},
    members AS (SELECT customer_id, min(week) AS cohort_week FROM timed_sales GROUP BY ALL),
    cohorts AS (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY ALL),
    weeks AS (
        SELECT cohort_week, (week - cohort_week) // 7 AS week_no,
               count(DISTINCT customer_id) AS buyers, sum(net) AS amount
        FROM timed_sales JOIN members USING (customer_id) GROUP BY ALL)
    SELECT cohort_week, week_no, cohort_size, buyers, buyers / cohort_size AS retention,
           amount::DOUBLE AS net,
           (sum(amount) OVER (PARTITION BY cohort_week ORDER BY week_no))::DOUBLE / cohort_size
               AS cumulative_net_per_customer
    FROM weeks JOIN cohorts USING (cohort_week)"""

CUSTOMER_ORDER_SEQUENCE = f"""
    WITH {SALES_CTES}
    SELECT order_id, customer_id, created_at, gross::DOUBLE AS gross,
           row_number() OVER in_time AS order_no,
           date_diff('second', lag(created_at) OVER in_time, created_at) AS gap_seconds,
           (sum(s.gross) OVER in_time)::DOUBLE AS running_gross,
           coalesce(sum(s.gross) OVER (
               PARTITION BY customer_id ORDER BY created_at
               RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
               0)::DOUBLE AS prior_7d_gross
    FROM timed_sales s
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY created_at, order_id)"""

ROLLING_ACTIVE_CUSTOMERS = f"""
    WITH {SALES_CTES},
    visits AS (
        SELECT DISTINCT city, customer_id, date AS day,
               min(date) OVER (PARTITION BY customer_id) AS first_visit
        FROM timed_sales WHERE city IS NOT NULL)
    SELECT city, date, count(DISTINCT customer_id) FILTER (first_visit = date) AS new_customers,
           count(DISTINCT customer_id) FILTER (day = date) AS customers_1d,
           count(DISTINCT customer_id) FILTER (date - day BETWEEN 0 AND 6) AS customers_7d,
           count(DISTINCT customer_id) FILTER (date - day BETWEEN 0 AND 27) AS customers_28d
    FROM visits, calendar GROUP BY city, date"""

CUSTOMER_REVENUE_CONCENTRATION = f"""
    WITH {SALES_CTES},
    ranked AS (
        SELECT *, row_number() OVER best_first AS place, sum(amount) OVER best_first AS through,
               sum(amount) OVER () AS overall
        FROM (SELECT customer_id, sum(net) AS amount FROM sales GROUP BY ALL) WHERE amount > 0
        WINDOW best_first AS (ORDER BY amount DESC, customer_id))
    SELECT customer_id, amount::DOUBLE AS net, place,
           through::DOUBLE / overall::DOUBLE AS cumulative_share,
           CASE WHEN 100 * (through - amount) < 80 * overall THEN 'A'
                WHEN 100 * (through - amount) < 95 * overall THEN 'B' ELSE 'C' END AS tier
    FROM ranked"""

SKU_PAIR_AFFINITY = f"""
    WITH {SALES_CTES},
    held AS (
        SELECT *, count(*) OVER (PARTITION BY sku) AS baskets
        FROM (SELECT DISTINCT order_id, sku FROM sales JOIN first_paid_lines USING (order_id)
              WHERE sku IS NOT NULL))
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets_both, a.baskets AS baskets_a,
           b.baskets AS baskets_b, count(*) / a.baskets AS confidence_a_to_b,
           count(*) / b.baskets AS confidence_b_to_a,
           count(*) * (SELECT count(DISTINCT order_id) FROM held) / (a.baskets * b.baskets) AS lift
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku < b.sku
    GROUP BY a.sku, b.sku, a.baskets, b.baskets HAVING count(*) >= 5"""

REVENUE_PRICE_VOLUME_BRIDGE = f"""
    WITH {SALES_CTES},
    weekly AS (
        SELECT city, week, sku, {total("qty")} AS units, (sum(value) * 100)::HUGEINT AS cents
        FROM timed_sales JOIN calendar USING (date) JOIN first_paid_lines USING (order_id)
        WHERE city IS NOT NULL GROUP BY city, week, sku),
    compared AS (
        SELECT coalesce(n.city, o.city) AS city, coalesce(n.week, o.week + 7) AS week,
               coalesce(n.cents, 0) AS now, coalesce(o.cents, 0) AS earlier,
               CASE WHEN n.sku IS NOT NULL AND n.units > 0 AND o.units > 0
                    THEN sign(o.cents) * ((2 * abs(o.cents) * n.units + o.units) // (2 * o.units))
               END AS base
        FROM weekly n FULL JOIN weekly o
            ON n.city = o.city AND n.week = o.week + 7 AND n.sku IS NOT DISTINCT FROM o.sku)
    SELECT city, week, sum(earlier) / 100 AS previous_gross, sum(now) / 100 AS gross,
           {total("now - base")} / 100 AS price_effect,
           {total("base - earlier")} / 100 AS volume_effect,
           {total("now - earlier", "base IS NULL")} / 100 AS range_effect
    FROM compared WHERE week <= (SELECT max(week) FROM weekly) GROUP BY city, week"""
