"""DuckDB reference queries that compute the batch jobs' expected results for the tests."""

from tillbook.operators.duckdb_sql import (
    CONSOLIDATION_CTES,
    build_consolidation_ctes,
    total,
)

_WITH_RESENDS = (
    f"{CONSOLIDATION_CTES}, {build_consolidation_ctes('order_resends', 'resent_')}"
)
_SUMMARY_COLUMNS = """
    * REPLACE (gross_revenue_eur::DOUBLE AS gross_revenue_eur, refunds_eur::DOUBLE AS refunds_eur,
               net_revenue_eur::DOUBLE AS net_revenue_eur)"""


def _daily_row_count(relation: str) -> str:
    return f"(SELECT count(*) FROM {relation} t WHERE t.batch_date = d.batch_date)"


def _daily_net_revenue(relation: str) -> str:
    return f"(SELECT {total('net_revenue')} FROM {relation} t WHERE t.batch_date = d.batch_date)"


def _quote_csv_field(column: str) -> str:
    quoted = f"""'"' || replace({column}, '"', '""') || '"'"""
    return rf"""if(regexp_matches({column}, '[;"\r\n]'), {quoted}, {column})"""


def _published_metrics(side: str) -> str:
    side_filter = f"side = '{side}'"
    return f"""
        count(*) FILTER ({side_filter}) AS {side}_orders_count,
        count(DISTINCT customer_id) FILTER ({side_filter}) AS {side}_unique_customers,
        {total("items_sold", side_filter)}::BIGINT AS {side}_items_sold,
        {total("gross_revenue", side_filter)}::DOUBLE AS {side}_gross_revenue_eur,
        {total("refunds_amount", side_filter)}::DOUBLE AS {side}_refunds_eur,
        {total("net_revenue", side_filter)}::DOUBLE AS {side}_net_revenue_eur"""


DAILY_SALES = f"WITH {CONSOLIDATION_CTES} SELECT {_SUMMARY_COLUMNS} FROM summary"

DAILY_SALES_KEEP_FIRST = f"""
    WITH first_copies AS (
        SELECT * FROM order_feed WHERE payment_status = 'paid'
        QUALIFY row_number() OVER (PARTITION BY batch_date, order_id ORDER BY order_pos) = 1),
    {build_consolidation_ctes("first_copies")}
    SELECT {_SUMMARY_COLUMNS} FROM summary"""

DAILY_SALES_PREVIOUS_DAY = f"""
    {DAILY_SALES} WHERE batch_date = (SELECT max(batch_date) FROM order_feed)"""

ORDER_HISTORY_LOAD = f"""
    WITH {CONSOLIDATION_CTES}
    SELECT * REPLACE (gross_revenue::DOUBLE AS gross_revenue, net_revenue::DOUBLE AS net_revenue,
                      refunds_amount::DOUBLE AS refunds_amount)
    FROM history"""

REJECTED_ITEMS_EXPORT = f"""
    WITH {CONSOLIDATION_CTES}
    SELECT * REPLACE (nullif(sku, '') AS sku, unit_price::DOUBLE AS unit_price,
                      nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id,
                      nullif(channel, '') AS channel)
    FROM rejects"""

SUMMARY_CSV_EXPORT = f"""
    WITH {CONSOLIDATION_CTES}
    SELECT DISTINCT batch_date, 1::BIGINT AS line_no,
           'date;city;channel;orders_count;unique_customers;items_sold;'
           || 'gross_revenue_eur;refunds_eur;net_revenue_eur' AS line_text
    FROM order_feed
    UNION ALL
    SELECT batch_date, 1 + row_number() OVER (PARTITION BY batch_date ORDER BY date, city, channel),
           concat_ws(';', date, {_quote_csv_field("city")}, {_quote_csv_field("channel")}, orders_count,
                     unique_customers, items_sold, gross_revenue_eur, refunds_eur, net_revenue_eur)
    FROM summary"""

DAILY_SALES_RERUN_APPEND = f"""
    WITH {_WITH_RESENDS}
    SELECT batch_date,
           {_daily_row_count("history")} + {_daily_row_count("resent_history")} AS history_orders,
           ({_daily_net_revenue("history")} + {_daily_net_revenue("resent_history")})::DOUBLE AS history_net,
           {_daily_row_count("summary")} + {_daily_row_count("resent_summary")} AS history_summary_rows,
           if({_daily_row_count("order_resends")} > 0, {_daily_row_count("resent_summary")},
              {_daily_row_count("summary")}) AS csv_summary_rows,
           coalesce(nullif({_daily_row_count("resent_rejects")}, 0), {_daily_row_count("rejects")})
               AS csv_rejected_rows
    FROM (SELECT batch_date FROM order_feed UNION SELECT batch_date FROM order_resends) d"""

DAILY_SALES_REPLACE_RESENT = f"""
    WITH {_WITH_RESENDS}
    SELECT {_SUMMARY_COLUMNS} FROM summary
    WHERE batch_date NOT IN (SELECT batch_date FROM order_resends)
    UNION ALL
    SELECT {_SUMMARY_COLUMNS} FROM resent_summary"""

RESENT_DAY_IMPACT = f"""
    WITH {_WITH_RESENDS}
    SELECT batch_date, date, city, channel,
           {_published_metrics("old")}, {_published_metrics("new")},
           sum(if(side = 'old', -net_revenue, net_revenue))::DOUBLE AS net_change
    FROM (SELECT *, 'old' AS side FROM history UNION ALL SELECT *, 'new' FROM resent_history)
    WHERE batch_date IN (SELECT batch_date FROM order_resends)
          AND date IS NOT NULL AND city IS NOT NULL AND channel IS NOT NULL
    GROUP BY batch_date, date, city, channel
    HAVING old_orders_count <> new_orders_count OR old_unique_customers <> new_unique_customers
        OR old_items_sold <> new_items_sold OR old_gross_revenue_eur <> new_gross_revenue_eur
        OR old_refunds_eur <> new_refunds_eur"""

DAILY_SALES_RESUME = f"""
    WITH {CONSOLIDATION_CTES}
    SELECT batch_date, {_daily_row_count("history")} AS order_rows,
           {_daily_net_revenue("history")}::DOUBLE AS net_revenue,
           {_daily_row_count("summary")} AS summary_rows, {_daily_row_count("rejects")} AS rejected_rows
    FROM (SELECT DISTINCT batch_date FROM order_feed) d"""

HISTORY_ORDER_COUNT = f"""
    WITH {_WITH_RESENDS}
    SELECT count(*) AS history_rows,
           count(DISTINCT (batch_date, order_id)) AS distinct_batch_orders,
           count(DISTINCT order_id) AS distinct_orders
    FROM (SELECT * FROM history UNION ALL SELECT * FROM resent_history)"""

HISTORY_LATEST_ROWS = (
    f"{DAILY_SALES} ORDER BY date DESC, city, channel, batch_date LIMIT 5"
)

LATE_REFUND_RESTATEMENT = f"""
    WITH {CONSOLIDATION_CTES}
    SELECT batch_date, order_id, gross_revenue::DOUBLE AS gross_revenue, count(*) AS late_refunds,
           {total("amount")}::DOUBLE AS late_amount,
           (net_revenue - {total("amount")})::DOUBLE AS net_before,
           net_revenue::DOUBLE AS net_after
    FROM history JOIN refunds r USING (order_id)
    WHERE r.created_at > batch_date + INTERVAL 30 HOUR
    GROUP BY batch_date, order_id, gross_revenue, net_revenue"""

RESENT_ORDER_MERGE = f"""
    WITH {_WITH_RESENDS}
    SELECT batch_date, order_id,
           CASE WHEN o.order_id IS NULL THEN 'insert' WHEN n.order_id IS NULL THEN 'delete'
                ELSE 'update' END AS action,
           o.net_revenue::DOUBLE AS old_net, n.net_revenue::DOUBLE AS new_net
    FROM (SELECT * FROM history WHERE batch_date IN (SELECT batch_date FROM order_resends)) o
    FULL JOIN resent_history n USING (batch_date, order_id)
    WHERE (o.customer_id, o.channel, o.city, o.created_at, o.gross_revenue, o.items_sold)
          IS DISTINCT FROM
          (n.customer_id, n.channel, n.city, n.created_at, n.gross_revenue, n.items_sold)"""

_SNAPSHOTS = """
    exports AS (
        SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS export_no
        FROM (SELECT DISTINCT snapshot_date FROM customer_snapshots)),
    records AS (
        SELECT *, to_json([first_name, last_name, email, city, is_active::VARCHAR]) AS content
        FROM customer_snapshots JOIN exports USING (snapshot_date) WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY snapshot_date, customer_id ORDER BY row_pos) = 1)"""

CUSTOMER_MASTER_UPSERT = f"""
    WITH {_SNAPSHOTS}
    SELECT customer_id, first_name, last_name, email, city, is_active,
           min(snapshot_date) OVER customer AS first_seen, snapshot_date AS last_seen,
           count(*) FILTER (content <> before) OVER customer AS revisions,
           export_no < (SELECT max(export_no) FROM exports) AS is_deleted
    FROM (SELECT *, lag(content) OVER (PARTITION BY customer_id ORDER BY export_no) AS before
          FROM records)
    WINDOW customer AS (PARTITION BY customer_id)
    QUALIFY export_no = max(export_no) OVER customer"""

_CHANGED_FIELDS = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
    for name in ("first_name", "last_name", "email", "city", "is_active")
)

CUSTOMER_SNAPSHOT_CHANGES = f"""
    WITH {_SNAPSHOTS}
    SELECT e.snapshot_date, coalesce(o.customer_id, n.customer_id) AS customer_id,
           CASE WHEN o.customer_id IS NULL THEN 'added' WHEN n.customer_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           if(change_type = 'changed', concat_ws(',', {_CHANGED_FIELDS}), NULL) AS changed_fields,
           o.city AS old_city, n.city AS new_city, o.is_active AS old_active,
           n.is_active AS new_active
    FROM records o
    FULL JOIN records n ON o.customer_id = n.customer_id AND o.export_no + 1 = n.export_no
    JOIN exports e ON e.export_no = coalesce(n.export_no, o.export_no + 1)
    WHERE e.export_no > 1 AND o.content IS DISTINCT FROM n.content"""

CUSTOMER_VERSION_HISTORY = f"""
    WITH {_SNAPSHOTS},
    runs AS (
        SELECT customer_id, city, is_active, min(snapshot_date) AS valid_from,
               max(export_no) + 1 AS export_no
        FROM (SELECT *, export_no - row_number()
                        OVER (PARTITION BY customer_id, city, is_active ORDER BY export_no) AS run
              FROM records)
        GROUP BY customer_id, city, is_active, run)
    SELECT customer_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) AS version_no,
           city, is_active, valid_from, snapshot_date AS valid_to
    FROM runs LEFT JOIN exports USING (export_no)"""

_AS_OF_SNAPSHOTS = f"""
    dated_feed AS (
        SELECT *, (SELECT max(snapshot_date) FROM customer_snapshots
                   WHERE snapshot_date <= batch_date) AS in_force
        FROM order_feed),
    {build_consolidation_ctes("dated_feed", "", "customer_snapshots", "snapshot_date = in_force")}"""

DAILY_SALES_AS_OF_SNAPSHOT = (
    f"WITH {_AS_OF_SNAPSHOTS} SELECT {_SUMMARY_COLUMNS} FROM summary"
)

CUSTOMER_ERASURE = f"""
    WITH {_AS_OF_SNAPSHOTS},
    erased AS (SELECT customer_id FROM customer_snapshots EXCEPT SELECT customer_id FROM customers),
    kept AS (
        SELECT 'customer_exports' AS table_name, snapshot_date AS stored_date, customer_id,
               NULL AS net_revenue
        FROM customer_snapshots
        UNION ALL SELECT 'orders_clean', batch_date, customer_id, net_revenue FROM history)
    SELECT table_name, stored_date, count(*) AS rows_before, count(e.customer_id) AS rows_erased,
           count(*) FILTER (e.customer_id IS NULL OR table_name = 'orders_clean') AS rows_after,
           count(DISTINCT k.customer_id) FILTER (e.customer_id IS NULL) AS customers_after,
           sum(net_revenue)::DOUBLE AS net_after
    FROM kept k LEFT JOIN erased e ON k.customer_id = e.customer_id
    GROUP BY table_name, stored_date"""

LATE_REFUND_SUMMARY_RESTATEMENT = f"""
    WITH {CONSOLIDATION_CTES},
    late AS (
        SELECT batch_date, date, city, channel, count(DISTINCT order_id) AS restated_orders,
               count(*) AS late_refunds, {total("amount")} AS amount
        FROM history JOIN refunds r USING (order_id)
        WHERE r.created_at > batch_date + INTERVAL 30 HOUR GROUP BY batch_date, date, city, channel)
    SELECT batch_date, date, city, channel, gross_revenue_eur::DOUBLE AS gross_revenue_eur,
           restated_orders, late_refunds, amount::DOUBLE AS late_amount,
           (net_revenue_eur - amount)::DOUBLE AS net_before, net_revenue_eur::DOUBLE AS net_after
    FROM summary JOIN late USING (batch_date, date, city, channel) WHERE amount <> 0"""

DATED_FILE_DELIVERY = f"""
    WITH {CONSOLIDATION_CTES}
    SELECT 'daily_summary_' || batch_date || '.csv' AS file_name, 'summary' AS kind, batch_date,
           'date;city;channel;orders_count;unique_customers;items_sold;'
           || 'gross_revenue_eur;refunds_eur;net_revenue_eur' AS header,
           count(date) AS data_rows, {total("net_revenue_eur")}::DOUBLE AS control_total
    FROM (SELECT DISTINCT batch_date FROM order_feed) LEFT JOIN summary USING (batch_date)
    GROUP BY batch_date
    UNION ALL
    SELECT 'rejected_items_' || batch_date || '.csv', 'rejects', batch_date,
           'sku;qty;unit_price;order_id;customer_id;channel;created_at;payment_status',
           count(*), {total("qty * unit_price")}::DOUBLE
    FROM rejects GROUP BY batch_date"""

REJECTED_ITEMS_RECOVERY = f"""
    WITH corrected AS (
        SELECT * FROM order_feed ANTI JOIN order_resends USING (batch_date)
        UNION ALL BY NAME SELECT * FROM order_resends),
    {CONSOLIDATION_CTES}, {build_consolidation_ctes("corrected", "corrected_")}
    SELECT order_id, sku, min(batch_date) FILTER (unit_price < 0) AS first_batch,
           count(*) FILTER (unit_price < 0 AND side < 0) AS rejected_before,
           count(*) FILTER (unit_price < 0 AND side > 0) AS rejected_after,
           CASE WHEN rejected_before = 0 THEN 'new' WHEN rejected_after > 0 THEN 'open'
                WHEN {total("side", "unit_price >= 0")} > 0 THEN 'repriced' ELSE 'withdrawn'
           END AS outcome,
           {total("side * qty * unit_price", "unit_price >= 0")}::DOUBLE AS recovered_value
    FROM (SELECT *, -1 AS side FROM items
          UNION ALL BY NAME SELECT *, 1 AS side FROM corrected_items)
    WHERE payment_status = 'paid' GROUP BY order_id, sku HAVING first_batch IS NOT NULL"""
