"""DuckDB reference queries that give the expected results of the trace views in tests."""

from tillbook.operators.duckdb_sql import CONSOLIDATION_CTES, total
from tillbook.plans import duckdb_sql as jobs

_ORDER_HEADERS = (
    "SELECT * EXCLUDE (items), coalesce(len(items), 0) AS item_count FROM order_feed"
)
_COLUMNS_WITH_DOUBLE_PRICE = "* REPLACE (unit_price::DOUBLE AS unit_price)"
_LINE_KEY = "batch_date, order_pos, item_pos"


def _select_from_orders(columns: str) -> str:
    return f"SELECT batch_date, order_id, {columns} FROM ({jobs.ORDER_HISTORY_LOAD})"


def _select_from_summary(columns: str) -> str:
    return (
        f"SELECT batch_date, date, city, channel, {columns} FROM ({jobs.DAILY_SALES})"
    )


def _build_daily_count_sql(query: str) -> str:
    return (
        f"SELECT batch_date, count(*) AS row_count FROM ({query}) GROUP BY batch_date"
    )


def _build_row_counts_sql(**queries: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS relation, count(*) AS row_count FROM ({query})"
        for name, query in queries.items()
    )


SELECT_PREVIOUS_DAY = (
    f"{_ORDER_HEADERS} WHERE batch_date = (SELECT max(batch_date) FROM order_feed)"
)
FILTER_ACTIVE_CUSTOMERS = "SELECT * FROM customers WHERE is_active"
PROJECT_CUSTOMER_CITY = "SELECT customer_id, city FROM customers WHERE is_active"
FILTER_PAID_ORDERS = f"{_ORDER_HEADERS} WHERE payment_status = 'paid'"
DEDUP_ORDERS_KEEP_FIRST = f"""
    {FILTER_PAID_ORDERS}
    QUALIFY order_id IS NULL
            OR order_pos = min(order_pos) OVER (PARTITION BY batch_date, order_id)"""
FLATTEN_ORDER_ITEMS = (
    f"WITH {CONSOLIDATION_CTES} SELECT {_COLUMNS_WITH_DOUBLE_PRICE} FROM items"
)
FILTER_PAID_ITEMS = f"{FLATTEN_ORDER_ITEMS} WHERE payment_status = 'paid'"
FILTER_ACCEPTED_ITEMS = f"{FILTER_PAID_ITEMS} AND unit_price >= 0"
FILTER_REJECTED_ITEMS = (
    f"WITH {CONSOLIDATION_CTES} SELECT {_COLUMNS_WITH_DOUBLE_PRICE} FROM rejects"
)
ENRICHED_ORDER_LINES = f"""
    WITH {CONSOLIDATION_CTES}
    SELECT * REPLACE (unit_price::DOUBLE AS unit_price, line_total::DOUBLE AS line_total)
    FROM lines"""
JOIN_ITEMS_CUSTOMERS = (
    f"SELECT {_LINE_KEY}, customer_id, city FROM ({ENRICHED_ORDER_LINES})"
)
CALC_LINE_TOTAL = (
    f"SELECT {_LINE_KEY}, qty, unit_price, line_total FROM ({ENRICHED_ORDER_LINES})"
)

AGG_ORDER_GROSS = _select_from_orders("gross_revenue")
AGG_ORDER_QUANTITIES = _select_from_orders("items_sold")
AGG_ORDER_ATTRIBUTES = _select_from_orders("customer_id, channel, city, created_at")
CALC_ORDER_DATE = _select_from_orders("created_at, date")
DISTINCT_ORDER_IDS = f"SELECT DISTINCT order_id FROM ({jobs.ORDER_HISTORY_LOAD})"
SEMI_JOIN_REFUNDS = f"""
    SELECT * REPLACE (amount::DOUBLE AS amount) FROM refunds
    WHERE order_id IN ({DISTINCT_ORDER_IDS})"""
AGG_ORDER_REFUNDS = f"""
    SELECT order_id, count(*) AS refund_rows, {total("amount")}::DOUBLE AS refunds_amount
    FROM refunds WHERE order_id IS NOT NULL GROUP BY order_id"""
JOIN_ORDER_REFUNDS = f"""
    SELECT batch_date, order_id, refund_rows, refunds_amount
    FROM ({AGG_ORDER_GROSS}) LEFT JOIN ({AGG_ORDER_REFUNDS}) USING (order_id)"""
FILL_MISSING_REFUNDS = _select_from_orders("refunds_amount")
CALC_NET_REVENUE = _select_from_orders("gross_revenue, refunds_amount, net_revenue")
JOIN_ORDER_QUANTITIES = _select_from_orders("net_revenue, items_sold")
STAGE_ORDER_REVENUE = jobs.ORDER_HISTORY_LOAD

STAGE_DAILY_SUMMARY = jobs.DAILY_SALES
AGG_DAILY_ORDERS = _select_from_summary("orders_count")
AGG_DAILY_CUSTOMERS = _select_from_summary("unique_customers")
RENAME_METRICS = _select_from_summary(
    "items_sold, gross_revenue_eur, refunds_eur, net_revenue_eur"
)
AGG_DAILY_TOTALS = _select_from_summary(
    """items_sold, gross_revenue_eur AS gross_revenue, refunds_eur AS refunds_amount,
       net_revenue_eur AS net_revenue"""
)
SORT_SUMMARY = f"{jobs.DAILY_SALES} ORDER BY batch_date, date, city, channel"

STAGE_LOAD = _build_row_counts_sql(
    customers="FROM customers",
    orders="FROM order_feed",
    items=FLATTEN_ORDER_ITEMS,
    refunds="FROM refunds",
)
STAGE_CLEAN = _build_row_counts_sql(
    active_customers=FILTER_ACTIVE_CUSTOMERS,
    first_paid_copies=DEDUP_ORDERS_KEEP_FIRST,
    accepted_lines=FILTER_ACCEPTED_ITEMS,
    rejected_lines=FILTER_REJECTED_ITEMS,
)
STAGE_PUBLISH = f"""
    SELECT batch_date, order_rows AS history_orders, net_revenue AS history_net,
           summary_rows AS history_summary_rows, summary_rows AS csv_summary_rows,
           rejected_rows AS csv_rejected_rows
    FROM ({jobs.DAILY_SALES_RESUME})"""
SINK_REJECTS_CSV = _build_daily_count_sql(jobs.REJECTED_ITEMS_EXPORT)
SINK_SUMMARY_CSV = _build_daily_count_sql(jobs.SUMMARY_CSV_EXPORT)
SINK_ORDER_HISTORY = _build_daily_count_sql(jobs.ORDER_HISTORY_LOAD)
SINK_SUMMARY_HISTORY = _build_daily_count_sql(jobs.DAILY_SALES)
