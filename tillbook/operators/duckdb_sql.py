"""Reference implementation of the business rules as DuckDB common table expressions.

Each package has a module like this one that reimplements its jobs in straightforward SQL, without
optimising for scale. The tests compare the Spark jobs against these reference queries.
"""


def parse_iso_timestamp(expr: str) -> str:
    """Return SQL that parses `expr` as an ISO timestamp, yielding NULL if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%' "
        f"THEN TRY_CAST({expr} AS TIMESTAMP) END"
    )


def total(expr: str, condition: str = "true") -> str:
    """Return SQL that sums `expr` over the rows matching `condition`, defaulting to 0."""
    return f"coalesce(sum({expr}) FILTER ({condition}), 0)"


def build_consolidation_ctes(
    feed: str = "order_feed",
    prefix: str = "",
    customers: str = "customers",
    join_condition: str = "true",
) -> str:
    """Build the prefixed `items`, `rejects`, `lines`, `history` and `summary` CTEs for a feed."""

    def first_non_null(column: str) -> str:
        return f"first({column} ORDER BY order_pos, city) FILTER ({column} IS NOT NULL) AS {column}"

    return f"""
    {prefix}items AS (
        SELECT * EXCLUDE (item), item.sku, item.qty, item.unit_price
        FROM (SELECT * EXCLUDE (items), generate_subscripts(items, 1) - 1 AS item_pos,
                     unnest(items) AS item
              FROM {feed})),
    {prefix}rejects AS (
        SELECT batch_date, sku, qty, unit_price, order_id, customer_id, channel,
               {parse_iso_timestamp("created_at")} AS created_at, payment_status
        FROM {prefix}items WHERE payment_status = 'paid' AND unit_price < 0),
    {prefix}lines AS (
        SELECT batch_date, order_pos, item_pos, order_id, i.customer_id, channel,
               {parse_iso_timestamp("created_at")} AS created_at, sku, qty, unit_price, city,
               qty * unit_price AS line_total
        FROM {prefix}items i JOIN {customers} c ON c.customer_id = i.customer_id AND {join_condition}
        WHERE payment_status = 'paid' AND unit_price >= 0 AND is_active),
    {prefix}history AS (
        SELECT batch_date, order_id, gross_revenue, customer_id, channel, city, created_at,
               coalesce(refunded, 0) AS refunds_amount,
               gross_revenue + refunds_amount AS net_revenue, created_at::DATE AS date, items_sold
        FROM (SELECT batch_date, order_id, {total("line_total")} AS gross_revenue,
                     {first_non_null("customer_id")}, {first_non_null("channel")}, {first_non_null("city")},
                     {first_non_null("created_at")}, {total("qty")}::BIGINT AS items_sold
              FROM {prefix}lines WHERE order_id IS NOT NULL GROUP BY batch_date, order_id)
        LEFT JOIN (SELECT order_id, sum(amount) AS refunded FROM refunds GROUP BY ALL)
            USING (order_id)),
    {prefix}summary AS (
        SELECT batch_date, date, city, channel, count(*) AS orders_count,
               count(DISTINCT customer_id) AS unique_customers,
               sum(items_sold)::BIGINT AS items_sold, sum(gross_revenue) AS gross_revenue_eur,
               sum(refunds_amount) AS refunds_eur, sum(net_revenue) AS net_revenue_eur
        FROM {prefix}history
        WHERE date IS NOT NULL AND city IS NOT NULL AND channel IS NOT NULL
        GROUP BY batch_date, date, city, channel)"""


CONSOLIDATION_CTES = build_consolidation_ctes()

SALES_CTES = f"""
    first_paid AS (
        SELECT * FROM order_feed WHERE payment_status = 'paid' AND order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date, order_pos) = 1),
    first_paid_lines AS (
        SELECT order_id, item.sku, item.qty, item.unit_price,
               coalesce(item.qty, 0) * item.unit_price AS value
        FROM (SELECT order_id, unnest(items) AS item FROM first_paid) WHERE item.unit_price >= 0),
    sales AS (
        SELECT order_id, batch_date, customer_id, channel, city, items, gross,
               {parse_iso_timestamp("created_at")} AS created_at, coalesce(refund_rows, 0) AS refund_rows,
               gross + coalesce(refunded, 0) AS net
        FROM first_paid
        JOIN (SELECT order_id, sum(value) AS gross FROM first_paid_lines GROUP BY ALL)
            USING (order_id)
        JOIN (SELECT customer_id, min(city) AS city FROM customers WHERE is_active GROUP BY ALL)
            USING (customer_id)
        LEFT JOIN (SELECT order_id, count(*) AS refund_rows, sum(amount) AS refunded
                   FROM refunds GROUP BY ALL) USING (order_id)),
    timed_sales AS (
        SELECT *, created_at::DATE AS date, date_trunc('week', created_at)::DATE AS week
        FROM sales WHERE created_at IS NOT NULL),
    span AS (SELECT min(batch_date) AS first_day, max(batch_date) AS last_day FROM order_feed),
    calendar AS (
        SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date
        FROM span)"""
