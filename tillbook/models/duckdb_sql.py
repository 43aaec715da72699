"""DuckDB reference query for testing price elasticity, the only closed-form model."""

from tillbook.operators.duckdb_sql import SALES_CTES

SKU_PRICE_ELASTICITY = f"""
    WITH {SALES_CTES},
    sold AS (
        SELECT sku, qty, unit_price FROM sales JOIN first_paid_lines USING (order_id)
        WHERE sku IS NOT NULL AND qty > 0 AND unit_price > 0),
    usual AS (
        SELECT sku, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual
        FROM sold GROUP BY sku)
    SELECT sku, count(*) AS line_count, regr_slope(ln(qty), ln(unit_price)) AS elasticity,
           regr_intercept(ln(qty), ln(unit_price)) AS intercept
    FROM sold JOIN usual USING (sku) WHERE unit_price <= 3 * usual
    GROUP BY sku HAVING count(*) >= 30 AND count(DISTINCT unit_price) >= 2"""
