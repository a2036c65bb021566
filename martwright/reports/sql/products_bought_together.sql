-- Product pairs with three or more common orders, found by listing every pair of every order.
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_number) AS support
    FROM (
        SELECT DISTINCT order_number, product_number FROM order_details
        WHERE order_number IS NOT NULL AND product_number IS NOT NULL AND quantity > 0
    )
), pairs AS (
    SELECT a.product_number AS product_a, b.product_number AS product_b, count(*) AS pair_orders,
        a.support AS orders_a, b.support AS orders_b
    FROM items AS a JOIN items AS b ON a.order_number = b.order_number AND a.product_number < b.product_number
    GROUP BY ALL HAVING pair_orders >= 3
)
SELECT *, pair_orders::DOUBLE * (SELECT count(DISTINCT order_number) FROM items) / (orders_a * orders_b) AS lift
FROM pairs
