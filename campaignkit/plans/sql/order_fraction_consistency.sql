SELECT order_id, count(*) AS lines, sum(order_fraction) AS fraction_sum, count(DISTINCT shop_id) AS shops
FROM (SELECT DISTINCT * FROM order_items)
GROUP BY order_id
HAVING abs(sum(order_fraction) - 1) > 0.0001 OR sum(order_fraction) IS NULL OR count(DISTINCT shop_id) > 1
