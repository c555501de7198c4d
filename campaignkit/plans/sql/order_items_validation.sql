SELECT * FROM (VALUES
 ('key_null', (SELECT count(*) FROM order_items WHERE order_id IS NULL OR shop_id IS NULL OR item_id IS NULL OR model_id IS NULL OR create_timestamp IS NULL)),
 ('quantity_not_positive', (SELECT count(*) FROM order_items WHERE quantity IS NULL OR quantity <= 0)),
 ('price_not_positive', (SELECT count(*) FROM order_items WHERE unit_price IS NULL OR unit_price <= 0)),
 ('gmv_mismatch', (SELECT count(*) FROM order_items WHERE abs(gmv - unit_price * quantity) > 0.01)),
 ('datetime_mismatch', (SELECT count(*) FROM order_items WHERE create_datetime <> strftime(make_timestamp((create_timestamp + 25200) * 1000000), '%Y-%m-%d %H:%M:%S'))),
 ('flash_type_unknown', (SELECT count(*) FROM order_items WHERE flash_sale_type_id NOT BETWEEN 0 AND 5)),
 ('gmv_usd_null', (SELECT count(*) FROM order_items WHERE gmv_usd IS NULL))
) AS t(rule, failing_rows)
