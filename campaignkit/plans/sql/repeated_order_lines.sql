SELECT DATE '1970-01-01' + CAST(floor((create_timestamp + 25200) / 86400) AS INTEGER) AS local_date,
    CAST(sum(copies - 1) AS BIGINT) AS surplus_rows, count(*) AS repeated_distinct
FROM (SELECT *, count(*) OVER (PARTITION BY order_id, shop_id, item_id, model_id, unit_price, rebate_amount, quantity, flash_sale_type_id, create_timestamp, create_datetime, order_fraction, gmv, gmv_usd, offer_id, is_wholesale, bundle_deal_id, is_add_on_sub_item, promotion_id, ingest_timestamp) AS copies, row_number() OVER (PARTITION BY order_id, shop_id, item_id, model_id, unit_price, rebate_amount, quantity, flash_sale_type_id, create_timestamp, create_datetime, order_fraction, gmv, gmv_usd, offer_id, is_wholesale, bundle_deal_id, is_add_on_sub_item, promotion_id, ingest_timestamp) AS rn FROM order_items QUALIFY rn = 1 AND copies > 1)
GROUP BY 1
