SELECT shop_id, count(*) AS lines, sum(gmv) AS gmv FROM order_items
WHERE shop_id NOT IN (SELECT shop_id FROM seller_tiers
                      WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM seller_tiers))
GROUP BY shop_id
