SELECT shop_id, count(DISTINCT tier_lv2) AS tiers, list_sort(list(DISTINCT tier_lv2)) AS tier_list
FROM seller_tiers WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM seller_tiers)
  AND tier_lv2 IS NOT NULL
GROUP BY shop_id HAVING count(DISTINCT tier_lv2) >= 2
