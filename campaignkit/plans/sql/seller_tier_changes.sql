, loads AS (SELECT DISTINCT ingestion_timestamp AS ts FROM seller_tiers),
newest AS (SELECT max(ts) AS ts FROM loads),
prev AS (SELECT max(ts) AS ts FROM loads WHERE ts < (SELECT ts FROM newest)),
n AS (SELECT shop_id, list_sort(coalesce(list(tier_lv2) FILTER (WHERE tier_lv2 IS NOT NULL), [])) AS tiers
      FROM (SELECT DISTINCT shop_id, tier_lv2 FROM seller_tiers WHERE ingestion_timestamp = (SELECT ts FROM newest)) GROUP BY shop_id),
o AS (SELECT shop_id, list_sort(coalesce(list(tier_lv2) FILTER (WHERE tier_lv2 IS NOT NULL), [])) AS tiers
      FROM (SELECT DISTINCT shop_id, tier_lv2 FROM seller_tiers WHERE ingestion_timestamp = (SELECT ts FROM prev)) GROUP BY shop_id)
SELECT coalesce(n.shop_id, o.shop_id) AS shop_id, coalesce(o.tiers, []::VARCHAR[]) AS old_tiers,
    coalesce(n.tiers, []::VARCHAR[]) AS new_tiers,
    CASE WHEN o.shop_id IS NULL THEN 'added' WHEN n.shop_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM n FULL OUTER JOIN o ON n.shop_id = o.shop_id
WHERE o.shop_id IS NULL OR n.shop_id IS NULL OR n.tiers <> o.tiers
