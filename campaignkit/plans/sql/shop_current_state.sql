SELECT s.shop_id, s.is_official_shop, s.status, f.first_seen, f.last_seen,
    coalesce(t.tiers, []::VARCHAR[]) AS tiers
FROM shop_snapshots s
JOIN (SELECT shop_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen FROM shop_snapshots GROUP BY shop_id) f
  ON s.shop_id = f.shop_id AND s.snapshot_date = f.last_seen
LEFT JOIN (SELECT shop_id, list_sort(list(DISTINCT tier_lv2)) AS tiers FROM seller_tiers
           WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM seller_tiers) AND tier_lv2 IS NOT NULL
           GROUP BY shop_id) t ON s.shop_id = t.shop_id
