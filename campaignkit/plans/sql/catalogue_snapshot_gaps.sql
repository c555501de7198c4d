SELECT a.model_id, a.snapshot_date + 1 AS missing_day, a.shop_id, a.item_id
FROM model_snapshots a
WHERE a.snapshot_date + 1 IN (SELECT snapshot_date FROM model_snapshots)
  AND NOT EXISTS (SELECT 1 FROM model_snapshots b WHERE b.model_id = a.model_id AND b.snapshot_date = a.snapshot_date + 1)
