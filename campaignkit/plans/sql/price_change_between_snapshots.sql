SELECT n.model_id, n.shop_id, n.item_id, o.price AS old_price, n.price AS new_price, n.price - o.price AS change
FROM model_snapshots n JOIN model_snapshots o ON n.model_id = o.model_id
WHERE n.snapshot_date = DATE '2026-11-03' AND o.snapshot_date = DATE '2026-11-02' AND n.price <> o.price
