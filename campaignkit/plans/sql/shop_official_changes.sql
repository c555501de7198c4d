SELECT n.shop_id, n.snapshot_date AS day, o.is_official_shop AS old_official, n.is_official_shop AS new_official,
    o.status AS old_status, n.status AS new_status
FROM shop_snapshots n JOIN shop_snapshots o ON n.shop_id = o.shop_id AND o.snapshot_date = n.snapshot_date - 1
WHERE o.is_official_shop IS DISTINCT FROM n.is_official_shop OR o.status IS DISTINCT FROM n.status
