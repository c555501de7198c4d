SELECT m.model_id, m.shop_id, m.item_id, m.price, m.price_before_discount, m.rebate_amount, m.create_timestamp,
    m.item_status, m.model_status, m.item_name, m.model_name, m.model_stock, m.item_stock, m.shop_name,
    m.kpi_categories, m.display_categories, f.first_seen, f.last_seen
FROM model_snapshots m
JOIN (SELECT model_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen FROM model_snapshots GROUP BY model_id) f
  ON m.model_id = f.model_id AND m.snapshot_date = f.last_seen
