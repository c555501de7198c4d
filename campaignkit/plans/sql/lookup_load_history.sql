SELECT table_name, ingestion_timestamp, sum(n) AS rows, count(*) AS distinct_rows,
    CASE WHEN ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY table_name) THEN 1 ELSE 0 END AS is_newest
FROM (
    SELECT 'seller_tiers' AS table_name, ingestion_timestamp, count(*) AS n FROM seller_tiers GROUP BY shop_id, tier_lv1, tier_lv2, ingestion_timestamp
    UNION ALL SELECT 'shop_event_days', ingestion_timestamp, count(*) FROM shop_event_days GROUP BY shop_id, event_date, ingestion_timestamp
    UNION ALL SELECT 'managed_sellers', ingestion_timestamp, count(*) FROM managed_sellers GROUP BY shop_id, main_category, ingestion_timestamp
    UNION ALL SELECT 'campaigns', ingestion_timestamp, count(*) FROM campaigns GROUP BY campaign_date, window_start, window_end, exclude_dates, peak_date, midmonth_date, ingestion_timestamp
    UNION ALL SELECT 'excluded_promotions', ingestion_timestamp, count(*) FROM excluded_promotions GROUP BY promotion_id, ingestion_timestamp
    UNION ALL SELECT 'staff_grants', ingestion_timestamp, count(*) FROM staff_grants GROUP BY email, category, ingestion_timestamp
)
GROUP BY table_name, ingestion_timestamp
