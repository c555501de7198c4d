SELECT model_id, source, CAST(path_pos AS INTEGER) AS path_pos, CAST(level AS INTEGER) AS level, raw,
    split_part(raw, ':', 1) AS category_id,
    CASE WHEN contains(raw, ':') THEN split_part(raw, ':', 2) END AS category_name
FROM (
    SELECT model_id, source, p.pos AS path_pos, e.pos AS level, e.entry AS raw
    FROM (SELECT model_id, 'kpi' AS source, kpi_categories AS paths FROM model_snapshots WHERE snapshot_date = DATE '2026-11-03'
          UNION ALL
          SELECT model_id, 'display', display_categories FROM model_snapshots WHERE snapshot_date = DATE '2026-11-03') m,
    LATERAL (SELECT generate_subscripts(m.paths, 1) AS pos, unnest(m.paths) AS path) p,
    LATERAL (SELECT generate_subscripts(p.path, 1) AS pos, unnest(p.path) AS entry) e
)
