SELECT machine_id, row_number() OVER (ORDER BY machine_id) AS row_no, (row_no + 9) // 10 AS page,
    t.name AS type_name, b.name AS brand_name, l.name AS site_name,
    niveau_elevation_machine AS elevation, strftime(date_achat, '%Y-%m-%d') AS date_text, status,
    count(*) OVER () AS total, (total + 9) // 10 AS total_pages
FROM machines
LEFT JOIN machine_types t USING (type_id)
LEFT JOIN brands b USING (brand_id)
LEFT JOIN localisations l USING (localisation_id)
