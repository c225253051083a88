SELECT badge, officer_display_name, type, count(*) AS row_count FROM {{enriched}} GROUP BY ALL
