SELECT 'ETICKET' AS data_source, ticket_number, badge, issue_date, type, ticket_count, fine_amount,
       CAST(NULL AS DECIMAL(18,2)) AS total_paid_amount
FROM {{tickets}}
UNION ALL
SELECT 'COURT', ticket_number, badge_raw, issue_date, type, CAST(1 AS BIGINT), fine_amount, total_paid_amount FROM {{court}}
UNION ALL
SELECT 'AGGREGATE', ticket_number, NULL, issue_date, type, ticket_count, NULL, NULL FROM {{aggregates}}
