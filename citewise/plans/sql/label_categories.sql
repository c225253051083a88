SELECT source_file, file_row,
  CASE type WHEN 'M' THEN 'Moving' WHEN 'P' THEN 'Parking' WHEN 'C' THEN 'Complaints' ELSE 'Other' END AS type_label,
  CASE WHEN fine_amount IS NULL THEN NULL WHEN fine_amount = 0 THEN 'None' WHEN fine_amount <= 50 THEN 'Low'
       WHEN fine_amount <= 200 THEN 'Medium' ELSE 'High' END AS payment_band,
  CASE status WHEN 'ACTI' THEN 'Active' WHEN 'FTA' THEN 'Failure to Appear' WHEN 'PAID' THEN 'Paid'
       WHEN 'DISM' THEN 'Dismissed' ELSE 'Other' END AS status_label
FROM {{tickets}}
