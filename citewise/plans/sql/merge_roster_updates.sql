SELECT * FROM {{merged_roster}}
