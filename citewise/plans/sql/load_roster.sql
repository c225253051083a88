SELECT badge, ref_number, display_name, title, first_name, last_name, team, wg1, wg2, wg3, wg4, wg5,
       poss_contract_type, roster_status
FROM {{roster_dim}}
