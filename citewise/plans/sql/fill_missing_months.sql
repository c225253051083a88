SELECT * FROM {{fact}}
