SELECT * FROM {{court}}
