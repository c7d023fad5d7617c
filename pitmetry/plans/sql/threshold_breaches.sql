SELECT * FROM {{breaches}}
