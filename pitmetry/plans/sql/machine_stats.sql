SELECT * FROM {{machine_stats}}
