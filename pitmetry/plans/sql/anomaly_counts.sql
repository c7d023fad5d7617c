SELECT * FROM {{anomaly_counts}}
