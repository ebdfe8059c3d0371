SELECT * FROM {{bucket_label}} WHERE dest_island IS NULL
