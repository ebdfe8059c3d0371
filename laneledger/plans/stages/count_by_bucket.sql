WITH priced AS {{priced_rows}}
SELECT bucket, row_count FROM {{bucket_totals}}
UNION ALL
SELECT NULL, count(*) FROM priced
