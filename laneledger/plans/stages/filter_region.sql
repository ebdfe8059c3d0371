SELECT * FROM {{bucket_label}}
WHERE dest_island IN ('Greater Jakarta', 'West Java', 'Central Java', 'East Java', 'Bali',
                      'Sumatera', 'Kalimantan', 'Sulawesi', 'Maluku', 'Nusa', 'Papua')
