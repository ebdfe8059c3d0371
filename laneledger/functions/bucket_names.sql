-- Every export bucket.
SELECT unnest([
    'Greater_Jakarta', 'West_Java', 'Central_Java', 'East_Java', 'Bali', 'Sumatera', 'Kalimantan',
    'Sulawesi', 'Maluku', 'Nusa', 'Papua', 'blank', 'unrouted', 'unpriced'
]) AS bucket
