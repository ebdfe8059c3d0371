WITH counted AS (
    SELECT volume_region, row_id,
           row_number() OVER (PARTITION BY volume_region ORDER BY row_id) AS n
    FROM {{regional_rows}}
    WHERE tracking_id IS NOT NULL
), running AS (
    SELECT p.* REPLACE (coalesce(c.n, 0) AS parcel_count)
    FROM {{priced_rows}} p
    ASOF LEFT JOIN counted c ON c.volume_region = p.pricing_region AND c.row_id <= p.row_id
    WHERE p.base_charge IS NOT NULL
), graduated AS (
    SELECT pricing_region, CAST(billed_weight AS DECIMAL(19, 6)) AS billed_weight, base_charge,
           {{tier_rule}} AS graduated_tier, rates[graduated_tier + 1] AS rate_text
    FROM running
)
SELECT pricing_region, graduated_tier,
       count(*) AS row_count, count(*) - count(rate) AS bad_rate_rows,
       coalesce(sum(base_charge) FILTER (rate IS NOT NULL), 0) AS base_total,
       coalesce(sum(billed_weight * rate), 0) AS graduated_total
FROM (SELECT *, {{rate_value}} AS rate FROM graduated)
GROUP BY pricing_region, graduated_tier
