"""The market reports in DuckDB SQL."""

from hearthline.plans.store_sql import LISTING_FACTS

DISTRICT_MARKET_SUMMARY = f"""
SELECT district, beds, count(*) AS listings, count(price_gbp) AS priced, min(price_gbp) AS min_gbp,
       quantile_cont(price_gbp, 0.25) AS q1_gbp, median(price_gbp) AS median_gbp,
       quantile_cont(price_gbp, 0.75) AS q3_gbp, max(price_gbp) AS max_gbp, avg(price_gbp) AS mean_gbp
FROM ({LISTING_FACTS}) WHERE district IS NOT NULL AND beds IS NOT NULL GROUP BY district, beds
"""

MARKET_CUBE = f"""
WITH listings AS (
    SELECT coalesce(area, 'unknown') AS a, coalesce(property_type, 'unknown') AS p,
           coalesce(tenure_type, 'unknown') AS t, epc, price_gbp
    FROM ({LISTING_FACTS})
)
SELECT coalesce(a, 'all') AS area, coalesce(p, 'all') AS property_type, coalesce(t, 'all') AS tenure_type,
       count(*) AS listings, count(price_gbp) AS priced, avg(price_gbp) AS mean_gbp, median(price_gbp) AS median_gbp,
       avg((epc <= 'C')::INT) AS efficient_share
FROM listings GROUP BY CUBE (a, p, t) HAVING count(*) > 0
"""

LEASEHOLD_COSTS = f"""
WITH leaseholds AS (
    SELECT area, price_gbp, list_sum([service_charge_gbp, ground_rent_gbp]) AS cost,
           CASE WHEN lease_years < 80 THEN 'short' WHEN lease_years <= 124 THEN 'medium'
                WHEN lease_years >= 125 THEN 'long' ELSE 'unknown' END AS lease_band
    FROM ({LISTING_FACTS}) WHERE area IS NOT NULL AND tenure_type = 'leasehold'
)
SELECT area, lease_band, count(*) AS listings, count(cost) AS costed,
       median(price_gbp) AS median_price_gbp, median(cost) AS median_cost_gbp,
       sum(cost) FILTER (price_gbp IS NOT NULL) / sum(price_gbp) FILTER (cost IS NOT NULL) AS cost_to_price
FROM leaseholds GROUP BY area, lease_band
"""

PRICE_OUTLIERS = f"""
SELECT link, district, beds, price_gbp, count(*) OVER peer AS peers, median(price_gbp) OVER peer AS peer_median_gbp,
       CASE WHEN price_gbp * 3 < peer_median_gbp THEN 'low' WHEN price_gbp > 3 * peer_median_gbp THEN 'high' END AS side
FROM ({LISTING_FACTS}) WHERE district IS NOT NULL AND beds IS NOT NULL AND price_gbp IS NOT NULL
WINDOW peer AS (PARTITION BY district, beds)
QUALIFY peers >= 5 AND side IS NOT NULL
"""

_PRICED_HOMES = f"""
SELECT * FROM ({LISTING_FACTS})
WHERE district IS NOT NULL AND property_type IS NOT NULL AND beds IS NOT NULL AND price_gbp IS NOT NULL
"""

DISTRICT_BARGAINS = f"""
WITH candidates AS (
    SELECT district, link, price_gbp, median(price_gbp) OVER peer AS peer_median_gbp,
           price_gbp / peer_median_gbp AS price_ratio
    FROM ({_PRICED_HOMES})
    WINDOW peer AS (PARTITION BY district, property_type, beds)
    QUALIFY count(*) OVER peer >= 5 AND price_ratio < 1 AND price_ratio >= 0.5
)
SELECT district, (row_number() OVER (PARTITION BY district ORDER BY price_ratio, link))::INT AS place,
       link, price_gbp, peer_median_gbp, price_ratio
FROM candidates QUALIFY place <= 10
"""

COMPARABLE_LISTINGS = f"""
WITH homes AS ({_PRICED_HOMES})
SELECT home.link,
       (row_number() OVER (PARTITION BY home.link ORDER BY abs(other.price_gbp - home.price_gbp), other.link))::INT
           AS place,
       other.link AS comparable_link, other.price_gbp - home.price_gbp AS gap_gbp
FROM homes AS home JOIN homes AS other USING (district, property_type, beds)
WHERE home.link <> other.link QUALIFY place <= 5
"""
