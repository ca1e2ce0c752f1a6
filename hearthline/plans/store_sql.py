"""The store profiling and enrichment queries in DuckDB SQL."""

from hearthline.schemas import TEXT_COLUMNS


def ascii_trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r ]+|[\t-\r ]+$', '', 'g')"


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _normalized_column(column: str) -> str:
    return f"{ascii_lower(ascii_trim(column))} AS {column}"


STORE_COMPLETENESS = f"""
WITH cells AS (
    SELECT field, value FROM stored_listings UNPIVOT INCLUDE NULLS (value FOR field IN ({", ".join(TEXT_COLUMNS)}))
), tops AS (
    SELECT field, value, count(*) AS n FROM cells WHERE value <> '' GROUP BY field, value
    QUALIFY row_number() OVER (PARTITION BY field ORDER BY n DESC, value) = 1
)
SELECT field,
       count(cells.field) FILTER (cells.value IS NULL) AS null_values,
       count(*) FILTER (cells.value = '') AS empty_values,
       count(*) FILTER (cells.value <> '') AS filled_values,
       count(DISTINCT nullif(cells.value, '')) AS distinct_values,
       any_value(tops.value) AS top_value,
       coalesce(any_value(tops.n), 0) AS top_count,
       coalesce(max(length(cells.value)), 0)::INT AS max_chars
FROM unnest({list(TEXT_COLUMNS)}) AS fields(field) LEFT JOIN cells USING (field) LEFT JOIN tops USING (field)
GROUP BY field
"""

LISTING_AMOUNTS = rf"""
WITH texts AS (
    SELECT link, field, {ascii_lower("text")} AS text FROM stored_listings
    UNPIVOT INCLUDE NULLS (text FOR field IN (price, service_charge, ground_rent, time_remaining_on_lease))
), parts AS (
    SELECT *, unnest(regexp_extract(text, '([0-9]+(?:,[0-9]+)*)(?:\.([0-9]+))?([a-z]*)', ['whole', 'fraction', 'unit']))
    FROM texts
), fractions AS (
    SELECT link, field,
           TRY_CAST(replace(whole, ',', '') || fraction AS HUGEINT) AS digits,
           TRY_CAST('1' || repeat('0', length(fraction)) AS HUGEINT) AS divisor,
           CASE unit WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END
           * CASE WHEN field NOT IN ('service_charge', 'ground_rent') THEN 1
                  WHEN text LIKE '%month%' OR text LIKE '%pcm%' THEN 12
                  WHEN text LIKE '%quarter%' THEN 4 ELSE 1 END AS factor
    FROM parts
), amounts AS (
    SELECT link, field, TRY((2 * digits * factor + divisor) // (2 * divisor)) AS whole,
           CASE WHEN whole <= 1000000000 THEN whole::BIGINT END AS amount
    FROM fractions
)
SELECT link,
       nullif(max(amount) FILTER (field = 'price'), 0) AS price_gbp,
       max(amount) FILTER (field = 'service_charge') AS service_charge_gbp,
       max(amount) FILTER (field = 'ground_rent') AS ground_rent_gbp,
       (max(amount) FILTER (field = 'time_remaining_on_lease'))::INT AS lease_years
FROM amounts GROUP BY link
"""

LISTING_FEATURES = f"""
WITH folded AS (
    SELECT link, {", ".join(_normalized_column(column) for column in TEXT_COLUMNS if column != "link")} FROM stored_listings
)
SELECT link,
       nullif(upper(regexp_extract(address, '(?:^|[ ,])([a-z][a-z]?[0-9][0-9]?)$', 1)), '') AS district,
       rtrim(district, '0123456789') AS area,
       list_filter(['semi-detached', 'detached', 'terraced', 'bungalow', 'maisonette', 'studio', 'flat', 'land'],
                   lambda kind: contains(title, kind))[1] AS property_type,
       CASE WHEN bedrooms = 'studio' THEN 0
            ELSE TRY_CAST(regexp_extract(bedrooms, '^([0-9][0-9]?)([^0-9]|$)', 1) AS INT) END AS beds,
       TRY_CAST(regexp_extract(bathrooms, '^([0-9][0-9]?)([^0-9]|$)', 1) AS INT) AS baths,
       TRY_CAST(regexp_extract(receptions, '^([0-9][0-9]?)([^0-9]|$)', 1) AS INT) AS reception_rooms,
       nullif(regexp_extract(tenure, '^(freehold|leasehold|share of freehold)'), '') AS tenure_type,
       nullif(upper(regexp_extract(epc_rating, '^[a-g]$')), '') AS epc,
       nullif(upper(regexp_extract(council_tax_band, '^(?:band )?([a-h])$', 1)), '') AS tax_band
FROM folded
"""

LISTING_FACTS = (
    f"SELECT * FROM ({LISTING_FEATURES}) JOIN ({LISTING_AMOUNTS}) USING (link)"
)
