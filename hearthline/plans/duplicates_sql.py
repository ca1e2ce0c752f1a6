"""DuckDB SQL queries for duplicate listing detection."""

from hearthline.plans.store_sql import LISTING_FEATURES, ascii_lower, ascii_trim

LINK_VARIANTS = f"""
SELECT rtrim(regexp_extract({ascii_trim("link")}, '^[^?#]*'), '/') AS canonical_link, count(*) AS variants,
       list(link ORDER BY link) AS links, count(DISTINCT nullif(price, '')) AS price_texts
FROM stored_listings GROUP BY canonical_link HAVING variants > 1 AND canonical_link <> ''
"""

_PICTURE_USES = """
SELECT DISTINCT link, picture_url, pictures[1] AS cover
FROM stored_listings, unnest(pictures) AS urls(picture_url) WHERE picture_url <> ''
"""

SHARED_PICTURES = f"""
SELECT picture_url, count(*) AS links, min(link) AS first_link, count(DISTINCT district) AS districts,
       count(*) FILTER (cover = picture_url) AS as_cover, links > 20 AS stock
FROM ({_PICTURE_USES}) JOIN ({LISTING_FEATURES}) USING (link) GROUP BY picture_url HAVING links > 1
"""

APPROX_SIMILAR_GALLERIES = f"""
WITH own AS (
    SELECT link, picture_url FROM ({_PICTURE_USES}) QUALIFY count(*) OVER (PARTITION BY picture_url) <= 20
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY link) AS size FROM own
)
SELECT a.link AS link_a, b.link AS link_b, count(*)::INT AS shared, shared / (a.size + b.size - shared) AS similarity
FROM sized AS a JOIN sized AS b ON a.picture_url = b.picture_url AND a.link < b.link
GROUP BY a.link, b.link, a.size, b.size HAVING similarity >= 0.5
"""

# DuckDB computes edit distance in bytes, so each pair is first re-encoded with one byte per character.
SIMILAR_ADDRESS_PAIRS = rf"""
WITH streets AS (
    SELECT link, district, left({ascii_trim("address")}, -length(district)) AS street,
           regexp_extract_all(street, '[0-9]+') AS numbers,
           regexp_extract_all({ascii_lower("street")}, '[a-z0-9]|[^\x00-\x7f]') AS plain
    FROM stored_listings JOIN ({LISTING_FEATURES}) USING (link) WHERE district IS NOT NULL
), pairs AS (
    SELECT a.link AS link_a, b.link AS link_b, district, a.plain AS first, b.plain AS second,
           list_distinct(a.plain || b.plain) AS alphabet
    FROM streets AS a JOIN streets AS b USING (district, numbers) WHERE a.link < b.link AND len(numbers) > 0
)
SELECT link_a, link_b, district,
       levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN first], ''),
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN second], ''))::INT AS edits
FROM pairs WHERE edits <= 2
"""
