"""The search frontier in DuckDB SQL."""

# DuckDB's url_encode uses URL path encoding; the replacements convert it to form encoding.
SEARCH_FRONTIER = """
SELECT location_id, page_num,
       'https://www.listings.example/for-sale/property/' || slug || '/?q='
       || replace(replace(replace(url_encode(place_name), '%20', '+'), '%2A', '*'), '~', '%7E')
       || '&results_sort=newest_listings&search_source=home&pn=' || page_num AS url
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS page_num FROM search_locations)
WHERE slug <> '' AND place_name <> ''
"""
