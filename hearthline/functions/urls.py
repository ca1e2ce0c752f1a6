"""Build and normalise listing and search URLs, and extract URLs from image sources."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthline.functions.text import ascii_trim, null_to_empty
from hearthline.website import DEFAULT_SITE, SiteConfig


def search_url(
    slug: Column, place_name: Column, page_num: Column, site: SiteConfig = DEFAULT_SITE
) -> Column:
    return F.format_string(site.search_url, slug, F.url_encode(place_name), page_num)


def absolute_link(href: Column, site: SiteConfig = DEFAULT_SITE) -> Column:
    """Prepend the site's base URL to ``href``. The URL is not resolved, because the link is the store's key."""
    return F.concat(F.lit(site.link_base), href)


def canonical_link(link: Column) -> Column:
    """Strip surrounding whitespace, the query string, the fragment and trailing slashes from a link."""
    path = F.substring_index(F.substring_index(ascii_trim(link), "?", 1), "#", 1)
    return F.regexp_replace(path, r"(?<!/)/++\z", "")


def mime_subtype(mime_type: Column) -> Column:
    """Return the part of a ``type`` attribute after the last slash, or an empty string if the attribute is missing."""
    return F.substring_index(null_to_empty(mime_type), "/", -1)


def first_srcset_url(srcset: Column) -> Column:
    """Return the first ``srcset`` URL without its size descriptor, or an empty string if the attribute is missing."""
    return F.substring_index(F.substring_index(null_to_empty(srcset), ",", 1), " ", 1)


def is_supported_picture(source: Column, site: SiteConfig = DEFAULT_SITE) -> Column:
    """Check whether a gallery source (``type``, ``srcset``) has the site's configured picture format and size."""
    format_matches = mime_subtype(source["type"]) == site.picture_subtype
    return format_matches & first_srcset_url(source["srcset"]).contains(
        site.picture_size
    )


def supported_picture_urls(sources: Column, site: SiteConfig = DEFAULT_SITE) -> Column:
    """Return the URLs of a gallery's supported sources, preserving order and duplicates."""
    supported_sources = F.filter(
        sources, lambda source: is_supported_picture(source, site)
    )
    return F.transform(
        supported_sources, lambda source: first_srcset_url(source["srcset"])
    )


def floor_plan_url(srcset: Column) -> Column:
    """Return a floor plan's ``srcset`` up to the first space. Commas are not treated as delimiters."""
    return F.substring_index(srcset, " ", 1)


def distinct_urls(urls: Column) -> Column:
    """Deduplicate an array of URLs and drop null and empty values."""
    return F.array_except(urls, F.array(F.lit(""), F.lit(None)))
