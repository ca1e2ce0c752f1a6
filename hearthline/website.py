"""URLs and HTML selectors used to extract data from the listing site."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SiteConfig:
    """URLs and selectors for one site. After a site redesign, pass an updated copy to the page parsers."""

    link_base: str = "https://listings.example"
    # Placeholders: location slug, form-encoded location name and page number.
    search_url: str = (
        "https://www.listings.example/for-sale/property/%s/"
        "?q=%s&results_sort=newest_listings&search_source=home&pn=%d"
    )
    pages_per_run: int = 5

    # HTML attribute values that identify elements on search and detail pages.
    container_test_id: str = "regular-listings"
    card_class: str = "dkr2t83"
    root_test_id: str = "listing-details-page"
    gallery_label: str = "listing-gallery-heading"
    block_class: str = "_14bi3x331"
    thumbnail_test_id: str = "floorplan-thumbnail-0"

    # Keep only gallery images that have this MIME subtype and whose URL contains this size.
    picture_subtype: str = "webp"
    picture_size: str = "1024"


DEFAULT_SITE = SiteConfig()
