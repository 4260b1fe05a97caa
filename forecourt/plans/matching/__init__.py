"""Entity resolution: identify the same car across auctions and retail sites despite title and price changes."""

from forecourt.plans.matching.lots import match_lots_to_retail
from forecourt.plans.matching.retail import (
    link_retail_records,
    merge_linked_records,
    similar_title_matches,
    vehicle_clusters,
)

__all__ = [
    "match_lots_to_retail",
    "similar_title_matches",
    "link_retail_records",
    "merge_linked_records",
    "vehicle_clusters",
]
