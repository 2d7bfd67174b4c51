"""DuckDB SQL batch reference queries for the final results of :mod:`tallyplane.plans.streams`."""

from tallyplane.plans.artists_sql import WITH_CHARTS
from tallyplane.plans.common_sql import PRICE_MOMENTS
from tallyplane.plans.prices_sql import WITH_PRICED
from tallyplane.plans.reviews_sql import WITH_LITERAL_TERMS
from tallyplane.plans.vectors_sql import WITH_PAIRS

DEDUPLICATED_DAILY_MOMENTS = f"""{WITH_PRICED}
SELECT seen_on, room_type, {PRICE_MOMENTS}
FROM (SELECT DISTINCT * EXCLUDE (delivered_on) FROM priced WHERE seen_on IS NOT NULL)
GROUP BY ALL
"""

TEN_MOST_USED_TAGS = f"{WITH_CHARTS} SELECT * FROM tag_chart WHERE place <= 10"

IDF_OF_ALL_TERMS = f"{WITH_LITERAL_TERMS} SELECT term, doc_freq, idf FROM vocabulary"

SIMILAR_LSH_PROBE_PAIRS = f"""{WITH_PAIRS}
SELECT probe_id, vector_id, distance
FROM probe_pairs WHERE first_banded IS NOT NULL AND distance < 0.2
"""
