"""DuckDB reference queries for the exact (non-approximate) results of `insights`."""

from linkloom.queries.inputs_sql import (
    EDGES,
    LOG_RANKS,
    PAGES,
    SAVED_RANKS,
    SHARES,
    LINKS_WITH_SITES,
)

TOP_PAGES = f"""WITH RECURSIVE {LOG_RANKS}
SELECT page, row_number() OVER (ORDER BY round(rank, 9) DESC, page)::INT AS position,
    rank, in_degree, site
FROM ranks JOIN pages USING (page) LEFT JOIN page_catalog USING (page)
QUALIFY position <= 100"""

TOP_PAGES_PER_SITE = f"""WITH {SAVED_RANKS}
SELECT site, row_number() OVER (PARTITION BY site ORDER BY rank DESC, page)::INT AS position,
    page, rank
FROM saved JOIN page_catalog USING (page) WHERE site IS NOT NULL
QUALIFY position <= 3"""

SITE_RANK_TOTALS = f"""WITH RECURSIVE {LOG_RANKS}
SELECT coalesce(site, '(unknown)') AS site, count(*) AS page_count, sum(rank) AS total_rank,
    max(rank) AS max_rank, sum(rank) / sum(sum(rank)) OVER () AS rank_share
FROM ranks LEFT JOIN page_catalog USING (page) GROUP BY 1"""

SITE_RANK_FLOWS = f"""WITH {EDGES}, {PAGES}, {SAVED_RANKS}, {LINKS_WITH_SITES}, flows AS (
    SELECT src_site, dst_site, src_site = dst_site AS inside, coalesce(rank, 0) / out_degree AS flow
    FROM sited JOIN pages ON pages.page = src LEFT JOIN saved ON saved.page = src
)
SELECT site, sum(kept) AS kept, sum(sent) AS sent, sum(received) AS received
FROM (
    SELECT src_site, if(inside, flow, 0), if(inside, 0, flow), 0 FROM flows
    UNION ALL
    SELECT dst_site, 0, 0, if(inside, 0, flow) FROM flows
) ends(site, kept, sent, received)
GROUP BY site"""

RANK_PERCENTILES = f"""WITH {SAVED_RANKS}
SELECT page, rank() OVER (ORDER BY rank DESC) AS place,
    cume_dist() OVER (ORDER BY rank) AS percentile,
    sum(rank) OVER (ORDER BY rank DESC) / nullif(sum(rank) OVER (), 0) AS cumulative_share
FROM saved"""

TOP_CONTRIBUTORS = f"""WITH RECURSIVE {LOG_RANKS}, last_step AS (
    SELECT dst AS page, src, sum(rank * share) AS sent
    FROM steps JOIN shares ON steps.page = src WHERE iteration = 9 GROUP BY dst, src
)
SELECT page,
    row_number() OVER (PARTITION BY page ORDER BY round(sent, 9) DESC, src)::INT AS position,
    src, sent, 0.85 * sent / rank AS rank_share
FROM last_step JOIN ranks USING (page)
QUALIFY position <= 3"""

INCOMING_TOTALS = f"""WITH {EDGES}, {PAGES}, {SHARES}, {SAVED_RANKS}, sums AS (
    SELECT dst AS page, sum(rank * share) AS received
    FROM saved JOIN shares ON saved.page = src GROUP BY dst
)
SELECT page, rank AS saved_rank, coalesce(received, 0) AS total, 0.15 + 0.85 * total AS next_rank,
    coalesce(out_degree, 0) AS out_degree
FROM pages LEFT JOIN sums USING (page) FULL JOIN saved USING (page)"""

RANK_MOVERS = f"""WITH RECURSIVE {LOG_RANKS}, {SAVED_RANKS}, moves AS (
    SELECT page, s.rank AS old_rank, r.rank AS new_rank, r.rank / s.rank AS ratio,
        round(ratio, 9) AS rounded
    FROM ranks r JOIN saved s USING (page) WHERE s.rank > 0
)
SELECT page, if(rounded > 1, 'up', 'down') AS direction,
    row_number() OVER (
        PARTITION BY direction ORDER BY if(rounded > 1, -rounded, rounded), page
    )::INT AS position,
    old_rank, new_rank, ratio
FROM moves WHERE rounded <> 1
QUALIFY position <= 100"""

RANK_AGREEMENT = f"""WITH RECURSIVE {LOG_RANKS}, {SAVED_RANKS}, compared AS (
    SELECT 'in_degree' AS baseline, round(rank, 9) AS x, in_degree::DOUBLE AS y
    FROM ranks JOIN pages USING (page)
    UNION ALL
    SELECT 'saved_rank', round(r.rank, 9), s.rank FROM ranks r JOIN saved s USING (page)
), placed AS (
    SELECT baseline,
        rank() OVER (PARTITION BY baseline ORDER BY x)
            + (count(*) OVER (PARTITION BY baseline, x) - 1) / 2 AS a,
        rank() OVER (PARTITION BY baseline ORDER BY y)
            + (count(*) OVER (PARTITION BY baseline, y) - 1) / 2 AS b
    FROM compared
)
SELECT baseline, count(a) AS page_count,
    if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS spearman
FROM (VALUES ('in_degree'), ('saved_rank')) names(baseline) LEFT JOIN placed USING (baseline)
GROUP BY baseline"""
