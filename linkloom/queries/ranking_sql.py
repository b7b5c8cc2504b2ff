"""DuckDB SQL reference queries for the exact results in `ranking`."""

from linkloom.queries.crawl_sql import RESOLVE_REDIRECTS
from linkloom.queries.inputs_sql import (
    ADJACENCY,
    CRAWL_RANKS,
    EDGES,
    FINAL_RANKS,
    LINKS,
    LOG_RANKS,
    PAGES,
    RANKS_OF_EDGES,
    SAVED_RANKS,
    SHARES,
    LINKS_WITH_SITES,
    VERDICTS,
    pagerank_sql,
)

_ENDS = "(SELECT src AS page FROM edges UNION SELECT dst FROM edges)"

PAGERANK_RETAIN = f"WITH RECURSIVE {CRAWL_RANKS} SELECT * FROM ranks"

PAGERANK_PRUNE = f"""WITH RECURSIVE {ADJACENCY},
shares AS (SELECT page AS src, unnest(links) AS dst, 1 / len(links) AS share FROM adjacency),
steps(iteration, page, rank) AS (
    SELECT 0, page, 1::DOUBLE FROM adjacency
    UNION ALL
    SELECT iteration + 1, dst, 0.15 + 0.85 * sum(rank * share)
    FROM steps JOIN shares ON page = src WHERE iteration < 10 GROUP BY ALL
)
SELECT page, rank FROM steps WHERE iteration = 10"""

RANK_HISTORY = f"""WITH RECURSIVE {CRAWL_RANKS}
SELECT * FROM steps WHERE iteration > 0
UNION ALL
SELECT DISTINCT 0, page, 1 FROM adjacency"""

RANK_EDGE_TABLE = f"WITH RECURSIVE {LOG_RANKS} SELECT * FROM ranks"

RANK_WEIGHTED = f"""WITH RECURSIVE {EDGES}, {PAGES},
shares AS (
    SELECT src, dst, w / sum(w) OVER (PARTITION BY src) AS share
    FROM (SELECT src, dst, coalesce(weight, 1) AS w FROM edges) WHERE isfinite(w) AND w > 0
), {pagerank_sql()}, {FINAL_RANKS}
SELECT * FROM ranks"""

RANK_ENDORSED_LINKS = f"""WITH RECURSIVE {EDGES}, {PAGES},
shares AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share
    FROM (SELECT DISTINCT src, dst FROM edges WHERE src <> dst AND nofollow IS NOT TRUE)
), {pagerank_sql()}, {FINAL_RANKS}
SELECT * FROM ranks"""

RANK_NORMALIZED = f"""WITH RECURSIVE {EDGES}, {PAGES}, {SHARES},
steps(iteration, page, rank) AS (
    SELECT 0, page, 1 / count(*) OVER () FROM pages
    UNION ALL
    SELECT iteration + 1, page,
        (0.15 + 0.85 * sum(sum(lost)) OVER ()) / count(*) OVER () + 0.85 * sum(sent)
    FROM (
        SELECT iteration, dst AS page, rank * share AS sent, 0 AS lost
        FROM steps JOIN shares ON page = src
        UNION ALL
        SELECT iteration, page, 0, if(out_degree = 0, rank, 0) FROM steps JOIN pages USING (page)
    )
    WHERE iteration < 10 GROUP BY iteration, page
), {FINAL_RANKS}
SELECT * FROM ranks"""

WARM_START_RANKS = f"""WITH RECURSIVE {EDGES}, {SAVED_RANKS}, {SHARES},
pages AS (SELECT page, coalesce(rank, 1) AS start_rank FROM {_ENDS} LEFT JOIN saved USING (page)),
{pagerank_sql(start="start_rank")}, {FINAL_RANKS}
SELECT page, start_rank, rank FROM ranks JOIN pages USING (page)"""

DAMPING_SWEEP = f"""WITH RECURSIVE edges AS (
    SELECT {{'percentage': d, 'name': src}} AS src, {{'percentage': d, 'name': dst}} AS dst
    FROM (SELECT src, dst, unnest([50, 70, 85, 95]) AS d FROM link_edges) e
    WHERE e.src IS NOT NULL AND e.dst IS NOT NULL
), {PAGES}, {SHARES}, {pagerank_sql(damping="(page['percentage'] / 100)")}, {FINAL_RANKS}
SELECT page['percentage'] AS damping_percent, page['name'] AS page, rank FROM ranks"""

COMPARE_MODES = f"""WITH RECURSIVE {LOG_RANKS},
pruned(iteration, page, rank) AS (
    SELECT 0, page, 1::DOUBLE FROM pages
    UNION ALL
    SELECT iteration + 1, dst, 0.15 + 0.85 * sum(rank * share)
    FROM pruned JOIN shares ON page = src WHERE iteration < 10 GROUP BY ALL
)
SELECT page, rank AS retain_rank, prune_rank, lost_at
FROM ranks JOIN (
    SELECT page, max(rank) FILTER (iteration = 10) AS prune_rank,
        nullif(max(iteration), 10) + 1 AS lost_at
    FROM pruned GROUP BY page
) USING (page)"""

CONVERGENCE_TRACE = f"""WITH RECURSIVE {LOG_RANKS}
SELECT b.iteration, sum(b.rank) AS rank_sum, sum(if(out_degree = 0, a.rank, 0)) AS dangling_rank,
    sum(abs(b.rank - a.rank)) AS total_change, max(abs(b.rank - a.rank)) AS max_change
FROM steps a JOIN pages USING (page)
JOIN steps b ON a.page = b.page AND b.iteration = a.iteration + 1
GROUP BY b.iteration"""

RANK_BY_TOPIC = f"""WITH RECURSIVE edges AS (
    SELECT {{'topic': topic, 'name': src}} AS src, {{'topic': topic, 'name': dst}} AS dst
    FROM (
        SELECT src, dst, unnest((SELECT list(DISTINCT topic) FROM start_pages)) AS topic
        FROM link_edges WHERE src IS NOT NULL AND dst IS NOT NULL
    )
), pages AS (
    SELECT page, chosen / greatest(sum(chosen) OVER (PARTITION BY page['topic']), 1) AS jump
    FROM (
        SELECT page,
            (page IN (SELECT {{'topic': topic, 'name': s.page}} FROM start_pages s))::INT AS chosen
        FROM {_ENDS}
    )
), {SHARES}, {pagerank_sql(start="jump", jump="jump")}, {FINAL_RANKS}
SELECT page['topic'] AS topic, page['name'] AS page, rank FROM ranks WHERE rank > 0"""

TRUSTED_RANK_SHARE = f"""WITH RECURSIVE {EDGES}, {SHARES}, {VERDICTS},
trusted AS (SELECT page FROM start_pages UNION SELECT page FROM verdicts WHERE NOT is_spam),
pages AS (SELECT page, (page IN (SELECT page FROM trusted))::INT AS trust FROM {_ENDS}),
{pagerank_sql()}, {FINAL_RANKS}, {pagerank_sql("trusted_steps", start="trust", jump="trust")}
SELECT page, r.rank, t.rank AS trusted_rank, t.rank / r.rank AS trusted_share
FROM ranks r JOIN trusted_steps t USING (page) WHERE iteration = 10"""

DISTRUST_RANK = f"""WITH RECURSIVE {VERDICTS}, edges(src, dst) AS (
    SELECT dst, src FROM link_edges WHERE src IS NOT NULL AND dst IS NOT NULL
), pages AS (
    SELECT page, coalesce(is_spam, false)::INT AS blame FROM {_ENDS} LEFT JOIN verdicts USING (page)
), {SHARES}, {pagerank_sql(start="blame", jump="blame")}, {FINAL_RANKS}
SELECT page, rank AS distrust FROM ranks"""

RANK_WITHOUT_SPAM = f"""WITH RECURSIVE {EDGES}, {PAGES}, {VERDICTS}, shares AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share
    FROM edges WHERE src NOT IN (SELECT page FROM verdicts WHERE is_spam)
), {pagerank_sql()}, {FINAL_RANKS}
SELECT page, whole.rank, ranks.rank AS remaining_rank
FROM ranks JOIN ({RANK_EDGE_TABLE}) whole USING (page)"""

RANK_THROUGH_REDIRECTS = f"""WITH RECURSIVE edges(src, dst) AS (
    SELECT src, coalesce(final_page, dst)
    FROM link_edges LEFT JOIN ({RESOLVE_REDIRECTS}) ON page = dst
    WHERE src IS NOT NULL AND dst IS NOT NULL
), {RANKS_OF_EDGES}
SELECT * FROM ranks"""

RANK_SITES = f"""WITH RECURSIVE {LINKS_WITH_SITES},
edges AS (SELECT src_site AS src, dst_site AS dst FROM sited WHERE src_site <> dst_site),
{RANKS_OF_EDGES}
SELECT page AS site, rank FROM ranks"""

RANK_WITHIN_SITES = f"""WITH RECURSIVE {LINKS_WITH_SITES},
edges AS (SELECT src, dst FROM sited WHERE src_site = dst_site), {RANKS_OF_EDGES}
SELECT page, site, rank, rank / sum(rank) OVER (PARTITION BY site) AS site_share
FROM ranks JOIN page_catalog USING (page)"""

RANK_BY_MONTH = f"""WITH RECURSIVE dated AS (
    SELECT src, dst, date_trunc('month', make_timestamp(epoch_us(seen_at)))::DATE AS seen_in
    FROM link_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND seen_at IS NOT NULL
), edges AS (
    SELECT {{'month': m.seen_in, 'name': src}} AS src, {{'month': m.seen_in, 'name': dst}} AS dst
    FROM dated JOIN (SELECT DISTINCT seen_in FROM dated) m ON dated.seen_in <= m.seen_in
), {RANKS_OF_EDGES}
SELECT page['month'] AS month_start, page['name'] AS page, rank FROM ranks"""

UPSERT_RANK_TABLE = f"""WITH RECURSIVE {LOG_RANKS}
SELECT page, coalesce(rank, s.rank_value) AS rank_value,
    if(rank IS NULL, s.ranked_on, DATE '2025-04-06') AS ranked_on, s.rank_value AS previous_rank,
    CASE WHEN rank IS NULL THEN 'kept' WHEN s.page IS NULL THEN 'inserted' ELSE 'updated' END
        AS action
FROM ranks FULL JOIN saved_ranks s USING (page)"""

RANK_ORDERED_PRODUCTS = f"""WITH RECURSIVE edges AS (
    SELECT l_partkey AS src,
        lead(l_partkey) OVER (PARTITION BY l_orderkey ORDER BY l_linenumber, l_partkey) AS dst
    FROM lineitem WHERE l_partkey IS NOT NULL AND l_linenumber IS NOT NULL
    QUALIFY dst IS NOT NULL
), {RANKS_OF_EDGES}
SELECT page AS partkey, rank FROM ranks"""

HUBS_AND_AUTHORITIES = f"""WITH RECURSIVE {LINKS},
arrows AS (SELECT 0 AS parity, src, dst FROM links UNION ALL SELECT 1, dst, src FROM links),
halves(half, page, score) AS (
    SELECT DISTINCT 0, src, 1::DOUBLE FROM links
    UNION ALL
    SELECT half + 1, dst, sum(score) / sum(sum(score)) OVER ()
    FROM halves JOIN arrows ON page = src AND parity = half % 2
    WHERE half < 20 GROUP BY half, dst
)
SELECT page, sum(if(half = 20, score, 0)) AS hub, sum(if(half = 19, score, 0)) AS authority
FROM halves WHERE half >= 19 GROUP BY page"""
