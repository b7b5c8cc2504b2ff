"""DuckDB reference queries for `crawl`."""

from linkloom.queries.inputs_sql import (
    ADJACENCY,
    CRAWL_RANKS,
    EDGES,
    LINKS,
    OBSERVATIONS,
    RANKS_OF_LISTS,
    SAVED_RANKS,
    SHARES,
    STATE,
    pagerank_sql,
)

VALIDATE_ADJACENCY_FILES = f"""WITH {ADJACENCY}, checked AS (
    SELECT line_id, file_name, [
        if(len(fields) > 2, 'extra_fields', NULL),
        if(page = '', 'empty_page', NULL),
        if(len(links) = 0, 'no_links', NULL),
        if(list_contains(links, ''), 'empty_link', NULL),
        if(len(list_filter([page] || links, lambda x: x <> trim(x, ' '))) > 0, 'padded_name', NULL),
        if(count(*) OVER (PARTITION BY page) > 1, 'repeated_page', NULL)
    ] AS findings
    FROM adjacency
    UNION ALL
    SELECT line_id, file_name, ['malformed'] FROM adjacency_fields WHERE len(fields) < 2
)
SELECT * FROM (SELECT line_id, unnest(findings) AS finding, file_name FROM checked)
WHERE finding IS NOT NULL"""

VALIDATE_STATE_FILES = f"""WITH {STATE}
SELECT line_id, if(len(fields) < 2, 'no_rank', 'bad_rank') AS finding, file_name
FROM state_fields ANTI JOIN state USING (line_id)
UNION ALL
SELECT line_id, 'low_rank', file_name FROM state WHERE rank < 0.15
UNION ALL
SELECT line_id, 'repeated_page', file_name FROM state QUALIFY count(*) OVER (PARTITION BY page) > 1
UNION ALL
SELECT DISTINCT line_id, 'missing_target', file_name
FROM (SELECT line_id, file_name, unnest(links) AS page FROM state) ANTI JOIN state USING (page)"""

MERGE_RECRAWL = f"""WITH {ADJACENCY}, {OBSERVATIONS}
SELECT page, links, fetch_id FROM latest WHERE outcome = 'ok'
UNION ALL
SELECT page, flatten(list(links ORDER BY line_id)), NULL
FROM adjacency ANTI JOIN latest USING (page) GROUP BY page"""

RERANK_AFTER_RECRAWL = f"""WITH RECURSIVE lists AS (SELECT * FROM ({MERGE_RECRAWL})),
{RANKS_OF_LISTS}
SELECT * FROM ranks"""

_LAST_AMOUNTS = f"""{SHARES}, {pagerank_sql()}
SELECT src, dst, sum(0.85 * rank * share) AS amount
FROM steps JOIN shares ON page = src WHERE iteration = 9 GROUP BY ALL"""

EXPLAIN_RANK_CHANGES = f"""WITH {ADJACENCY},
older AS (SELECT page AS src, unnest(links) AS dst FROM adjacency),
newer AS (SELECT page AS src, unnest(links) AS dst FROM ({MERGE_RECRAWL})),
pages AS (SELECT DISTINCT unnest([src, dst]) AS page FROM (FROM older UNION ALL FROM newer)),
was AS (WITH RECURSIVE edges AS (FROM older), {_LAST_AMOUNTS}),
now AS (WITH RECURSIVE edges AS (FROM newer), {_LAST_AMOUNTS}),
sent AS (
    SELECT dst AS page, was.amount AS a, now.amount AS b FROM was FULL JOIN now USING (src, dst)
)
SELECT page, 0.15 + coalesce(sum(a), 0) AS old_rank, 0.15 + coalesce(sum(b), 0) AS new_rank,
    coalesce(sum(a) FILTER (b IS NULL), 0) AS lost,
    coalesce(sum(b) FILTER (a IS NULL), 0) AS gained,
    coalesce(sum(a) FILTER (b IS NOT NULL), 0) AS kept_old,
    coalesce(sum(b) FILTER (a IS NOT NULL), 0) AS kept_new
FROM pages LEFT JOIN sent USING (page) GROUP BY page"""

SCHEDULE_RECRAWL = f"""WITH {OBSERVATIONS}, {SAVED_RANKS}, compared AS (
    SELECT page, epoch_us(fetched_at) AS micros, list_sort(list_distinct(links)) AS targets,
        targets <> lag(targets) OVER (PARTITION BY page ORDER BY fetched_at, fetch_id) AS differs
    FROM observations
), rates AS (
    SELECT page, count(*) FILTER (differs) AS changes,
        (changes + 1) / ((max(micros) - min(micros)) / 86400e6 + 30) AS change_rate,
        ((SELECT epoch_us(max(fetched_at)) FROM page_fetches) - max(micros)) / 86400e6 AS idle_days
    FROM compared GROUP BY page
)
SELECT page, changes, change_rate, 1 - exp(-change_rate * idle_days) AS stale_chance,
    stale_chance * coalesce(rank, 0.15) AS priority,
    row_number() OVER (ORDER BY round(priority, 9) DESC, page) AS position
FROM rates LEFT JOIN saved USING (page)"""

ENCODE_LINK_GRAPH = f"""WITH {EDGES}, ends AS (
    SELECT unnest([src, dst]) AS page,
        date_trunc('month', make_timestamp(epoch_us(received_at))) AS month
    FROM edges
), ids AS (
    SELECT page, row_number() OVER (ORDER BY min(month), page) - 1 AS id FROM ends GROUP BY page
)
SELECT a.id AS src_id, b.id AS dst_id, src, dst, count(*) AS copies
FROM edges JOIN ids a ON a.page = src JOIN ids b ON b.page = dst GROUP BY ALL"""

CRAWL_LINK_DIFF = f"""WITH {STATE}, {ADJACENCY},
older AS (SELECT page AS src, unnest(links) AS dst FROM state SEMI JOIN adjacency USING (page)),
newer AS (
    SELECT page AS src, unnest(links) AS dst FROM adjacency
    WHERE page IN (SELECT page FROM state WHERE links IS NOT NULL)
)
SELECT *, 'added' AS change FROM (SELECT * FROM newer EXCEPT SELECT * FROM older)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM older EXCEPT SELECT * FROM newer)"""

LINK_LIFETIMES = f"""WITH {OBSERVATIONS}, numbered AS (
    SELECT *, row_number() OVER in_order AS n, lead(fetched_at) OVER in_order AS next_at
    FROM observations WINDOW in_order AS (PARTITION BY page ORDER BY fetched_at, fetch_id)
), runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY page, dst ORDER BY n) AS run
    FROM (SELECT *, unnest(list_distinct(links)) AS dst FROM numbered)
)
SELECT first(fetch_id ORDER BY n) AS first_fetch_id, dst, page AS src,
    min(fetched_at) AS valid_from, last(next_at ORDER BY n) AS valid_to
FROM runs GROUP BY page, dst, run"""

BACKLINK_INDEX = f"""WITH {LINKS}, numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY dst ORDER BY src) - 1) // 1000 + 1 AS block,
        count(*) OVER (PARTITION BY dst) AS source_count
    FROM links
)
SELECT dst AS page, block::INT AS block, list(src ORDER BY src) AS sources, source_count
FROM numbered GROUP BY dst, block, source_count"""

RESOLVE_REDIRECTS = """WITH RECURSIVE
redirects AS (SELECT page, redirect_to FROM page_catalog WHERE redirect_to IS NOT NULL),
chains(page, target, visited) AS (
    SELECT page, redirect_to, [page] FROM redirects
    UNION ALL
    SELECT chains.page, redirect_to, list_append(visited, target)
    FROM chains JOIN redirects ON redirects.page = target WHERE NOT list_contains(visited, target)
), ends AS (SELECT * FROM chains WHERE target NOT IN (SELECT page FROM redirects))
SELECT page, target AS final_page, len(visited)::INT AS hops
FROM redirects LEFT JOIN ends USING (page)"""

BROKEN_LINKS = f"""WITH {EDGES}, {SHARES}, {SAVED_RANKS}, latest AS (
    SELECT * FROM page_fetches WHERE outcome IN ('ok', 'gone')
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT dst AS page, fetched_at AS checked_at, count(*) AS in_links,
    count(DISTINCT src) AS linking_pages, sum(coalesce(rank, 0) * share) AS wasted_rank
FROM latest JOIN shares ON latest.page = dst LEFT JOIN saved ON saved.page = src
WHERE outcome = 'gone' GROUP BY dst, fetched_at"""

CRAWL_FRONTIER = f"""WITH RECURSIVE {CRAWL_RANKS}
SELECT page, rank, row_number() OVER (ORDER BY round(rank, 9) DESC, page)::INT AS position
FROM ranks ANTI JOIN adjacency USING (page) WHERE page <> ''
QUALIFY position <= 1000"""
