"""DuckDB SQL reference queries for `streams`. Final results are independent of batch boundaries."""

from linkloom.queries.inputs_sql import ADJACENCY, EDGES, LOG_RANKS, OBSERVATIONS

STREAM_INGEST_ADJACENCY = f"""WITH {ADJACENCY}
SELECT l.file_name, count(page) AS loaded_lines, count(*) - count(page) AS malformed_lines,
    coalesce(sum(len(links)), 0)::BIGINT AS link_count
FROM adjacency_lines l LEFT JOIN adjacency USING (line_id) GROUP BY l.file_name"""

STREAM_CURRENT_LINKS = f"""WITH {OBSERVATIONS}
SELECT page, fetch_id, fetched_at, links FROM latest WHERE outcome = 'ok'"""

STREAM_LINK_CHANGES = f"""WITH {OBSERVATIONS}, paired AS (
    SELECT fetch_id, page, lag(fetch_id) OVER in_order AS previous_fetch_id,
        list_distinct(links) AS targets,
        list_distinct(coalesce(lag(links) OVER in_order, [])) AS earlier
    FROM observations WINDOW in_order AS (PARTITION BY page ORDER BY fetched_at, fetch_id)
)
SELECT fetch_id, page, previous_fetch_id,
    len(list_filter(targets, lambda link: NOT list_contains(earlier, link))) AS added,
    len(list_filter(earlier, lambda link: NOT list_contains(targets, link))) AS removed
FROM paired"""

STREAM_IN_DEGREE = f"""WITH {EDGES}
SELECT dst AS page, count(*) AS in_degree, count(DISTINCT src) AS linking_pages,
    max(seen_at) AS last_seen_at
FROM edges GROUP BY dst"""

STREAM_HOURLY_SITE_LINKS = f"""WITH {EDGES}
SELECT coalesce(site, '(unknown)') AS site,
    seen_at - to_microseconds(epoch_us(seen_at) % 3600000000) AS hour_start,
    count(*) AS link_count, count(*) FILTER (nofollow) AS nofollow_count
FROM edges LEFT JOIN page_catalog ON page = dst
WHERE received_at <= seen_at + INTERVAL 24 HOURS GROUP BY 1, 2"""

STREAM_LINK_BURSTS = """WITH daily AS (
    SELECT dst AS page, make_timestamp(epoch_us(seen_at))::DATE AS seen_on,
        count(DISTINCT src) AS pages
    FROM link_edges WHERE src <> dst AND seen_at IS NOT NULL GROUP BY 1, 2
)
SELECT a.page, a.seen_on, a.pages AS linking_pages, coalesce(b.pages, 0) AS previous_pages
FROM daily a LEFT JOIN daily b ON a.page = b.page AND b.seen_on = a.seen_on - 1
WHERE a.pages >= 10 AND a.pages >= 5 * previous_pages"""

STREAM_RANK_REFRESH = f"""WITH RECURSIVE {LOG_RANKS}
SELECT page, rank, min(received_at) AS first_received_at
FROM ranks JOIN (SELECT unnest([src, dst]) AS page, received_at FROM edges) USING (page)
GROUP BY page, rank"""
