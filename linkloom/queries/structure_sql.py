"""DuckDB SQL reference queries for the `structure` results that can be expressed in SQL."""

from linkloom.queries.inputs_sql import ADJACENCY, EDGES, LINKS, PAGES, LINKS_WITH_SITES

GRAPH_PROFILE = f"""WITH {EDGES}, {PAGES}
SELECT (SELECT count(*) FROM link_edges WHERE src IS NULL OR dst IS NULL) AS skipped_rows,
    (SELECT count(*) FROM edges) AS edge_count,
    (SELECT count(DISTINCT (src, dst)) FROM edges) AS distinct_edges,
    (SELECT count(*) FROM edges WHERE src = dst) AS self_loops,
    count(*) AS page_count,
    count(*) FILTER (out_degree = 0) AS dangling_pages,
    count(*) FILTER (in_degree = 0) AS unlinked_pages,
    coalesce(max(in_degree), 0) AS max_in_degree,
    coalesce(max(out_degree), 0) AS max_out_degree
FROM pages"""

DEGREE_DISTRIBUTION = f"""WITH {EDGES}, {PAGES}
SELECT direction, degree, count(*) AS page_count,
    sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
        / (SELECT count(*) FROM pages) AS tail_share
FROM (
    SELECT 'in' AS direction, in_degree AS degree FROM pages
    UNION ALL
    SELECT 'out', out_degree FROM pages
)
GROUP BY direction, degree"""

PAGE_DEGREES = f"""WITH {ADJACENCY}
SELECT page, sum(link_count)::BIGINT AS out_degree, count(src) AS in_degree,
    count(DISTINCT src) AS linking_pages, bool_or(src IS NULL) AS has_line
FROM (
    SELECT page, len(links) AS link_count, NULL AS src FROM adjacency
    UNION ALL
    SELECT unnest(links), 0, page FROM adjacency
)
GROUP BY page"""

WEAK_COMPONENTS = f"""WITH RECURSIVE {EDGES}, {PAGES},
ties AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
labels(page, component) USING KEY (page) AS (
    SELECT page, page FROM pages
    UNION ALL
    SELECT dst, min(labels.component)
    FROM labels JOIN ties ON labels.page = src JOIN recurring.labels known ON known.page = dst
    WHERE labels.component < known.component GROUP BY dst
)
SELECT page, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels"""

BOW_TIE = f"""WITH RECURSIVE {EDGES}, {PAGES},
centre AS (SELECT page FROM pages WHERE out_degree > 0 ORDER BY in_degree DESC, page LIMIT 1),
reached(page) AS (FROM centre UNION SELECT dst FROM reached JOIN edges ON page = src),
reaching(page) AS (FROM centre UNION SELECT src FROM reaching JOIN edges ON page = dst)
SELECT page,
    if(page IN (FROM reaching), if(page IN (FROM reached), 'core', 'in'),
        if(page IN (FROM reached), 'out', 'apart')) AS region
FROM pages"""

LINK_DEPTH = f"""WITH RECURSIVE {EDGES}, {PAGES},
reached(page, depth, nearest_start) USING KEY (page) AS (
    SELECT page, 0, page FROM pages SEMI JOIN start_pages USING (page)
    UNION ALL
    SELECT dst, min(depth) + 1, min(nearest_start)
    FROM reached JOIN edges ON page = src
    WHERE dst NOT IN (SELECT page FROM recurring.reached) GROUP BY dst
)
SELECT page, depth, nearest_start FROM pages LEFT JOIN reached USING (page)"""

RELATED_PAGES = f"""WITH {LINKS},
cited AS (SELECT *, count(*) OVER (PARTITION BY dst) AS sources FROM links), pairs AS (
    SELECT a.dst AS page, b.dst AS related_page, count(*) AS shared_sources,
        count(*) / (a.sources + b.sources - count(*)) AS similarity
    FROM cited a JOIN cited b USING (src) WHERE a.dst <> b.dst
    GROUP BY a.dst, b.dst, a.sources, b.sources HAVING count(*) >= 2
)
SELECT page,
    row_number() OVER (PARTITION BY page ORDER BY similarity DESC, related_page)::INT AS position,
    related_page, shared_sources, similarity
FROM pairs QUALIFY position <= 5"""

APPROX_MIRROR_PAGES = f"""WITH {LINKS},
citing AS (SELECT *, count(*) OVER (PARTITION BY src) AS targets FROM links QUALIFY targets >= 8)
SELECT a.src AS page_a, b.src AS page_b, count(*) / (a.targets + b.targets - count(*)) AS similarity
FROM citing a JOIN citing b USING (dst) WHERE a.src < b.src
GROUP BY a.src, b.src, a.targets, b.targets HAVING similarity >= 0.8"""

SITE_LINK_EXCHANGES = f"""WITH {LINKS_WITH_SITES},
crossing AS (SELECT DISTINCT * FROM sited WHERE src_site <> dst_site), directed AS (
    SELECT a.src_site, a.dst_site, count(*) AS links, count(b.src) AS mutual
    FROM crossing a LEFT JOIN crossing b ON a.src = b.dst AND a.dst = b.src GROUP BY ALL
)
SELECT a.src_site AS site_a, a.dst_site AS site_b, a.links AS links_ab, b.links AS links_ba,
    a.mutual AS mutual_page_pairs
FROM directed a JOIN directed b ON a.src_site = b.dst_site AND a.dst_site = b.src_site
WHERE a.src_site < a.dst_site"""

PAGE_TRIANGLES = f"""WITH {LINKS},
ties AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
sizes AS (SELECT src AS page, count(*) AS neighbours FROM ties GROUP BY src), upward AS (
    SELECT src, dst FROM ties JOIN sizes a ON a.page = src JOIN sizes b ON b.page = dst
    WHERE (a.neighbours, src) < (b.neighbours, dst)
), corners AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS corner
    FROM upward a JOIN upward b USING (src) SEMI JOIN upward c ON c.src = a.dst AND c.dst = b.dst
)
SELECT page, neighbours, count(corner) AS triangles,
    2 * triangles / nullif(neighbours * (neighbours - 1), 0) AS clustering
FROM sizes LEFT JOIN corners ON corner = page GROUP BY page, neighbours"""
