"""DuckDB reference queries for `files`.

The two end-to-end runs are omitted: the order of nearly equal ranks depends on summation order.
"""

from linkloom.queries.inputs_sql import (
    ADJACENCY,
    SAVED_RANKS,
    SHARES,
    STATE,
    is_writable_sql,
    pagerank_sql,
)
from linkloom.queries.steps_sql import NEXT_STATE, REPORT_LINE

BUILD_INITIAL_STATE = f"""WITH {ADJACENCY}
SELECT page, concat_ws(chr(9), page, '1.0', fields[2]) AS state_line FROM adjacency"""

ADVANCE_SAVED_STATE = f"WITH {STATE}, {NEXT_STATE} SELECT * FROM next_state"

REPORT_SAVED_STATE = f"""WITH {STATE}
SELECT row_number() OVER (ORDER BY rank DESC, page) AS position, page, {REPORT_LINE} AS line
FROM state"""

CONTINUE_SAVED_STATE = f"""WITH RECURSIVE {STATE}, {NEXT_STATE},
edges AS (SELECT page AS src, unnest(links) AS dst FROM next_state),
pages AS (SELECT page, rank AS first_rank FROM next_state), {SHARES}, {pagerank_sql(start="first_rank")}
SELECT page, rank FROM steps WHERE iteration = 9"""

READ_ADJACENCY = f"WITH {ADJACENCY} SELECT file_name, page, links FROM adjacency"

READ_STATE = f"WITH {STATE} SELECT page, rank, links FROM state"

WRITE_STATE = f"""WITH {SAVED_RANKS}, lists AS (
    SELECT page, links FROM page_fetches WHERE outcome = 'ok' AND links IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT page, rank, links, row_number() OVER (ORDER BY page) AS position
FROM saved LEFT JOIN lists USING (page)
WHERE {is_writable_sql("page")}
    AND coalesce(len(list_filter(links, lambda link: NOT {is_writable_sql("link")})), 0) = 0"""

WRITE_SHARDED_REPORT_LINES = rf"""WITH {SAVED_RANKS}
SELECT row_number() OVER (ORDER BY rank DESC, page) AS position, {REPORT_LINE} AS line
FROM saved WHERE NOT regexp_matches(page, '[\r\n]')"""

EXPORT_ADJACENCY_FILES = f"""
SELECT src AS page, src || chr(9) || string_agg(dst, ',' ORDER BY dst) AS line,
    count(*) AS link_count
FROM link_edges WHERE {is_writable_sql("src")} AND {is_writable_sql("dst")} GROUP BY src"""
