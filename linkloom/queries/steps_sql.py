"""DuckDB SQL reference queries for `steps`."""

from linkloom.queries.inputs_sql import ADJACENCY, SAVED_RANKS, STATE

_SHORTEST = "abs(rank)::VARCHAR::DECIMAL(38, 24)"
HALF_UP = f"if(signbit(rank), '-', '') || round({_SHORTEST}, 10)"
HALF_EVEN = (
    f"if({_SHORTEST} = round({_SHORTEST}, 10), {HALF_UP}, printf('%.10f', rank))"
)
REPORT_LINE = f"'(' || page || ',' || {HALF_EVEN} || ')'"

# These CTEs can follow any CTE named `state`.
SUMS = """sums AS (
    SELECT page, sum(share) AS total
    FROM (SELECT unnest(links) AS page, rank / len(links) AS share FROM state) GROUP BY page
)"""
NEXT_STATE = f"""{SUMS}, next_state AS (
    SELECT page, 0.15 + 0.85 * coalesce(total, 0) AS rank, links
    FROM sums FULL JOIN (
        SELECT page, list_sort(flatten(list(links))) AS links
        FROM state WHERE links IS NOT NULL GROUP BY page
    ) USING (page)
)"""

INIT_RANKS = (
    f"WITH {ADJACENCY} SELECT line_id, page, 1::DOUBLE AS rank, links FROM adjacency"
)

LINKING_PAGES = (
    f"WITH {STATE} SELECT line_id, page, rank, links FROM state WHERE links IS NOT NULL"
)

ADJACENCY_TO_EDGES = f"""WITH {ADJACENCY}
SELECT line_id, generate_subscripts(links, 1)::INT AS link_index, page AS src, unnest(links) AS dst
FROM adjacency"""

OUT_DEGREE = f"""WITH {ADJACENCY}
SELECT page, sum(len(links))::BIGINT AS out_degree FROM adjacency GROUP BY page"""

LINK_CONTRIBUTIONS = f"""WITH {STATE}
SELECT line_id, generate_subscripts(links, 1)::INT AS link_index, page AS src, unnest(links) AS dst,
    rank / len(links) AS share
FROM state"""

SUM_CONTRIBUTIONS = f"WITH {STATE}, {SUMS} SELECT * FROM sums"

APPLY_DAMPING = (
    f"WITH {STATE}, {SUMS} SELECT page, 0.15 + 0.85 * total AS rank FROM sums"
)

ATTACH_LINKS = f"""WITH {STATE}, {SUMS}, {ADJACENCY}
SELECT page, coalesce(total, 0) AS total, links
FROM sums FULL JOIN (
    SELECT page, list_sort(flatten(list(links))) AS links FROM adjacency GROUP BY page
) USING (page)"""

RANK_STEP = f"WITH state AS ({INIT_RANKS}), {NEXT_STATE} SELECT * FROM next_state"

JOIN_RANKS = f"""WITH {ADJACENCY}
SELECT line_id, page, rank_value AS rank, links FROM adjacency JOIN saved_ranks USING (page)"""

ORDER_BY_PAGE = f"""WITH {STATE}
SELECT line_id, page, rank, row_number() OVER (ORDER BY page, line_id) AS position FROM state"""

ORDER_BY_RANK = f"""WITH {SAVED_RANKS}
SELECT page, rank, row_number() OVER (ORDER BY rank DESC, page) AS position FROM saved"""

ORDER_BY_RANK_TEXT = f"""WITH {SAVED_RANKS}
SELECT page, {HALF_UP} AS rank_text, row_number() OVER (ORDER BY rank_text DESC, page) AS position
FROM saved"""

COMPARE_REPORT_ORDERS = f"""WITH {SAVED_RANKS}
SELECT page, {HALF_UP} AS rank_text,
    row_number() OVER (ORDER BY rank DESC, page) AS numeric_position,
    row_number() OVER (ORDER BY rank_text DESC, page) AS text_position
FROM saved"""

FORMAT_RANKS = f"""WITH {SAVED_RANKS}
SELECT page, {HALF_EVEN} AS half_even_text, {HALF_UP} AS half_up_text FROM saved"""

REPORT_LINES = f"WITH {SAVED_RANKS} SELECT {REPORT_LINE} AS line FROM saved"

RANK_REPORT = f"""WITH {STATE}
SELECT {REPORT_LINE} AS line, row_number() OVER (ORDER BY rank DESC, page) AS position FROM state"""
