"""Common table expressions in DuckDB SQL that the other `*_sql` modules build on."""


def parse_links_sql(field: str) -> str:
    """Return a SQL expression that parses a comma-separated field into a list of links."""
    return f"""CASE WHEN {field} = '' THEN ['']
        WHEN rtrim({field}, ',') = '' THEN []::VARCHAR[]
        ELSE string_split(rtrim({field}, ','), ',') END"""


def is_writable_sql(column: str) -> str:
    """Return a SQL predicate that checks a page name is non-empty and free of delimiters."""
    return rf"coalesce({column} <> '' AND NOT regexp_matches({column}, '[\t,\r\n]'), false)"


def pagerank_sql(
    cte_name: str = "steps", start: str = "1", jump: str = "1", damping: str = "0.85"
) -> str:
    """Return a CTE for ten PageRank iterations over `pages(page)` and `shares(src, dst, share)`."""
    return f"""{cte_name}(iteration, page, rank) AS (
    SELECT 0, page, ({start})::DOUBLE FROM pages
    UNION ALL
    SELECT iteration + 1, page, (1 - {damping}::DOUBLE) * {jump} + {damping} * total
    FROM (
        SELECT iteration, page, sum(sent) AS total
        FROM (
            SELECT iteration, dst AS page, rank * share AS sent
            FROM {cte_name} JOIN shares ON page = src
            UNION ALL
            SELECT iteration, page, 0 FROM {cte_name}
        )
        WHERE iteration < 10 GROUP BY ALL
    ) JOIN pages USING (page)
)"""


ADJACENCY = f"""adjacency_fields AS (
    SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS fields FROM adjacency_lines
), adjacency AS (
    SELECT line_id, file_name, fields, fields[1] AS page, {parse_links_sql("fields[2]")} AS links
    FROM adjacency_fields WHERE len(fields) >= 2
)"""

STATE = rf"""state_fields AS (
    SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS fields FROM state_lines
), state AS (
    SELECT line_id, file_name, fields[1] AS page, try_cast(trim(fields[2]) AS DOUBLE) AS rank,
        {parse_links_sql("fields[3]")} AS links
    FROM state_fields
    WHERE regexp_full_match(fields[2], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(rank)
)"""

SAVED_RANKS = "saved AS (SELECT page, rank_value AS rank FROM saved_ranks WHERE isfinite(rank_value))"

EDGES = "edges AS (SELECT * FROM link_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"

LINKS = "links AS (SELECT DISTINCT src, dst FROM link_edges WHERE src <> dst)"

LINKS_WITH_SITES = """sited AS (
    SELECT src, dst,
        (SELECT site FROM page_catalog WHERE page = src) AS src_site,
        (SELECT site FROM page_catalog WHERE page = dst) AS dst_site
    FROM link_edges WHERE src_site IS NOT NULL AND dst_site IS NOT NULL
)"""

OBSERVATIONS = """observations AS (
    SELECT DISTINCT fetch_id, page, fetched_at, outcome,
        if(outcome = 'ok', list_filter(links, lambda link: link IS NOT NULL), []) AS links
    FROM page_fetches WHERE outcome = 'gone' OR (outcome = 'ok' AND links IS NOT NULL)
), latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""

VERDICTS = """verdicts AS (
    SELECT * FROM page_reviews WHERE is_spam IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY reviewed_at DESC, review_id DESC) = 1
)"""

# These three CTEs require `edges` to be defined earlier in the query.
PAGES = """pages AS (
    SELECT page, sum(outgoing)::BIGINT AS out_degree, sum(1 - outgoing)::BIGINT AS in_degree
    FROM (SELECT src AS page, 1 AS outgoing FROM edges UNION ALL SELECT dst, 0 FROM edges)
    GROUP BY page
)"""
SHARES = "shares AS (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM edges)"
FINAL_RANKS = "ranks AS (SELECT page, rank FROM steps WHERE iteration = 10)"

RANKS_OF_EDGES = f"{PAGES}, {SHARES}, {pagerank_sql()}, {FINAL_RANKS}"

# Requires `lists(page, links)` to be defined earlier in the query.
RANKS_OF_LISTS = f"""edges AS (SELECT page AS src, unnest(links) AS dst FROM lists),
pages AS (SELECT page FROM lists UNION SELECT dst FROM edges), {SHARES}, {pagerank_sql()}, {FINAL_RANKS}"""

LOG_RANKS = f"{EDGES}, {RANKS_OF_EDGES}"

CRAWL_RANKS = f"""{ADJACENCY},
lists AS (SELECT page, links FROM adjacency WHERE fields[2] <> ''), {RANKS_OF_LISTS}"""
