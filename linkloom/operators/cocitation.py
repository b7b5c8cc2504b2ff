"""Co-citation similarity: pages that are linked to by the same sources.

A small source's target list is shuffled to the tasks that hold its targets, which count the pairs
locally.

A large source generates too many pairs for that, so most are pruned before they are generated.
Each page's sources are sorted from smallest to largest. The overlap of two pages is bounded by the
*suffixes* of their lists that start at their first shared source.

- Sources with identical target sets are deduplicated into one weighted source.
- A suffix of one source is too short, so a page is never paired on its largest source alone.
- Among pages with the same suffix, only the few with the fewest sources can be a top match.
- A small bitmap of each page's sources gives an upper bound on the overlap of two pages.
- A first pass samples a few candidates per source to get a similarity threshold for each page.
  The second pass then prunes the suffixes and pairs whose upper bounds are below it.

The remaining candidates are verified exactly, against all sources. Large sources that overlap at
random still cost one bitmap check per pair, but those pairs are neither shuffled nor stored.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_count,
    bit_or,
    bit_xor,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from linkloom.operators.edges import drop_self_loops, both_directions, target_sets
from linkloom.operators.iteration import union_all
from linkloom.operators.ordering import top_n_per_group, with_position
from linkloom.operators.overlaps import count_shared
from linkloom.operators.page_ids import assign_page_ids
from linkloom.operators.skew import (
    HotKeys,
    find_hot_keys,
    skew_lookup_join,
    salted_join,
)
from linkloom.scratch import keeping_only_result, materialize, materialize_with_metrics
from linkloom.session import shuffle_partitions

MIN_SHARED_SOURCES = 2

# Performance tuning only; these never affect the result.
SMALL_SOURCE_LINKS = 256
BLOCK_PAGES = 256
PAIRS_PER_TASK = 1_000_000
FIRST_PARTNERS = 8
BITMAP_WORDS = 4

_ENDS = ["src", "dst"]
_BITS = [f"bits_{word}" for word in range(BITMAP_WORDS)]
_TAIL = ["page", "size", "left", "shareable", *_BITS]


@keeping_only_result
def related_pages(edges: DataFrame, count: int = 5) -> DataFrame:
    """Return each page's top `count` related pages by the Jaccard `similarity` of their sources.

    A pair needs at least two `shared_sources`. Ties are broken by page name.
    """
    names, links = _cited_pages(edges)
    large_sources = (
        links.groupBy("source").count().filter(col("count") > SMALL_SOURCE_LINKS)
    )
    large_sources, metrics = materialize_with_metrics(
        large_sources.select("source"), sources=F.count("*")
    )
    hot_keys = find_hot_keys(links, "source", "page")
    large_links = materialize(
        skew_lookup_join(links, large_sources, "source", "semi", hot_keys)
    )
    large_counts = large_links.groupBy("page").agg(F.count("*").alias("large"))
    links = skew_lookup_join(links, large_counts, "page", "left", hot_keys).fillna(
        {"large": 0}
    )
    small_pairs = materialize(
        _small_source_pairs(
            skew_lookup_join(links, large_sources, "source", "anti", hot_keys)
        )
    )
    best = materialize(_top_pairs(small_pairs, count))
    if metrics["sources"]:
        # Taking the max is exact: none of these overcounts, and one has each top pair's full count.
        rankings = (
            best,
            _add_large_source_overlap(small_pairs, best, large_links, count),
            _top_pairs_by_suffix(large_links, count),
        )
        max_aggs = [F.max(name).alias(name) for name in ("shared", "similarity")]
        pairs = (
            union_all(rankings).repartition("src").groupBy("src", "dst").agg(*max_aggs)
        )
        best = materialize(
            top_n_per_group(pairs, "src", [desc("similarity"), "dst"], count)
        )
    best = skew_lookup_join(best, names.toDF("dst", "related_page"), "dst")
    return best.join(names.toDF("src", "page"), "src").select(
        "page",
        "position",
        "related_page",
        col("shared").alias("shared_sources"),
        "similarity",
    )


def _small_source_pairs(links: DataFrame) -> DataFrame:
    """Return candidate `src` and `dst` pairs with their count of `shared` sources in `links`.

    Each endpoint includes its `size` and its number of `large` sources.
    """
    fields = ["page", "size", "large"]
    targets = sort_array(collect_list(struct(*fields))).alias("all")
    target_lists = materialize(
        links.groupBy("source").agg(targets).select(*(f"all.{name}" for name in fields))
    )
    blocks = transform("page", lambda page: floor(page / BLOCK_PAGES))
    block_sizes = target_lists.select(
        size("page").alias("pairs"), explode(blocks).alias("block")
    )
    block_sizes = block_sizes.groupBy("block").agg(F.sum("pairs").alias("pairs"))
    block_sizes, metrics = materialize_with_metrics(block_sizes, pairs=F.sum("pairs"))
    num_partitions = max(
        shuffle_partitions(links.sparkSession),
        (metrics["pairs"] or 0) // PAIRS_PER_TASK,
    )
    # Safe to collect: there are no more skewed blocks than partitions.
    skewed_blocks = block_sizes.filter(col("pairs") > PAIRS_PER_TASK).select(
        xxhash64("block"), "pairs"
    )
    hot_keys = HotKeys.sized(skewed_blocks.collect(), PAIRS_PER_TASK)

    def count_pairs(rows: DataFrame) -> DataFrame:
        src_cols, dst_cols = (
            [f"{endpoint}_{name}" for name in fields] for endpoint in ("src", "dst")
        )
        rows = rows.select("block", arrays_zip(*fields).alias("all"))
        rows = rows.select("*", inline("all").alias(*src_cols))
        rows = rows.filter(floor(col("src_page") / BLOCK_PAGES) == col("block"))
        pairs = rows.select("block", *src_cols, inline("all").alias(*dst_cols))
        return (
            pairs.groupBy(*pairs.columns)
            .agg(F.count("*").alias("shared"))
            .drop("block")
        )

    replicated = target_lists.withColumn("block", explode(array_distinct(blocks)))
    non_skewed = (
        replicated.filter(~hot_keys.contain("block")) if hot_keys else replicated
    )
    pairs = count_pairs(non_skewed.repartition(num_partitions, "block"))
    if hot_keys:
        # Skewed blocks have too many pairs for one task, so shuffle them by pair instead.
        pairs = pairs.unionByName(
            count_pairs(replicated.filter(hot_keys.contain("block")))
        )
    pairs = drop_self_loops(
        pairs.withColumnsRenamed({"src_page": "src", "dst_page": "dst"})
    )
    return pairs.filter(
        col("shared") + least("src_large", "dst_large") >= MIN_SHARED_SOURCES
    )


def _add_large_source_overlap(
    small_pairs: DataFrame, best: DataFrame, links: DataFrame, count: int
) -> DataFrame:
    """Rescore the `small_pairs` that also share large sources in `links` and return the top ones."""
    thresholds = best.filter(col("position") == count).select(
        "src", col("similarity").alias("bar")
    )
    max_large_overlap = least("src_large", "dst_large")
    candidates = skew_lookup_join(
        small_pairs.filter(max_large_overlap > 0), thresholds, "src", "left"
    ).fillna({"bar": 0.0})
    candidates = materialize(
        candidates.filter(
            _jaccard_similarity(col("shared") + max_large_overlap) >= col("bar")
        )
    )
    endpoints = [
        struct(col(f"{e}_large").alias("size"), col(e).alias("page")) for e in _ENDS
    ]
    overlaps = _count_pair_overlap(candidates, *endpoints, links).select(
        "a", "b", "shared"
    )
    pairs = candidates.join(both_directions(overlaps.toDF(*_ENDS, "further")), _ENDS)
    return _top_pairs(pairs.withColumn("shared", col("shared") + col("further")), count)


def _jaccard_similarity(overlap: Column) -> Column:
    return overlap / (col("src_size") + col("dst_size") - overlap)


def _top_pairs(pairs: DataFrame, count: int) -> DataFrame:
    overlap = col("shared")
    pairs = pairs.filter(overlap >= MIN_SHARED_SOURCES)
    pairs = pairs.select(
        *_ENDS, overlap, _jaccard_similarity(overlap).alias("similarity")
    )
    return top_n_per_group(pairs, "src", [desc("similarity"), "dst"], count)


def _top_pairs_by_suffix(links: DataFrame, count: int) -> DataFrame:
    """Return the top `count` `dst` pages per `src`, counting only shared sources in `links`."""
    suffixes = materialize(_source_suffixes(links))
    # Keep one extra page per suffix, because a page may match itself.
    representatives = top_n_per_group(suffixes, "digest", ["size", "page"], count + 1)
    representatives = materialize(
        representatives.select("source", struct(*_TAIL).alias("other"))
    )
    suffixes = suffixes.drop("digest")

    sample = top_n_per_group(
        representatives, "source", [xxhash64("source", "other.page")], FIRST_PARTNERS
    )
    sample_pairs = _filter_candidates(
        skew_lookup_join(suffixes, sample, "source"), _overlap_upper_bound(), lit(0.0)
    )
    sample_pairs = top_n_per_group(
        sample_pairs, "page", [desc("bound"), "partner"], count
    )
    cutoff_pairs = _top_verified_pairs(sample_pairs, links, count).filter(
        col("position") == count
    )
    thresholds = cutoff_pairs.select(
        col("src").alias("page"), col("similarity").alias("bar")
    )

    probes = skew_lookup_join(suffixes, thresholds, "page", "left").fillna({"bar": 0.0})
    probes = materialize(probes.filter(col("left") / col("size") >= col("bar")))
    max_overlap = least("left", "other.left", _overlap_upper_bound())
    candidates = _filter_candidates(
        salted_join(probes, representatives, "source"), max_overlap, col("bar")
    )
    return _top_verified_pairs(candidates, links, count)


def _cited_pages(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Index pages with enough sources in name order; return their `name` lookup and their links."""
    graph = assign_page_ids(drop_self_loops(edges))
    links = materialize(
        graph.edges.select("src", "dst").distinct().toDF("source", "id")
    )
    in_degrees = links.groupBy("id").agg(F.count("*").alias("size"))
    cited = in_degrees.filter(col("size") >= MIN_SHARED_SOURCES)
    cited = cited.join(graph.pages.select("id", col("page").alias("name")), "id")
    cited = with_position(cited, ["name"], "page")
    links = skew_lookup_join(links, cited.drop("name"), "id").select(
        "source", "page", "size"
    )
    return cited.select("page", "name"), materialize(links)


def _source_suffixes(links: DataFrame) -> DataFrame:
    """Return the length (`left`) and `digest` of the suffix starting at each `source` of a `page`.

    The bitmap covers all of the page's `shareable` sources: those that also link to another page.
    """
    hot_keys = find_hot_keys(links, "source", "page")
    fingerprints = target_sets(links.select("source", "page").toDF("src", "dst"))
    sources = fingerprints.filter(col("set.size") > 1).groupBy("set")
    sources = sources.agg(F.min("src").alias("source"), F.count("*").alias("copies"))
    sources = with_position(sources, [desc("set.size"), "source"], "place").drop("set")
    ranked_links = materialize(skew_lookup_join(links, sources, "source", hot=hot_keys))

    # Assign bits round-robin by source size, so the largest sources never collide.
    word = expr(f"place div 64 % {BITMAP_WORDS}")
    bit = expr("shiftleft(1L, int(place % 64))")
    bitmap_aggs = [
        bit_or(when(word == n, bit).otherwise(0)).alias(name)
        for n, name in enumerate(_BITS)
    ]
    bitmaps = ranked_links.groupBy("page").agg(
        F.sum("copies").alias("shareable"), *bitmap_aggs
    )

    suffix_window = Window.partitionBy("page").orderBy("place")
    digest = [
        bit_xor(xxhash64(lit(seed), "source")).over(suffix_window) for seed in (1, 2)
    ]
    suffixes = (
        ranked_links.filter(~hot_keys.contain("page")) if hot_keys else ranked_links
    )
    suffixes = suffixes.withColumns(
        {"digest": array(*digest), "left": F.sum("copies").over(suffix_window)}
    )
    if hot_keys:
        # A hot page has too many sources to sort in one task, so its full list bounds each suffix.
        fallback_cols = {"digest": array("source", "page"), "left": col("size")}
        suffixes = suffixes.unionByName(
            ranked_links.filter(hot_keys.contain("page")).withColumns(fallback_cols)
        )
    suffixes = skew_lookup_join(
        suffixes.filter(col("left") >= MIN_SHARED_SOURCES),
        bitmaps,
        "page",
        hot=hot_keys,
    )
    return suffixes.select("source", "digest", *_TAIL)


def _overlap_upper_bound() -> Column:
    """Bound the overlap of two pages: each bit set in only one bitmap implies an unshared source."""

    def one_sided_bound(prefix: str, other_prefix: str) -> Column:
        unshared_counts = [
            bit_count(expr(f"{prefix}{name} & ~{other_prefix}{name}")) for name in _BITS
        ]
        return col(f"{prefix}shareable") - reduce(add, unshared_counts)

    return least(one_sided_bound("", "other."), one_sided_bound("other.", ""))


def _filter_candidates(
    joined: DataFrame, max_overlap: Column, bar: Column
) -> DataFrame:
    """Return each `page` and `partner` whose similarity `bound` at `max_overlap` is at least `bar`."""
    bound = max_overlap / (col("size") + col("other.size") - max_overlap)
    partner_cols = col("other.page").alias("partner"), col("other.size").alias(
        "partner_size"
    )
    candidates = joined.filter((bound >= bar) & (max_overlap >= MIN_SHARED_SOURCES))
    candidates = candidates.filter(col("page") != col("other.page"))
    return candidates.groupBy("page", "size", *partner_cols).agg(
        F.max(bound).alias("bound")
    )


def _count_pair_overlap(
    rows: DataFrame, page: Column, partner: Column, links: DataFrame
) -> DataFrame:
    """Deduplicate unordered pairs of (`size`, `page`) structs and run `count_shared` on them."""
    a = least(page, partner)
    b = greatest(page, partner)
    pairs = rows.select(a["page"], b["page"], a["size"], b["size"]).distinct()
    return count_shared(
        pairs.toDF("a", "b", "size_a", "size_b"), links.select("page", "source")
    )


def _top_verified_pairs(
    candidates: DataFrame, links: DataFrame, count: int
) -> DataFrame:
    """Score the candidates by exact overlap and return the top `count` `dst` pages per `src`."""
    page = struct("size", "page")
    partner = struct(col("partner_size").alias("size"), col("partner").alias("page"))
    pairs = _count_pair_overlap(candidates, page, partner, links)

    overlap = col("shared")
    similarity = (overlap / (col("size_a") + col("size_b") - overlap)).alias(
        "similarity"
    )
    pairs = pairs.filter(overlap >= MIN_SHARED_SOURCES)
    pairs = pairs.select(
        col("a").alias("src"), col("b").alias("dst"), overlap, similarity
    )
    return top_n_per_group(
        both_directions(pairs), "src", [desc("similarity"), "dst"], count
    )
