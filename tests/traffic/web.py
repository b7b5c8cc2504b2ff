"""Test helpers for generating a small synthetic web graph and measuring shuffle bytes."""

import random
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tests.brute_force import get_pages
from tests.helpers import collect_rows, table


def generate_web_graph(
    hosts: int = 20, pages: int = 40, links: int = 12
) -> list[tuple[str, str]]:
    """Generate randomly ordered edges between long URLs, about 95% of them intra-host."""
    rng = random.Random(3)
    sites = [
        [f"https://host{host}.example/{rng.randbytes(30).hex()}" for _ in range(pages)]
        for host in range(hosts)
    ]
    edges = [
        (page, rng.choice(site if rng.random() < 0.95 else rng.choice(sites)))
        for site in sites
        for page in site
        for _ in range(links)
    ]
    rng.shuffle(edges)
    return edges


def build_page_catalog(spark: SparkSession, edges: list[tuple[str, str]]) -> DataFrame:
    catalog_rows = [(page, page.split("/")[2]) for page in sorted(get_pages(edges))]
    return table(spark, "page STRING, site STRING", catalog_rows)


def build_neighbour_sets(edges: list[tuple[str, str]]) -> dict[str, set[str]]:
    neighbours: dict[str, set[str]] = {}
    for src, dst in edges:
        if src != dst:
            neighbours.setdefault(src, set()).add(dst)
            neighbours.setdefault(dst, set()).add(src)
    return neighbours


def collect_with_shuffle_bytes(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list[tuple], int]:
    """Run a job and return its rows and the shuffle bytes written. Requires a local session."""
    metrics = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    registry = metrics.getSourcesByName("executor").head().metricRegistry()
    bytes_before = registry.counter("shuffleBytesWritten").getCount()
    rows = collect_rows(job())
    return rows, registry.counter("shuffleBytesWritten").getCount() - bytes_before
