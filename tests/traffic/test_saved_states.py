import gzip
from pathlib import Path

import pytest

from linkloom.plans import rank_files as jobs
from tests.brute_force import compute_ranks
from tests.helpers import read_part_lines, part_files, write_lines
from tests.traffic.web import generate_web_graph, collect_with_shuffle_bytes

EDGES = generate_web_graph(hosts=1, pages=2000, links=20)


@pytest.fixture
def source(tmp_path: Path) -> str:
    adjacency: dict[str, list[str]] = {}
    for src, dst in EDGES:
        adjacency.setdefault(src, []).append(dst)
    lines = [f"{page}\t{','.join(links)}" for page, links in adjacency.items()]
    return write_lines(tmp_path / "crawl.txt", lines)


def assert_compressed_state(state_dir: Path, iterations: int) -> None:
    compressed = b"".join(path.read_bytes() for path in part_files(state_dir))
    text = gzip.decompress(compressed).decode()
    pages, ranks, link_lists = zip(*(line.split("\t") for line in text.splitlines()))
    expected = compute_ranks(EDGES, iterations)
    assert len(compressed) < 0.6 * len(text)
    assert list(pages) == sorted(expected)
    assert dict(zip(pages, map(float, ranks))) == pytest.approx(expected)
    saved_edges = [
        (page, dst)
        for page, links in zip(pages, link_lists)
        for dst in links.split(",")
    ]
    assert sorted(saved_edges) == sorted(EDGES)


def test_adjacency_is_shuffled_once_for_initial_state_and_once_for_the_rest(
    spark, source, tmp_path
):
    def run():
        jobs.resume_run(spark, source, str(tmp_path / "out"), iterations=2)
        return jobs.read_saved_state(spark, str(tmp_path / "out"), 2).select(
            "page", "rank"
        )

    rows, shuffle_bytes = collect_with_shuffle_bytes(spark, run)
    assert dict(rows) == pytest.approx(compute_ranks(EDGES, 2))
    assert shuffle_bytes / Path(source).stat().st_size < 2.5


def test_interrupted_run_resumes_from_compressed_states(spark, source, tmp_path):
    def fail_on_second_iteration(iteration, ranks):
        if iteration == 2:
            raise InterruptedError
        return ranks

    output = tmp_path / "out"
    options = {"iterations": 2, "compression": "gzip"}
    with pytest.raises(InterruptedError):
        jobs.resume_run(
            spark, source, str(output), guard=fail_on_second_iteration, **options
        )
    assert jobs.resume_run(spark, None, str(output), **options) == 1
    for iteration in range(3):
        assert_compressed_state(output / f"Data{iteration}", iteration)
    assert len(read_part_lines(output / "FinalRank")) == 2000


def test_run_starts_from_compressed_initial_state(spark, source, tmp_path):
    output = tmp_path / "out"
    jobs.build_state(spark, source, str(output / "Data0"), compression="gzip")
    assert (
        jobs.resume_run(spark, None, str(output), iterations=1, compression="gzip") == 0
    )
    for iteration in range(2):
        assert_compressed_state(output / f"Data{iteration}", iteration)


def test_full_run_compresses_states_but_not_report(spark, source, tmp_path):
    output = tmp_path / "out"
    jobs.rank_files(spark, source, str(output), iterations=1, compression="gzip")
    for iteration in range(2):
        assert_compressed_state(output / f"Data{iteration}", iteration)
    assert len(part_files(output / "FinalRank")) == 1
    assert len(read_part_lines(output / "FinalRank")) == 2000


def test_continued_run_compresses_each_new_state(spark, source, tmp_path):
    state_dir = str(tmp_path / "saved")
    output = tmp_path / "out"
    jobs.build_state(spark, source, state_dir)
    jobs.continue_run(spark, state_dir, str(output), iterations=2, compression="gzip")
    for iteration in (1, 2):
        assert_compressed_state(output / f"Data{iteration}", iteration)
