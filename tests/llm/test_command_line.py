import pytest
from pyspark.errors import AnalysisException

from linkloom.llm.__main__ import main
from tests.helpers import get_file_mtimes
from tests.llm.corpus import write_table


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    rows = [(1, "Same"), (2, "same"), (3, None)]
    data_dir = write_table(
        tmp_path, "documents", {"doc_id": "int64", "text": "string"}, rows
    )
    output_dir = tmp_path / "copies"
    main(["exact_copies", data_dir, str(output_dir)])
    result_df = spark.read.parquet(str(output_dir)).select("doc_id", "keep_id")
    assert dict(result_df.collect()) == {1: 2, 2: 2, 3: 3}

    mtimes_before = get_file_mtimes(output_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        main(["license_labels", data_dir, str(output_dir)])
    assert get_file_mtimes(output_dir) == mtimes_before
