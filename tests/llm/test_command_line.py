from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from panelwatch.llm.__main__ import main


def test_fingerprints_job_writes_one_row_per_document(spark, sample_dir, tmp_path):
    main(["fingerprints", "--input", sample_dir, "--output", str(tmp_path / "out")])
    output_table = pq.read_table(tmp_path / "out")
    assert output_table.column_names == ["doc_id", "hashes", "positions"]
    assert (
        output_table.num_rows
        == pq.read_table(f"{sample_dir}/documents.parquet").num_rows
    )


def test_contamination_job_cleans_up_temporary_index(spark, sample_dir, tmp_path):
    main(["contamination", "--input", sample_dir, "--output", str(tmp_path / "out")])
    assert (
        list(Path(spark.conf.get("spark.checkpoint.dir")).glob("phrase-index-*")) == []
    )
