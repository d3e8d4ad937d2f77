import pyarrow.compute as pc
import pyarrow.parquet as pq

from daycast.cli import main
from daycast.llm.__main__ import JOBS


def test_cli_runs_corpus_job_with_options_and_writes_output(spark, tiny_data, tmp_path):
    main(["document_sketches", tiny_data, str(tmp_path), "--scale", "64"], JOBS)
    sketches = pq.read_table(tmp_path / "document_sketches.parquet")["sketch"]
    assert len(sketches) == pq.read_table(f"{tiny_data}/documents.parquet").num_rows
    assert 2**56 < pc.max(pc.list_flatten(sketches)).as_py() < 2**57
