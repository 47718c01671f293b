"""The command line lists queries and runs one."""

from freightline.__main__ import main


def test_query_writes_parquet(spark, fresh_lake, data_dir, tmp_path):
    out = tmp_path / "best"
    main(["--lake", fresh_lake, "query", "best_carrier", "--root", f"{data_dir}/sf0.001", "--out", str(out)])
    rows = spark.read.parquet(str(out)).collect()
    assert len(rows) == 1 and rows[0].carrier is not None
