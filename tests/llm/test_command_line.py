import pytest
from pyspark.errors import AnalysisException

from fundlake.llm import archives, queries
from fundlake.llm.__main__ import main
from tests.llm.corpora import sort_rows


def test_writes_result_and_fails_if_target_exists(spark, sample_dir, tmp_path):
    arguments = [
        "benchmark_overlap",
        "--source",
        sample_dir,
        "--target",
        f"{tmp_path}/overlap",
    ]
    main(arguments, spark)
    with pytest.raises(AnalysisException, match="already exists"):
        main(arguments, spark)
    output_df = spark.read.parquet(f"{tmp_path}/overlap")
    assert sort_rows(output_df.collect()) == sort_rows(
        queries.benchmark_overlap(spark, sample_dir).collect()
    )


def test_converts_legacy_archive_folder(spark, tmp_path):
    # Synthetic crawl data.
    records = {
        "filedesc://a.arc": "1 0 -\nURL IP-address Archive-date Content-type Archive-length\n",
        "http://a.org/": "HTTP/1.1 200 OK\r\n\r\nhello",
    }
    source = tmp_path / "crawl"
    target = f"{tmp_path}/converted"
    source.mkdir()
    with open(source / "a.arc", "w", newline="") as file:
        for url, content in records.items():
            file.write(
                f"{url} 0.0.0.0 20240101000000 text/plain {len(content)}\n{content}\n"
            )
    main(["convert_archives", "--source", str(source), "--target", target], spark)
    responses = archives.read(spark, target).where("record_type = 'response'")
    assert sort_rows(responses.select("url", "payload").collect()) == [
        ("http://a.org/", b"hello")
    ]
