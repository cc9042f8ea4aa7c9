"""Intermediate tables."""

import pyarrow.parquet as pq

from featurelab.llm.staging import stored


def test_stored_texts_are_compressed_with_zstandard(spark):
    kept = stored(spark.createDataFrame([("a text",), (None,)], "text string"), "staging-test")
    assert sorted(map(str, (r.text for r in kept.collect()))) == ["None", "a text"]
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in kept.inputFiles()]
    assert {m.row_group(0).column(0).compression for m in files if m.num_rows} == {"ZSTD"}
